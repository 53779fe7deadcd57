WITH ranked AS (
  SELECT *,
         count(*) OVER (PARTITION BY request_id) AS retries,
         row_number() OVER (PARTITION BY request_id
                            ORDER BY received_at, keyword IS NULL, keyword) AS rn
  FROM search_requests
)
SELECT request_id, requested_at, received_at, session_id, client, keyword,
       CASE WHEN keyword IS NULL OR keyword = '' THEN NULL
            ELSE regexp_replace(keyword,
              '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
              '', 'g')
       END AS search_term,
       CAST(coalesce(row_cap, 500) AS INTEGER) AS cap,
       retries
FROM ranked
WHERE rn = 1
