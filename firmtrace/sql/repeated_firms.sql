SELECT firm,
       count(*) AS map_rows,
       count(DISTINCT group_name) AS distinct_groups,
       bool_or(group_name IS NULL) AS has_null_group
FROM firm_groups
GROUP BY firm
HAVING count(*) > 1
