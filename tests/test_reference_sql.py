"""Jobs compared with their DuckDB statements over the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from tables import rows
from firmtrace import jobs, sql

TABLES = ("head_list", "branch_list", "aliases", "firm_groups", "search_requests")

CASES = [
    ("table_row_counts", jobs.row_counts, ("table_name", "rows")),
    ("repeated_firms", jobs.group_map_conflicts, ("firm", "map_rows", "distinct_groups", "has_null_group")),
    ("head_groups", jobs.group_enrichment_join, ("ord", "name", "group_name")),
    ("first_request_rows", jobs.dedup_search_requests,
     ("request_id", "session_id", "client", "keyword", "search_term", "cap", "retries")),
    ("trimmed_group_map", jobs.trim_strings, ("firm", "group_name")),
]


def _duck(path):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t)}.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("statement,job,cols", CASES)
def test_job_matches_statement(spark, data_root, which, statement, job, cols):
    path = os.path.join(data_root, which)
    con = _duck(path)
    cur = con.execute(sql.load(statement))
    names = [d[0] for d in cur.description]
    expected = Counter(tuple(dict(zip(names, r))[c] for c in cols) for r in cur.fetchall())
    got = Counter(tuple(r[c] for c in cols) for r in rows(job(spark, path)))
    assert got == expected
