"""Searches through the stored index against searches of the whole chain."""

import os
from collections import Counter

import pytest

import brute
from tables import records
from firmtrace import jobs
from firmtrace.operators.search import search_keywords
from firmtrace.plans.searchindex import candidate_rows, search_stored_index, write_search_index
from firmtrace.storage import materialize

# Made-up keywords: usual ones, wildcards, white space, one character, a backslash, and some that find nothing.
KEYWORDS = ["瑞曜", "臺穎", "證券", "瑞%分", "_券%台", "%", "___", " ", "", "台", "\\", "瑞曜 ", "不在這裡", "-", "券-", "瑞\n"]


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_same_answers_as_the_whole_chain(spark, data_root, tmp_path, which):
    path = os.path.join(data_root, which)
    chain = materialize(jobs.chain_projection(spark, path))
    write_search_index(chain, str(tmp_path / "index"), rows_per_part=40)
    got, expected = search_stored_index(spark, str(tmp_path / "index"), KEYWORDS, 30), search_keywords(chain, KEYWORDS, 30)
    assert bag(got.hits) == bag(expected.hits)
    columns = ("keyword", "group_name", "head_name", "branch_count")
    assert bag(got.footprint.select(*columns)) == bag(expected.footprint.select(*columns))


def test_the_job_equals_a_plain_search(spark, data_root):
    path = os.path.join(data_root, "odd")
    resolved = brute.resolve(*[records(path, t) for t in ("branch_list", "head_list", "aliases")])
    chain = brute.chain(resolved, records(path, "firm_groups"))
    keywords = ("瑞曜", "證_", "台")
    columns = ("code", "name", "head_name", "group_name", "address")
    expected = {(k, i, *[r[c] for c in columns]) for k in keywords for i, r in enumerate(brute.capped(chain, k), 1)}
    assert {tuple(r) for r in jobs.indexed_chain_search(spark, path, keywords).select("keyword", "position", *columns).collect()} == expected


def test_a_search_reads_only_parts_that_can_match(spark, tmp_path):
    rows = [(str(i), f"{h}-{i}", h, None, None) for h in ("Alder", "Birch", "Cedar", "Elm") for i in range(100)]
    chain = spark.createDataFrame(rows, "code string, name string, head_name string, group_name string, address string")
    root = str(tmp_path / "index")
    write_search_index(chain, root, rows_per_part=20)
    near = candidate_rows(spark, root, "Birch-7")
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part" in plan.replace("isnotnull(part", "part")
    assert 11 <= near.count() < 160 and candidate_rows(spark, root, "%").count() == 400
    assert candidate_rows(spark, root, "Oak").count() == 0
    write_search_index(chain.limit(0), str(tmp_path / "none"))
    assert search_stored_index(spark, str(tmp_path / "none"), ["Elm", "%"]).hits.count() == 0
