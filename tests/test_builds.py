"""Builds published whole, chains brought up to date by their changes, and pages that went missing."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

import brute
from tables import records
from firmtrace import jobs
from firmtrace.operators.hierarchy import build_chain, chain_from_resolved
from firmtrace.operators.resolve import resolve_heads
from firmtrace.plans import build, publish
from firmtrace.plans import incremental as inc

CHAIN = ("code", "name", "head_name", "group_name", "address")


def bag(df):
    return Counter(tuple(r) for r in df.select(*CHAIN).collect())


def test_every_day_is_published_and_the_newest_stays(spark, data_root):
    path = os.path.join(data_root, "odd")
    days = brute.listings(*[records(path, t) for t in ("branch_snapshots", "head_list", "aliases")])
    expected = set()
    for day, found in days.items():
        chain = brute.chain(list(found.values()), records(path, "firm_groups"))
        expected.add((day, len(found), sum(r["head_name"] is not None for r in found.values()),
                      sum(r["group_name"] is not None for r in chain), day == max(days)))
    for _ in range(2):  # a second run gives the same
        assert {tuple(r) for r in jobs.atomic_publish(spark, path).collect()} == expected
        assert bag(spark.table("firm_chain_of_day")) == Counter(tuple(r[c] for c in CHAIN) for r in chain)


def test_a_failed_build_changes_nothing_for_readers(spark, tmp_path):
    heads = spark.createDataFrame([(1, "A"), (2, "B")], "ord long, name string")
    groups = spark.createDataFrame([("A", "g")], "firm string, group_name string")
    branches = spark.createDataFrame([("1", "A-x", "A", None), ("2", "B-x", "B", None)], "code string, name string, head_name string, address string")
    build.publish_build(branches, heads, groups, str(tmp_path), "first", "tested_builds")
    reader = spark.newSession().table("tested_builds")
    before = bag(reader)
    broken = groups.withColumn("group_name", F.when(F.col("firm") == "A", F.raise_error(F.lit("broken"))).otherwise("h"))
    with pytest.raises(Exception, match="broken"):
        build.publish_build(branches.limit(1), heads, broken, str(tmp_path), "second", "tested_builds")
    assert publish.published_build(spark, "tested_builds") == "first"
    assert bag(spark.table("tested_builds")) == bag(reader) == before
    build.publish_build(branches.limit(1), heads, groups, str(tmp_path), "third", "tested_builds")
    assert publish.published_build(spark, "tested_builds") == "third" and bag(reader) == before
    assert bag(spark.table("tested_builds")) == Counter([("1", "A-x", "A", "g", None)])


@pytest.mark.parametrize("seed", [1, 2])
def test_updates_equal_full_builds_after_random_changes(spark, tmp_path, seed):
    """Made-up names over few letters, so that heads and aliases often begin one another."""
    draw = random.Random(seed)

    def word(n):
        return "".join(draw.choice(["a", "b", "臺", "台", " ", "&#97;"]) for _ in range(draw.randrange(1, n)))

    heads = {i: word(4) for i in range(12)}
    aliases = {i: (word(4), f"T{i}") for i in range(4)}
    branches = {i: draw.choice([word(7), word(7), None]) for i in range(120)}
    groups = spark.createDataFrame([(h, f"g{len(h)}") for h in heads.values()], "firm string, group_name string")

    def frames():
        return (spark.createDataFrame([(str(c), n, None) for c, n in branches.items()], "code string, name string, address string"),
                spark.createDataFrame(list(heads.items()), "ord long, name string"),
                spark.createDataFrame([(i, *a) for i, a in aliases.items()], "ord long, prefix string, target string"))

    listed, *lists = frames()
    resolved = resolve_heads(listed, *lists, keep_raw_name="raw_name")
    view = f"tested_{seed}"
    inc.publish_buckets(chain_from_resolved(resolved, groups), str(tmp_path), view, buckets=16)
    for _ in range(2):
        known = resolved.where("raw_name IS NOT NULL").select("raw_name", "name", "head_name").distinct()
        for _ in range(2):
            heads.pop(draw.choice(list(heads)))
            heads[draw.randrange(100, 200)] = word(4)
            branches[draw.randrange(130)] = word(7)
        aliases[draw.randrange(5)] = (word(3), "T")
        old_lists, (listed, *lists) = lists, frames()
        updated = inc.resolve_incrementally(listed, known, tuple(old_lists), tuple(lists))
        new_chain = chain_from_resolved(updated, groups)
        full = bag(build_chain(listed, *lists, groups))
        assert bag(new_chain) == full
        changes = inc.chain_changes(spark.table(view), new_chain)
        inc.apply_changes(changes, str(tmp_path), view)
        assert bag(spark.table(view)) == full
        resolved = resolve_heads(listed, *lists, keep_raw_name="raw_name")


def test_only_changed_buckets_are_written(spark, tmp_path):
    chain = spark.createDataFrame([(str(i), f"A-{i}", "A", None, None) for i in range(200)] + [("7", "A-7", "A", None, None)] * 2,
                                  "code string, name string, head_name string, group_name string, address string")
    inc.publish_buckets(chain, str(tmp_path), "tested_buckets", buckets=32)
    before = spark.newSession().table("tested_buckets")
    new = chain.where("code <> '3'").withColumn("head_name", F.when(F.col("code") == "9", "B").otherwise(F.col("head_name"))).distinct()
    changes = inc.chain_changes(chain, new)
    assert sorted((r.code, r.change, r.copies) for r in changes.collect()) == [("3", "removed", 1), ("7", "removed", 2), ("9", "added", 1), ("9", "removed", 1)]
    written = inc.apply_changes(changes, str(tmp_path), "tested_buckets")
    assert 1 <= len(written) <= 3 and bag(spark.table("tested_buckets")) == bag(new) and bag(before) == bag(chain)
    assert inc.apply_changes(inc.chain_changes(spark.table("tested_buckets"), new), str(tmp_path), "tested_buckets") == []
    inc.apply_changes(inc.chain_changes(new, new.limit(0)), str(tmp_path), "tested_buckets")
    assert bag(spark.table("tested_buckets")) == Counter()


def plain_gaps(responses):
    pages, days = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0, False])
    for r in responses:
        valid, n = brute.verdict(r["status"], r["body"])
        pages[r["source"], r["snapshot_date"], r["part_no"]].append((valid, r["fetched_at"], r["response_id"], n))
    for (source, day, _), found in pages.items():
        own, valid = days[source, day], [f for f in found if f[0]]
        own[0] += 1
        own[1] += not valid
        if valid:
            landed = max(valid)[3]
            own[2:] = own[2] + any(f[3] > landed for f in valid), own[3] + landed, True
    usual = {s: [v[3] for (source, _), v in days.items() if source == s and v[4]] for s, _ in days}
    return {(*k, *v[:4], float(median(usual[k[0]])) if usual[k[0]] else None, v[1] + v[2] == 0) for k, v in days.items()}


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_snapshot_gaps(spark, data_root, which):
    path = os.path.join(data_root, which)
    assert {tuple(r) for r in jobs.snapshot_gaps(spark, path).collect()} == plain_gaps(records(path, "fetch_responses"))


def test_planted_gaps_are_found(spark):
    from firmtrace.sources.responses import snapshot_gaps
    # Made-up pages: a lost one, one that shrank when fetched again, one repaired, and a source without any valid page.
    day, noon = dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 12)
    pages = [("a", 0, 0, "[{},{}]"), ("a", 0, 1, "oops"), ("a", 1, 0, "[{},{},{}]"), ("a", 1, 0, "[{}]"), ("a", 2, 5, ""), ("a", 2, 5, "[{},{}]"),
             ("b", 0, 0, "<p>")]
    rows = [dict(response_id=i, source=s, snapshot_date=day + dt.timedelta(d), fetched_at=noon + dt.timedelta(hours=i), part_no=p, status=200, body=b)
            for i, (s, d, p, b) in enumerate(pages)]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "response_id long, source string, snapshot_date date, "
                                  "fetched_at timestamp, part_no int, status int, body string")
    got = {tuple(r) for r in snapshot_gaps(frame).collect()}
    assert got == plain_gaps(rows)
    assert {(r[0], r[1].day): r[3:5] + r[7:] for r in got} == {("a", 1): (1, 0, False), ("a", 2): (0, 1, False), ("a", 3): (0, 0, True), ("b", 1): (1, 0, False)}
