"""Snapshot history against plain Python over the raw listings."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

import brute
from tables import records
from firmtrace import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def listings(request, data_root):
    path = os.path.join(data_root, request.param)
    days = brute.listings(*[records(path, t) for t in ("branch_snapshots", "head_list", "aliases")])
    return path, {day: {c: tuple(r[k] for k in ("name", "head_name", "address", "phone")) for c, r in found.items()}
                  for day, found in days.items()}


def test_head_moves(spark, listings):
    path, days = listings
    old, new = list(days.values())[-2:]
    expected = {(c, old[c][0], new[c][0], old[c][1], new[c][1]) for c in old.keys() & new.keys()
                if None not in (old[c][0], new[c][0]) and old[c][1] != new[c][1]}
    assert {tuple(r) for r in jobs.head_moves(spark, path).collect()} == expected


def test_history_gives_back_every_snapshot(spark, listings):
    path, days = listings
    spells = jobs.branch_history(spark, path).collect()
    for day, directory in days.items():
        valid = [r for r in spells if r.valid_from <= day and (r.valid_to is None or r.valid_to > day)]
        assert {r.code: (r.name, r.head_name, r.address, r.phone) for r in valid} == directory
        assert len(valid) == len(directory)
    assert sum(r.snapshots for r in spells) == sum(map(len, days.values()))
    ends = {(r.code, r.valid_to): r for r in spells}
    for r in spells:  # neighbouring spells differ, so each is as long as it can be
        earlier = ends.get((r.code, r.valid_from))
        assert earlier is None or tuple(earlier)[3:7] != tuple(r)[3:7]


def plain_takeovers(days):
    expected, dates = set(), list(days)
    for a, b in zip(dates, dates[1:]):
        before = Counter(x[1] for x in days[a].values() if x[1] is not None)
        for head in before.keys() - {x[1] for x in days[b].values()}:
            took = Counter(days[b][c][1] for c, x in days[a].items() if x[1] == head and c in days[b] and days[b][c][1] is not None)
            expected |= {(b, head, new, before[head], n) for new, n in took.items()}
    return expected


def test_head_takeovers(spark, listings):
    path, days = listings
    assert {tuple(r) for r in jobs.head_takeovers(spark, path).collect()} == plain_takeovers(days)


def plain_successors(days):
    took = defaultdict(list)
    for day, old, new, _, moved in plain_takeovers(days):
        took[day, old].append((-moved, new))
    found = {}
    for (day, old), heirs in took.items():
        first = final = min(heirs)[1]
        at, n = day, 1
        while later := [d for d, head in took if head == final and d > at]:
            at = min(later)
            final, n = min(took[at, final])[1], n + 1
        active = final in {x[1] for x in list(days.values())[-1].values()}
        found[day, old] = first, final, n, active
    return found


def test_head_successors(spark, listings):
    path, days = listings
    got = jobs.head_successors(spark, path).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == plain_successors(days) and len(got) == len(plain_successors(days))
