"""Plain-Python statements of the library's semantics, used as test oracles.

Every function works on lists of dicts (or pandas frames) and loops the
obvious way; they are slow by design and only meant for small inputs.
"""

from __future__ import annotations

import html
import json
from collections import Counter, defaultdict

FOLD = {"臺": "台"}


def decode(s):
    return None if s is None else html.unescape(s)


def key(s):
    if s is None:
        return None
    out = decode(s).replace(" ", "")
    for a, b in FOLD.items():
        out = out.replace(a, b)
    return out


def branch_key(raw):
    if raw is None:
        return None
    return key(decode(raw))


def resolve(branches, heads, aliases=None):
    """[(code, stored_name, head_name, matched_by, matched_ord)] per branch row."""
    ranked = sorted(((h["name"], h["ord"]) for h in heads if h["name"] is not None),
                    key=lambda t: (-len(t[0]), t[1]))
    head_keys = [(key(n), n, o) for n, o in ranked]
    alias_keys = []
    if aliases is not None:
        for a in sorted(aliases, key=lambda a: a["ord"]):
            if a["prefix"] is not None:
                alias_keys.append((key(a["prefix"]), a["target"], a["ord"]))
    out = []
    for b in branches:
        raw = b["name"]
        stored = decode(raw)
        bk = branch_key(raw)
        hit = (None, None, None)
        if bk is not None:
            for k, n, o in head_keys:
                if bk.startswith(k):
                    hit = (n, "head", o)
                    break
            else:
                for k, t, o in alias_keys:
                    if bk.startswith(k):
                        hit = (t, "alias", o)
                        break
        out.append(dict(b, name=stored, raw_name=raw, head_name=hit[0], matched_by=hit[1],
                        matched_ord=hit[2]))
    return out


def chain(resolved, groups):
    by_firm = defaultdict(list)
    for g in groups:
        by_firm[g["firm"]].append(g["group_name"])
    out = []
    for r in resolved:
        gs = by_firm.get(r["head_name"], []) if r["head_name"] is not None else []
        for g in (gs or [None]):
            out.append({"code": r["code"], "name": r["name"], "head_name": r["head_name"],
                        "group_name": g, "address": r["address"]})
    return out


def _nl(v):
    return (v is None, "" if v is None else v)


def chain_sorted(rows):
    return sorted(rows, key=lambda r: tuple(_nl(r[c]) for c in
                                            ("head_name", "code", "name", "group_name", "address")))


def strip_ws(s):
    return s.strip()


def search_term(keyword):
    if keyword is None or keyword == "":
        return None
    return keyword.strip()


def like_contains(value, term):
    """``value LIKE %term%`` with % and _ wildcards and no escape character."""
    if value is None:
        return False
    import re
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term)
    return re.search(rx, value, re.S) is not None


def row_matches(r, term):
    return any(like_contains(r[c], term) for c in ("name", "head_name", "group_name"))


def capped(chain_rows, term, cap=500):
    if term is None:
        return []
    hits = [r for r in chain_sorted(chain_rows) if row_matches(r, term)]
    return hits[:cap]


def footprint(chain_rows, hits):
    groups = {h["group_name"] for h in hits if h["group_name"] is not None}
    c = Counter((r["group_name"], r["head_name"]) for r in chain_rows if r["group_name"] in groups)
    return [{"group_name": g, "head_name": h, "branch_count": n} for (g, h), n in c.items()]


def dedup_requests(requests):
    by_id = defaultdict(list)
    for r in requests:
        by_id[r["request_id"]].append(r)
    out = []
    for rid, rows in by_id.items():
        first = min(rows, key=lambda r: (r["received_at"], r["keyword"] is None, r["keyword"] or ""))
        cap = first["row_cap"]
        cap = 500 if cap is None or cap != cap else int(cap)
        out.append({"request_id": rid, "keyword": first["keyword"],
                    "search_term": search_term(first["keyword"]), "cap": cap,
                    "retries": len(rows)})
    return out


def answer(chain_rows, term, cap):
    if term is None:
        return 0, 0, 0
    hits = capped(chain_rows, term, cap)
    groups = {h["group_name"] for h in hits if h["group_name"] is not None}
    fp = sum(1 for r in chain_rows if r["group_name"] in groups)
    return len(hits), len(groups), fp


def verdict(status, body):
    if status >= 400:
        return False, None
    text = body.strip(" \t\n\r") if body is not None else ""
    if not text:
        return False, None

    def bad_const(name):
        raise ValueError(name)
    try:
        v = json.loads(text, parse_constant=bad_const)
    except ValueError:
        return False, None
    if not isinstance(v, list) or not all(isinstance(x, dict) for x in v):
        return False, None
    return True, len(v)


def listings(snapshots, heads, aliases):
    """{date: {code: resolved row}}: each code's first listing of every snapshot, from the raw rows."""
    first = {}
    for r in sorted(snapshots, key=lambda r: r["listing_id"]):
        first.setdefault((r["snapshot_date"], r["code"]), r)
    names = {r["name"] for r in first.values()}
    found = {r["raw_name"]: r for r in resolve([{"name": n} for n in names], heads, aliases)}
    days = defaultdict(dict)
    for (day, code), r in first.items():
        days[day][code] = {**r, "name": found[r["name"]]["name"], "head_name": found[r["name"]]["head_name"]}
    return dict(sorted(days.items()))


def one_edit(a, b):
    """Whether one character substituted, added or dropped turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))
