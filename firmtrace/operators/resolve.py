"""Longest-prefix name resolution: branch name -> head office, with alias fallback.

A branch belongs to the head office whose match key is the longest-named
prefix of the branch's match key.  Heads rank by the length of their *raw*
name, then by listing order; aliases are consulted only when no head matches,
and among aliases the first declared wins whatever its length.

Spark has no prefix join, and ``startswith`` as a join condition plans as a
broadcast nested-loop join (branches x heads).  Instead, heads and aliases are
folded into one dictionary with one row per match key and a priority struct
``(tier, -raw_length, ord, target)``; a branch's candidates are then the
prefixes of its key whose lengths occur in the dictionary, and each candidate
is an equi-join probe.  Two physical strategies give the same answer:

* ``broadcast`` - one broadcast hash join per distinct key length, each
  broadcasting only the dictionary keys of that length.  Branches are never
  shuffled and need no id; the best match is the ``least`` of the
  per-length priorities.
* ``shuffle`` - distinct branch keys are exploded into their candidate
  prefixes, equi-joined with the dictionary by a shuffle join (adaptive
  execution splits hot prefixes), reduced to the minimum priority per key and
  joined back.  Used when the dictionary is too large to broadcast.

``auto`` picks ``broadcast`` when the dictionary's size in bytes and number of
distinct key lengths are within the given bounds.  Only the sizes per length
reach the driver; their number is bounded by the longest name.  The dictionary itself is written once as a table, since every
probe reads it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtrace.functions.text import DEFAULT_FOLD_FROM, DEFAULT_FOLD_TO, decode_entities, fold_key
from firmtrace.storage import materialize

HEAD_TIER = 0
ALIAS_TIER = 1

# Strategy bounds for "auto": dictionaries larger than this, or with more
# distinct key lengths than this, use the shuffle strategy.
DEFAULT_BROADCAST_BYTES = 64 << 20
# What a row takes in memory besides its key and target.
ROW_BYTES = 96
DEFAULT_MAX_LENGTH_JOINS = 48


@dataclass(frozen=True)
class KeyRules:
    """How names become match keys."""

    fold_from: str = DEFAULT_FOLD_FROM
    fold_to: str = DEFAULT_FOLD_TO
    entity_decoding: bool = True

    def head_key(self, col: Column) -> Column:
        return fold_key(decode_entities(col, 1 if self.entity_decoding else 0),
                        self.fold_from, self.fold_to)

    def branch_key(self, stored_name: Column) -> Column:
        """Key of a branch name that was already decoded once for storage."""
        return fold_key(decode_entities(stored_name, 1 if self.entity_decoding else 0),
                        self.fold_from, self.fold_to)

    def stored_name(self, raw_name: Column) -> Column:
        return decode_entities(raw_name, 1 if self.entity_decoding else 0)


def head_dictionary(heads: DataFrame, aliases: DataFrame | None = None, *,
                    name_col: str = "name", ord_col: str = "ord",
                    prefix_col: str = "prefix", target_col: str = "target",
                    alias_ord_col: str = "ord", rules: KeyRules = KeyRules()) -> DataFrame:
    """One row per match key with the winning priority ``prio``.

    ``prio`` is ``struct(tier, neg_len, ord, target)``; smaller wins.  Heads
    (tier 0) rank by raw length (longer first), then ``ord``; aliases (tier 1)
    rank by ``ord`` only.  Heads with a null name are ignored.
    """
    h = (heads.where(F.col(name_col).isNotNull())
         .select(rules.head_key(F.col(name_col)).alias("key"),
                 F.struct(F.lit(HEAD_TIER).alias("tier"),
                          (-F.length(F.col(name_col))).alias("neg_len"),
                          F.col(ord_col).cast("long").alias("ord"),
                          F.col(name_col).alias("target")).alias("prio")))
    parts = h
    if aliases is not None:
        a = (aliases.where(F.col(prefix_col).isNotNull())
             .select(rules.head_key(F.col(prefix_col)).alias("key"),
                     F.struct(F.lit(ALIAS_TIER).alias("tier"),
                              F.lit(0).alias("neg_len"),
                              F.col(alias_ord_col).cast("long").alias("ord"),
                              F.col(target_col).alias("target")).alias("prio")))
        parts = h.unionByName(a)
    return parts.groupBy("key").agg(F.min("prio").alias("prio"))


def _length_profile(dictionary: DataFrame) -> list[tuple[int, int]]:
    """Each key length, and the bytes that rows with such keys take in memory."""
    size = F.octet_length("key") + F.coalesce(F.octet_length("prio.target"), F.lit(0)) + ROW_BYTES
    rows = dictionary.groupBy(F.length("key").alias("n")).agg(F.sum(size).alias("size")).orderBy("n").collect()
    return [(int(r["n"]), int(r["size"])) for r in rows]


def _probe_broadcast(df: DataFrame, key_col: str, dictionary: DataFrame,
                     lengths: list[int], sums: tuple[str, ...] = ()) -> tuple[DataFrame, Column, list]:
    # One broadcast per key length, each holding only the keys of that length,
    # so the broadcast relations together are the size of the dictionary.
    prio_cols = []
    sum_parts: dict[str, list] = {s: [] for s in sums}
    out = df
    for i, n in enumerate(lengths):
        k, p = f"__k{i}", f"__p{i}"
        part = (dictionary.where(F.length("key") == n)
                .select(F.col("key").alias(k), F.col("prio").alias(p),
                        *[F.col(s).alias(f"__s{i}_{s}") for s in sums]))
        out = (out.join(F.broadcast(part), F.substring(F.col(key_col), 1, n) == F.col(k), "left")
               .drop(k))
        prio_cols.append(F.col(f"__p{i}"))
        for s in sums:
            sum_parts[s].append(F.coalesce(F.col(f"__s{i}_{s}"), F.lit(0)))
    if not prio_cols:
        best = F.lit(None).cast(dictionary.schema["prio"].dataType)
    elif len(prio_cols) == 1:
        best = prio_cols[0]
    else:
        best = F.least(*prio_cols)
    totals = []
    for s in sums:
        parts = sum_parts[s]
        total = F.lit(0).cast("long")
        for p in parts:
            total = total + p
        totals.append(total.cast("long").alias(s))
    return out, best, totals


def _probe_shuffle(df: DataFrame, key_col: str, dictionary: DataFrame,
                   lengths: list[int], sums: tuple[str, ...] = ()) -> tuple[DataFrame, Column, list]:
    if not lengths:
        return (df, F.lit(None).cast(dictionary.schema["prio"].dataType),
                [F.lit(0).cast("long").alias(s) for s in sums])
    lens = F.array(*[F.lit(n) for n in lengths])
    keys = df.select(F.col(key_col).alias("__bk")).where(F.col("__bk").isNotNull()).distinct()
    cands = (keys.select("__bk", F.explode(F.filter(lens, lambda n: n <= F.length(F.col("__bk"))))
                         .alias("__n"))
             .select("__bk", F.expr("substring(__bk, 1, __n)").alias("__cand")))
    best = (cands.join(dictionary, cands["__cand"] == dictionary["key"])
            .groupBy("__bk").agg(F.min("prio").alias("__best"),
                                 *[F.sum(s).alias(f"__sum_{s}") for s in sums]))
    out = df.join(best, df[key_col] == best["__bk"], "left").drop("__bk")
    return (out, F.col("__best"),
            [F.coalesce(F.col(f"__sum_{s}"), F.lit(0)).cast("long").alias(s) for s in sums])


def choose_strategy(profile: list[tuple[int, int]], strategy: str,
                    broadcast_bytes: int, max_length_joins: int) -> str:
    if strategy in ("broadcast", "shuffle"):
        return strategy
    if strategy != "auto":
        raise ValueError(f"unknown strategy {strategy!r}; use auto, broadcast or shuffle")
    total = sum(c for _, c in profile)
    if total <= broadcast_bytes and len(profile) <= max_length_joins:
        return "broadcast"
    return "shuffle"


def attach_best_match(df: DataFrame, key_col: str, dictionary: DataFrame, *,
                      strategy: str = "auto", broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                      max_length_joins: int = DEFAULT_MAX_LENGTH_JOINS,
                      out_col: str = "match", sums: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out_col``: the smallest ``prio`` among dictionary keys that prefix ``key_col``.

    Row count and order-independent content of ``df`` are preserved; a null
    key matches nothing, the empty key prefixes every non-null key.  Each
    dictionary column named in ``sums`` is added up over all matching keys.
    """
    # The dictionary is read by every probe and by the length profile, so it
    # is computed once; its size is bounded by heads plus aliases.
    dictionary = materialize(dictionary)
    profile = _length_profile(dictionary)
    lengths = [n for n, _ in profile]
    chosen = choose_strategy(profile, strategy, broadcast_bytes, max_length_joins)
    if chosen == "broadcast":
        out, best, totals = _probe_broadcast(df, key_col, dictionary, lengths, sums)
    else:
        # The keyed rows feed both the distinct keys and the join back; writing
        # them once keeps the name decoding to a single pass over the rows.
        df = materialize(df, "keyed")
        out, best, totals = _probe_shuffle(df, key_col, dictionary, lengths, sums)
    keep = [c for c in df.columns]
    return out.select(*[F.col(c) for c in keep], best.alias(out_col), *totals)


def resolve_heads(branches: DataFrame, heads: DataFrame, aliases: DataFrame | None = None, *,
                  name_col: str = "name", head_name_col: str = "name", head_ord_col: str = "ord",
                  rules: KeyRules = KeyRules(), strategy: str = "auto",
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                  max_length_joins: int = DEFAULT_MAX_LENGTH_JOINS,
                  keep_raw_name: str | None = None, with_ord: bool = False) -> DataFrame:
    """Resolve every branch to a head office.

    Returns ``branches`` with ``name_col`` decoded once (as the directory
    stores it) plus ``head_name`` (raw name of the winning head, or the
    alias target) and ``matched_by`` (``head``, ``alias`` or null).  Without
    ``aliases`` this is the plain longest-prefix join.  ``keep_raw_name``
    names an extra column that keeps the undecoded branch name; ``with_ord``
    adds ``matched_ord``, the ``ord`` of the winning head or alias.
    """
    d = head_dictionary(heads, aliases, name_col=head_name_col, ord_col=head_ord_col, rules=rules)
    cols = [F.col(c) for c in branches.columns if c != name_col]
    raw = F.col(name_col)
    stored = rules.stored_name(raw)
    prepared = branches.select(*cols, *( [raw.alias(keep_raw_name)] if keep_raw_name else []),
                               stored.alias(name_col))
    prepared = prepared.withColumn("__bkey", rules.branch_key(F.col(name_col)))
    matched = attach_best_match(prepared, "__bkey", d, strategy=strategy,
                                broadcast_bytes=broadcast_bytes,
                                max_length_joins=max_length_joins, out_col="__m")
    out_cols = [F.col(c) for c in prepared.columns if c != "__bkey"]
    return matched.select(
        *out_cols,
        F.col("__m.target").alias("head_name"),
        F.when(F.col("__m.tier") == HEAD_TIER, F.lit("head"))
         .when(F.col("__m.tier") == ALIAS_TIER, F.lit("alias")).alias("matched_by"),
        *([F.col("__m.ord").alias("matched_ord")] if with_ord else []))


def candidate_heads(branches: DataFrame, heads: DataFrame, *, name_col: str = "name",
                    head_name_col: str = "name", head_ord_col: str = "ord",
                    rules: KeyRules = KeyRules(), strategy: str = "auto") -> DataFrame:
    """Per branch row: how many head rows and distinct raw head names fit, and the winner.

    Adds ``candidates`` (head rows whose key prefixes the branch key),
    ``candidate_names`` (distinct raw names among them) and ``chosen`` (raw
    name of the longest-named, then first-listed candidate).  Distinct raw
    names never share across keys, since a key is a function of the name, so
    per-key counts add up exactly.
    """
    named = heads.where(F.col(head_name_col).isNotNull())
    d = (named.select(rules.head_key(F.col(head_name_col)).alias("key"),
                      F.col(head_name_col).alias("__raw"),
                      F.struct(F.lit(HEAD_TIER).alias("tier"),
                               (-F.length(F.col(head_name_col))).alias("neg_len"),
                               F.col(head_ord_col).cast("long").alias("ord"),
                               F.col(head_name_col).alias("target")).alias("prio"))
         .groupBy("key").agg(F.min("prio").alias("prio"),
                             F.count(F.lit(1)).alias("candidates"),
                             F.countDistinct("__raw").alias("candidate_names")))
    prepared = branches.withColumn(
        "__bkey", rules.branch_key(rules.stored_name(F.col(name_col))))
    out = attach_best_match(prepared, "__bkey", d, strategy=strategy, out_col="__m",
                            sums=("candidates", "candidate_names"))
    return out.select(*[F.col(c) for c in branches.columns], "candidates", "candidate_names",
                      F.col("__m.target").alias("chosen"))
