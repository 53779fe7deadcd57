"""Chat records of any known layout as canonical turns, and turns as training text.

A table's layout is recognised by a fingerprint: the hash of its nested field
paths, as far as any layout uses them.  The fingerprint selects a mapping, which
only says where roles and texts are found, and the mapping becomes one Spark
projection.  Everything here is DataFrame functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``fields`` pairs a fixed role with the column of its text, in order.
    ``items`` names an array of turns, or is empty where each row is a turn, and
    ``role``, ``text`` and ``turn`` name the parts.
    """

    fields: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""
    turn: str = ""

    def paths(self) -> set[str]:
        inside = f"{self.items}[]." if self.items else ""
        return {column for _, column in self.fields} | {inside + p for p in (self.role, self.text, self.turn) if p}


LAYOUTS = (
    Layout(role="role", text="text", turn="turn"),
    Layout(items="messages", role="role", text="content"),
    Layout(items="conversations", role="from", text="value"),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)

# Names that layouts use for the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(kind: DataType, prefix: str = "") -> set[str]:
    """Nested field paths of a schema; ``[]`` stands for the elements of an array."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    if isinstance(kind, StructType):
        dot = prefix + "." if prefix else ""
        return set().union(*(field_paths(f.dataType, dot + f.name) for f in kind.fields))
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_of(schema: StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout with the schema's fingerprint; fields that no layout uses don't count."""
    used = set().union(*(x.paths() for x in layouts))
    known = field_paths(schema) & used
    by_print = {fingerprint(x.paths()): x for x in layouts}
    if (found := by_print.get(fingerprint(known))) is None:
        raise ValueError(f"no chat layout has exactly the fields {sorted(known)}; select those of one layout")
    return found


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id, turn, role, text``, one row per turn, from ``records`` of any known layout.

    ``conv_id`` is taken from the records.  Null texts and roles are empty; a
    field that is null in a prompt or instruction record is no turn.
    """
    found = layout_of(records.schema, layouts)
    if not found.items and not found.fields:
        turns = records.select("conv_id", F.col(found.turn).alias("turn"), F.col(found.role).alias("role"),
                               F.col(found.text).alias("text"))
    else:
        if found.items:
            items = F.transform(found.items, lambda m: F.struct(m[found.role].alias("role"), m[found.text].alias("text")))
        else:
            items = F.filter(F.array(*[F.struct(F.lit(role).alias("role"), F.col(column).alias("text"))
                                       for role, column in found.fields]), lambda m: m["text"].isNotNull())
        turns = records.select("conv_id", F.posexplode(items).alias("turn", "item")).select("conv_id", "turn", "item.*")
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        turns = turns.withColumn("role", F.coalesce(names[F.coalesce("role", F.lit(""))], "role"))
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])


# A turn reads <|turn:ROLE|>TEXT<|end|>.  Inside roles and texts a backslash is
# doubled and breaks up "<|" and "|>", so that no marker can occur there.
OPEN, CLOSE, END = "<|turn:", "|>", "<|end|>"
ESCAPES = (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_chats(turns: DataFrame, learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for each conversation of ``turns(conv_id, turn, role, text)``.

    Turns stand in order of ``turn``, null first, ties by role and text.
    ``loss_spans`` lists start and end (exclusive, in code points) of the texts
    of ``learned_roles``, which alone count towards the loss.  Null roles and
    texts are empty, a null ``conv_id`` is a conversation, repeated rows are
    turns of their own, an empty table gives no rows, and other columns are
    ignored.
    """
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    marked = plain.select("*", F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE)).alias("head"),
                          escape(F.col("text")).alias("body"))
    order = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
             .rowsBetween(Window.unboundedPreceding, -1))
    size = F.length("head") + F.length("body") + len(END)
    placed = marked.select("conv_id", F.coalesce(F.sum(size).over(order), F.lit(0)).alias("at"), "head", "body",
                           F.col("role").isin(*learned_roles).alias("learned"))
    piece = F.struct("at", F.concat("head", "body", F.lit(END)).alias("piece"), "learned",
                     (F.col("at") + F.length("head")).alias("start"),
                     (F.col("at") + F.length("head") + F.length("body")).alias("end"))
    chats = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    return chats.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"),
                        F.transform(F.filter("pieces", lambda p: p["learned"]),
                                    lambda p: F.struct(p["start"], p["end"])).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation, as an array of role and text."""
    pieces = F.split(formatted, r"<\|end\|>")
    whole = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    head = lambda p: F.substring_index(p, CLOSE, 1)
    return F.transform(whole, lambda p: F.struct(
        unescape(F.substr(head(p), F.lit(len(OPEN) + 1))).alias("role"),
        unescape(F.substr(p, F.length(head(p)) + len(CLOSE) + 1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What each formatted conversation says when it is read back: sizes and SHA-256 of its turns and learned text."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
