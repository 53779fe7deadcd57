"""Verdicts on fetched response bodies: is this exactly one JSON array of objects?

Spark's JSON readers are lenient by design (single quotes, ``NaN``, trailing
text after the first value), so strict RFC 8259 validation runs as an
Arrow-batched pandas UDF over the standard library's parser, configured to
reject the non-standard constants.  The UDF only returns a verdict and a
record count.  Records are parsed by Spark's ``from_json``; only pages beyond
its parser's limits (numbers of over 1,000 digits, nesting over 1,000 deep) are
split by :func:`split_records`.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERDICT_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("reason", T.StringType()),
])

# Insignificant white space around a JSON text (RFC 8259, section 2).
JSON_WHITESPACE = " \t\n\r"


def _reject_constant(name: str):
    raise ValueError(f"non-standard constant {name}")


def body_verdict(body: str | None) -> tuple[bool, int | None, str | None]:
    """(ok, number of elements, rejection reason) for one body."""
    if body is None:
        return False, None, "empty_body"
    text = body.strip(JSON_WHITESPACE)
    if not text:
        return False, None, "empty_body"
    if text[0] == "<":
        return False, None, "html_body"
    try:
        # Numbers stay text: only their form matters, and integers may have any length.
        value = json.loads(text, parse_constant=_reject_constant, parse_int=str, parse_float=str)
    except json.JSONDecodeError as err:
        if err.msg.startswith("Extra data"):
            return False, None, "trailing_text"
        if err.pos >= len(text) - 1 or "Unterminated" in err.msg:
            return False, None, "truncated_json"
        return False, None, "invalid_json"
    except RecursionError:
        return False, None, "nested_too_deep"
    except ValueError:
        return False, None, "invalid_json"
    if not isinstance(value, list):
        return False, None, "not_an_array"
    if not all(isinstance(v, dict) for v in value):
        return False, None, "non_object_element"
    return True, len(value), None


@F.pandas_udf(VERDICT_TYPE)
def _verdicts(bodies: pd.Series) -> pd.DataFrame:
    rows = [body_verdict(b) for b in bodies]
    return pd.DataFrame({
        "ok": pd.array([r[0] for r in rows], dtype="boolean"),
        "n_records": pd.array([r[1] for r in rows], dtype="Int64"),
        "reason": pd.array([r[2] for r in rows], dtype="string"),
    })


def json_array_verdict(body: Column) -> Column:
    """Struct ``(ok, n_records, reason)`` for a body column."""
    return _verdicts(body)


def response_verdict(status: Column, body: Column) -> Column:
    """Struct ``(valid, n_records, reason)``: HTTP status below 400 and a JSON array of objects.

    Error statuses are rejected without parsing their bodies.
    """
    bad_status = status >= F.lit(400)
    v = json_array_verdict(F.when(~bad_status, body))
    return F.struct(
        (~bad_status & v["ok"]).alias("valid"),
        F.when(~bad_status & v["ok"], v["n_records"]).alias("n_records"),
        F.when(bad_status, F.concat(F.lit("http_status_"), status.cast("string")))
         .otherwise(v["reason"]).alias("reason"),
    )


RECORDS_TYPE = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def split_records(body: str) -> list[dict[str, str | None]]:
    """The objects of a valid array: strings unescaped, null as None, other values as their JSON text."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    skip = re.compile(r"[ \t\n\r,:\[]*")
    records, at = [], skip.match(body).end()
    while body[at] == "{":
        record, at = {}, skip.match(body, at + 1).end()
        while body[at] != "}":
            key, at = decoder.raw_decode(body, at)
            start = re.compile(r"[ \t\n\r:]*").match(body, at).end()
            value, at = decoder.raw_decode(body, start)
            record[key] = value if value is None or body[start] == '"' else body[start:at]
            at = skip.match(body, at).end()
        records.append(record)
        at = skip.match(body, at + 1).end()
    return records


@F.pandas_udf(RECORDS_TYPE)
def _split_bodies(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda b: None if b is None else split_records(b))


def page_records(body: Column) -> Column:
    """The records of a valid page as an array of maps, whatever the size of its numbers or its nesting."""
    parsed = F.from_json(body, RECORDS_TYPE)
    return F.coalesce(parsed, _split_bodies(F.when(parsed.isNull(), body)))
