"""Column functions for names: entity decoding, match keys, white-space trimming.

Everything except entity decoding stays inside the JVM.  HTML5 character
reference decoding has no Spark built-in (the named-reference table alone has
over two thousand entries and legacy semicolon-less forms), so it runs as an
Arrow-batched pandas UDF over the standard library's HTML5 decoder; batches
that contain no ``&`` are returned untouched without per-row work.
"""

from __future__ import annotations

import html
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters folded when building a match key: each character of the first
# string becomes the character at the same place in the second; characters
# without a partner (the ordinary space U+0020) are removed.
DEFAULT_FOLD_FROM = "臺 "
DEFAULT_FOLD_TO = "台"

# Unicode White_Space plus the information separators U+001C..U+001F, the set
# that Python's str.strip() removes.  None of them lies beyond U+3000.
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# Ship this module's UDF code with the task so that executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _unescape_series(s: pd.Series) -> pd.Series:
    has_amp = s.str.contains("&", regex=False, na=False)
    if not has_amp.any():
        return s
    out = s.copy()
    out[has_amp] = s[has_amp].map(html.unescape)
    return out


@F.pandas_udf(T.StringType())
def _decode_once(s: pd.Series) -> pd.Series:
    return _unescape_series(s)


@F.pandas_udf(T.StringType())
def _decode_twice(s: pd.Series) -> pd.Series:
    return _unescape_series(_unescape_series(s))


def decode_entities(col: Column | str, times: int = 1) -> Column:
    """Replace HTML character references by HTML5 rules, ``times`` passes.

    ``&amp;#29130;`` decodes to ``&#29130;`` in one pass and to ``燊`` in two.
    Null stays null; text without ``&`` is unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    if times <= 0:
        return c
    if times == 1:
        return _decode_once(c)
    if times == 2:
        return _decode_twice(c)
    return decode_entities(_decode_twice(c), times - 2)


def fold_key(col: Column | str, fold_from: str = DEFAULT_FOLD_FROM,
             fold_to: str = DEFAULT_FOLD_TO) -> Column:
    """Remove ordinary spaces and fold variant characters of already decoded text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, fold_from, fold_to)


def match_key(col: Column | str, decode_times: int = 1,
              fold_from: str = DEFAULT_FOLD_FROM, fold_to: str = DEFAULT_FOLD_TO) -> Column:
    """Key used to compare names: decoded, U+0020 removed, 臺 read as 台.

    Tabs, U+00A0, U+3000 and letter case are kept on purpose: only the
    ordinary space is insignificant in the directory's spelling.
    """
    return fold_key(decode_entities(col, decode_times), fold_from, fold_to)


def trim_edges(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs, U+00A0, U+3000, ...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def trim_string_columns(df):
    """Apply :func:`trim_edges` to every string column of ``df`` in one projection."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(trim_edges(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def like_pattern(term: Column) -> Column:
    """``%term%`` as a Spark LIKE pattern in which a backslash is an ordinary character.

    Spark's LIKE treats ``\\`` as its escape character; doubling every
    backslash makes each one literal while ``%`` and ``_`` stay wildcards.
    """
    return F.concat(F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def search_term(keyword: Column) -> Column:
    """Search term of a raw keyword: null for null or empty, else edge-trimmed.

    A keyword of only white space yields the empty term, which matches every
    non-null value.
    """
    return F.when(keyword.isNull() | (keyword == F.lit("")), F.lit(None).cast("string")) \
        .otherwise(trim_edges(keyword))
