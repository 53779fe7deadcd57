"""The hand-kept head-office -> parent-group CSV.

The file is headed ``firm,group``, may contain whole-line and inline ``#``
comments, blank lines, stray carriage returns, quoted values with embedded
commas or ``#``, padding (spaces, tabs, U+3000) and missing-value tokens.
Parsing is line-based and stays in the JVM: cut the comment with a regular
expression that skips quoted runs, split with Spark's CSV parser, trim the
values and map the missing-value tokens to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtrace.functions.text import trim_edges

# Values read as missing, after trimming (the tokens pandas treats as NA).
MISSING_TOKENS = ("NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan", "<NA>")

# The part of a line before the first '#' that is outside double quotes.
# Possessive, so that a line of any length is read without backtracking.
BEFORE_COMMENT = r'^((?:[^"#]++|"[^"]*+(?:"|$))*+)'

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# The parser reserves room for this many fields unless told otherwise.
USUAL_FIELDS = 20_480


def _clean_value(c):
    v = trim_edges(c)
    return F.when((v == F.lit("")) | v.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(v)


def parse_group_map_lines(lines: DataFrame, *, line_no_col: str = "line_no",
                          line_col: str = "line") -> DataFrame:
    """Rows ``line_no, firm, group_name`` of a group-map file given as numbered lines.

    The lowest-numbered line is the header and gives no row.  Lines that are
    empty or white space once the comment is cut are skipped.  Repeated firms
    stay.  A line may have any number of fields; those after the second are
    ignored.
    """
    header_no, commas = lines.agg(F.min(line_no_col), F.max(F.regexp_count(line_col, F.lit(",")))).first()
    body = lines.where(F.col(line_no_col) > header_no)
    options = CSV_OPTIONS | {"maxColumns": str(max(USUAL_FIELDS, (commas or 0) + 1))}
    no_cr = F.regexp_replace(F.col(line_col), r"\r$", "")
    content = F.regexp_extract(no_cr, BEFORE_COMMENT, 1)
    kept = (body.select(F.col(line_no_col).cast("long").alias("line_no"), content.alias("__c"))
            .where(trim_edges(F.col("__c")) != F.lit("")))
    parsed = kept.select("line_no", F.from_csv(F.col("__c"), "firm STRING, group_name STRING",
                                               options).alias("__r"))
    return parsed.select("line_no", _clean_value(F.col("__r.firm")).alias("firm"),
                         _clean_value(F.col("__r.group_name")).alias("group_name"))


def read_group_map_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a group-map CSV file into ``line_no, firm, group_name``.

    Lines are read by Spark's text source, split across tasks for a large
    file.  ``line_no`` grows with the line's position in the file (partition
    index, then place within the partition) but is not dense.
    """
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                         F.col("value").alias("line"))
    return parse_group_map_lines(lines)


def trimmed_group_map(firm_groups: DataFrame) -> DataFrame:
    """firm and group_name without leading and trailing Unicode white space."""
    return firm_groups.select(trim_edges(F.col("firm")).alias("firm"),
                              trim_edges(F.col("group_name")).alias("group_name"))
