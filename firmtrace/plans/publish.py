"""The curated layer: three tables replaced whole on every build, and the chain view.

Tables live under one root folder: ``heads``, ``branches`` (with the
resolved ``head_name``) and ``firm_to_group``.  Each is written with
overwrite, so rebuilding from the same inputs gives the same tables and an
interrupted build is repaired by running it again.  The chain view is a SQL
view over the curated tables, stored in the catalog under a fixed name and
replaced on every publish; any session of the catalog opens it by that name
without writing anything.  Where every build has a root of its own, replacing
the view is what publishes it: readers see the old build whole, then the new one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from firmtrace.operators.hierarchy import chain_from_resolved

CURATED_TABLES = ("heads", "branches", "firm_to_group")
DEFAULT_VIEW = "firm_chain"


class ChainNotBuiltError(RuntimeError):
    """No build has published the curated chain at the given root."""


def table_location(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def replace_table(df: DataFrame, root: str, table: str) -> None:
    """Replace one curated table whole (never append)."""
    df.write.mode("overwrite").parquet(table_location(root, table))


def publish_tables(heads: DataFrame, branches: DataFrame, group_map: DataFrame, root: str) -> None:
    """Replace the three curated tables."""
    replace_table(heads, root, "heads")
    replace_table(branches, root, "branches")
    replace_table(group_map, root, "firm_to_group")


def chain_view_sql(root: str, view_name: str = DEFAULT_VIEW, build: str = "", condition: str = "TRUE") -> str:
    """The view definition: branches (``b``) left-joined to the group map on the exact head name; ``build`` labels it."""
    b = table_location(root, "branches")
    g = table_location(root, "firm_to_group")
    return (
        f"CREATE OR REPLACE VIEW {view_name} TBLPROPERTIES ('build' = '{build}') AS\n"
        "SELECT b.code, b.name, b.head_name, g.group_name, b.address\n"
        f"FROM parquet.`{b}` AS b\n"
        f"LEFT JOIN parquet.`{g}` AS g ON b.head_name = g.firm\n"
        f"WHERE {condition}"
    )


def publish_chain_view(spark: SparkSession, root: str, view_name: str = DEFAULT_VIEW, build: str = "",
                       condition: str = "TRUE") -> DataFrame:
    """Register (or replace) the chain view over the curated tables and return it."""
    spark.sql(chain_view_sql(root, view_name, build, condition))
    return spark.table(view_name)


def published_build(spark: SparkSession, view_name: str = DEFAULT_VIEW) -> str:
    """The label of the build that readers of the view see."""
    return spark.sql(f"SHOW TBLPROPERTIES {view_name} ('build')").first()["value"]


def open_chain(spark: SparkSession, root: str) -> DataFrame:
    """The chain of the build under ``root``, for reading only; fail clearly when it has not been built.

    The published view stays as it is, whichever build it shows.
    """
    tables = []
    for table in ("branches", "firm_to_group"):
        try:
            tables.append(spark.read.parquet(table_location(root, table)))
        except AnalysisException as err:
            raise ChainNotBuiltError(
                f"the chain is not built yet: curated table '{table}' is missing under {root}; "
                "run a build first") from err
    return chain_from_resolved(*tables)


def open_published_chain(spark: SparkSession, view_name: str = DEFAULT_VIEW) -> DataFrame:
    """The chain that some session has published under ``view_name``; fail clearly when none has."""
    if not spark.catalog.tableExists(view_name):
        raise ChainNotBuiltError(f"the chain is not built yet: no view '{view_name}'; run a build first")
    return spark.table(view_name)
