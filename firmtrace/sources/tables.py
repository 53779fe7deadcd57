"""Reading the directory tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The directory inputs and their columns.
HEAD_LIST_COLUMNS = ("ord", "code", "name", "address", "phone")
BRANCH_LIST_COLUMNS = ("code", "name", "address", "phone")
ALIAS_COLUMNS = ("ord", "prefix", "target")
FIRM_GROUP_COLUMNS = ("firm", "group_name")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def head_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "head_list")


def branch_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "branch_list")


def aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "aliases")


def firm_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "firm_groups")
