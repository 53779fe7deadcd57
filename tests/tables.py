"""Helpers for comparing DataFrames in tests."""

import os
from collections import Counter

import pandas as pd


def tables_dir(root, name):
    return os.path.join(root, name)


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def as_multiset(records, cols):
    return Counter(tuple(r[c] for c in cols) for r in records)


def records(path, name):
    """The rows of a Parquet table as dicts, missing values as None."""
    df = pd.read_parquet(os.path.join(path, f"{name}.parquet"))
    return df.astype(object).where(df.notna(), None).to_dict("records")
