"""Sorts and concatenation. Sorting belongs at the sink: ``orderBy`` range-partitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def sort_by_period(df: DataFrame, key: str = "date") -> DataFrame:
    """Ascending by a date or month key."""
    return df.orderBy(key)


def sort_by_keys(df: DataFrame, keys) -> DataFrame:
    """Ascending by several keys, text compared as text."""
    return df.orderBy(*keys)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables with the same columns, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
