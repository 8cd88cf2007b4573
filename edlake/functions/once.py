"""Costly columns that are computed once a row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added or replaced, in last place.

    The optimizer copies the expression of an ordinary column into every filter
    on it, as often as the filter names the column. It never moves a filter
    below a generator, so these are made by one that gives one row each."""
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.stack(F.lit(1), *columns.values()).alias(*columns))
