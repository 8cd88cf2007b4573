"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(id_col: str, folds: int) -> Column:
    """Fold of a row: crc32 of the id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def bounded_sample(rows: DataFrame, id_col: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows at most (for every value of ``by``), chosen by a
    hash of the id, so that a rerun chooses the same ones."""
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    if by is None:
        return rows.where(place < most / max(1, rows.count()))
    shares = {r[0]: most / r[1] for r in rows.groupBy(by).count().collect() if r[0] is not None}
    if not shares:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    return rows.where(place < share[F.col(by)])
