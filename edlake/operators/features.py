"""Model inputs: feature sets, the stratified split, fills, the one-hot
dictionary and class weights.

Fitted values (medians, modes, category lists, class weights) are computed
with distributed aggregates; only those few values reach the driver, where
they become stages of the saved model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edlake.config import cut_lineage

# Features of the served admission model.
NUMERIC_FEATURES: tuple[str, ...] = ("age", "event_hour", "event_dayofweek", "wait_time_minutes")
CATEGORICAL_FEATURES: tuple[str, ...] = ("gender", "race", "department_id")
TRAINING_COLUMNS: tuple[str, ...] = (
    "age", "gender", "race", "department_id", "event_hour", "event_dayofweek", "wait_time_minutes", "admitted",
)

# Features of the exploratory model comparison.
EXPLORATION_NUMERIC: tuple[str, ...] = ("age", "wait_time_minutes", "event_hour", "event_dayofweek", "event_month")
EXPLORATION_CATEGORICAL: tuple[str, ...] = ("department", "gender", "race")
EXPLORATION_COLUMNS: tuple[str, ...] = EXPLORATION_NUMERIC + EXPLORATION_CATEGORICAL + ("admitted",)

# Categorical features whose values are integers (ordered numerically).
INTEGER_CATEGORIES: frozenset[str] = frozenset({"department_id"})

LABEL = "admitted"
SPLIT_SEED = 42
TEST_FRACTION = 0.2
# Hash ranges used to rank rows inside each label without one big window.
SPLIT_BUCKETS = 1 << 16


def training_set(fact: DataFrame) -> DataFrame:
    """Labelled fact rows with the seven served-model features."""
    return fact.where(F.col(LABEL).isNotNull()).select(*TRAINING_COLUMNS)


def exploration_set(silver: DataFrame) -> DataFrame:
    """Labelled silver rows with the eight comparison features."""
    return silver.where(F.col(LABEL).isNotNull()).select(*EXPLORATION_COLUMNS)


def test_quotas(label_counts: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Test rows per label: ceil(f n) in total, shared by largest remainder
    (ties to the smaller label). Input and output have one row per label.
    Decimal arithmetic keeps the quota exact."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    big = "decimal(38,0)"
    rows = F.col("rows").cast(big)
    q = label_counts.withColumn("_n", F.sum("rows").over(everything).cast(big))
    q = q.withColumn("_t", F.ceil(F.col("_n") * F.lit(str(test_fraction)).cast("decimal(20,10)")).cast(big))
    q = q.withColumn("_base", F.floor(F.col("_t") * rows / F.col("_n")).cast(big)).withColumn(
        "_rem", F.pmod(F.col("_t") * rows, F.col("_n"))
    )
    short = F.col("_t") - F.sum("_base").over(everything)
    by_remainder = Window.orderBy(F.desc("_rem"), F.asc(LABEL))
    q = q.withColumn("_rank", F.row_number().over(by_remainder))
    return q.select(
        LABEL, "rows",
        (F.col("_base") + F.when(F.col("_rank") <= short, 1).otherwise(0)).cast("bigint").alias("test_rows"),
    )


def stratified_split(df: DataFrame, label: str = LABEL, seed: int = SPLIT_SEED,
                     test_fraction: float = TEST_FRACTION, buckets: int = SPLIT_BUCKETS,
                     split_col: str = "split") -> DataFrame:
    """Exact, repeatable stratified split; adds ``split`` = 'train'/'test'.

    Identical rows are interchangeable, so the rows are first collapsed to
    (distinct row, copies). Each distinct row gets a seeded 64-bit hash of
    its values; within a label the test set is the first ``test_rows``
    copies in hash order. The running count of copies in hash order is
    built per hash range (offsets from one row per range) so no window
    spans a whole label. The result depends only on the row values and the
    seed, never on partitioning or cluster size. Groups with very many
    copies are cut into chunks before they are expanded again, so no single
    task emits a whole hot group.
    """
    cols = df.columns
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # Three branches read the distinct rows; store them once.
    rows = cut_lineage(rows)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    # Hash range: the top bits of the signed hash, so ranges follow hash
    # order. Order inside a label: range, hash, then the values themselves
    # (which breaks any hash tie deterministically).
    rows = rows.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - int(math.log2(buckets))))
    per_range = rows.groupBy(label, "_b").agg(F.sum("_copies").alias("_range_copies"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(label, "_b", F.coalesce(F.sum("_range_copies").over(before), F.lit(0)).alias("_offset"))
    quotas = test_quotas(rows.groupBy(label).agg(F.sum("_copies").alias("rows")), test_fraction)
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols]
    within = Window.partitionBy(label, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.join(offsets, [label, "_b"]).join(F.broadcast(quotas.select(label, "test_rows")), label)
    ranked = ranked.withColumn(
        "_before", F.col("_offset") + F.coalesce(F.sum("_copies").over(within), F.lit(0))
    ).withColumn(
        "_test", F.least(F.greatest(F.col("test_rows") - F.col("_before"), F.lit(0)), F.col("_copies"))
    )
    parts = ranked.select(*cols, F.inline(F.array(
        F.struct(F.lit("test").alias(split_col), F.col("_test").alias("_n")),
        F.struct(F.lit("train").alias(split_col), (F.col("_copies") - F.col("_test")).alias("_n")),
    ))).where(F.col("_n") > 0)
    return expand_copies(parts, "_n").select(*cols, split_col)


def expand_copies(df: DataFrame, count: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count`` times.

    Rows with more than ``chunk`` copies are cut into chunks, the chunks
    are spread over tasks, and each chunk is expanded there; so no task
    builds a huge array or emits a whole hot group alone.
    """
    n = F.col(count)
    keep = [c for c in df.columns if c != count]
    small = df.where(n <= chunk).withColumn("_i", F.explode(F.sequence(F.lit(1), n.cast("bigint"))))
    large = df.where(n > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("bigint")))
    ).withColumn("_k", F.least(n - F.col("_chunk") * chunk, F.lit(chunk)).cast("bigint"))
    large = large.repartition(F.xxhash64("_chunk", *keep)).withColumn(
        "_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_k")))
    )
    return small.select(*keep).unionByName(large.select(*keep))


def median_fills(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """One row per numeric feature: exact median of its non-NULL values
    (mean of the two middle values for an even count) and its NULL count."""
    aggs = []
    for i, c in enumerate(features):
        aggs.append(F.median(F.col(c).cast("double")).alias(f"_m{i}"))
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_z{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").cast("double").alias("fill_value"),
                 F.col(f"_z{i}").cast("bigint").alias("n_missing"))
        for i, c in enumerate(features)
    ])
    return one.select(F.inline(rows))


def mode_fills(df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """One row per categorical feature: most frequent non-NULL value as
    text (ties to the smallest value, numeric order for integer ids) and
    its NULL count."""
    aggs = []
    for i, c in enumerate(features):
        aggs.append(F.mode(F.col(c), deterministic=True).cast("string").alias(f"_m{i}"))
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_z{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").alias("fill_value"),
                 F.col(f"_z{i}").cast("bigint").alias("n_missing"))
        for i, c in enumerate(features)
    ])
    return one.select(F.inline(rows))


def category_text(c: str) -> Column:
    return F.col(c).cast("string")


def one_hot_dictionary(df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES,
                       integer_features: frozenset[str] = INTEGER_CATEGORIES) -> DataFrame:
    """(feature, category, position, block_size): each feature's distinct
    non-NULL values numbered 0.. in sorted order (binary for text, numeric
    for integer ids)."""
    parts = []
    for c in features:
        values = df.where(F.col(c).isNotNull()).select(F.col(c)).distinct()
        numeric = F.col(c).cast("double") if c in integer_features else F.lit(None).cast("double")
        parts.append(values.select(
            F.lit(c).alias("feature"), category_text(c).alias("category"), numeric.alias("_num")
        ))
    cats = parts[0]
    for p in parts[1:]:
        cats = cats.unionByName(p)
    w = Window.partitionBy("feature").orderBy(F.asc_nulls_last("_num"), F.asc("category"))
    size = Window.partitionBy("feature")
    return cats.select(
        "feature", "category",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.count(F.lit(1)).over(size).cast("int").alias("block_size"),
    )


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, rows, weight) with weight = n / (k * rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select(
        label, F.col("rows").cast("bigint"),
        (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"),
    )
