"""Profiles of the intake and silver data: spellings, name variants,
re-deliveries, lateness, missing values, distributions and percentiles.

Exact percentiles use Spark's ``percentile`` aggregate, whose partial buffer
holds one counter per distinct value, so memory follows the number of
distinct values in a group (small for minutes and ages), not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edlake import schemas
from edlake.functions.text import admission_label, col_of, name_key

LATE_AFTER_SECONDS = 7 * 24 * 3600


def admission_flag_spellings(scan: DataFrame) -> DataFrame:
    """One row per exact raw flag text (NULL is one group) with its count
    and the label it maps to."""
    return scan.groupBy("admitted_raw").agg(F.count(F.lit(1)).alias("rows")).select(
        "admitted_raw", "rows", admission_label("admitted_raw").alias("admitted")
    )


def department_name_variants(silver: DataFrame) -> DataFrame:
    """Department names that collide once case and spacing are ignored.

    Counts per exact name first (one row per name), then the variant count
    per key over that small table.
    """
    per_name = silver.groupBy("department").agg(F.count(F.lit(1)).alias("encounters"))
    keyed = per_name.withColumn("name_key", name_key("department"))
    w = Window.partitionBy("name_key")
    return keyed.withColumn("variants", F.count(F.lit(1)).over(w)).where(F.col("variants") >= 2).select(
        "name_key", "department", "encounters", F.col("variants").cast("bigint")
    )


def redelivered_encounters(encounter_intake: DataFrame, manifest: DataFrame) -> DataFrame:
    """Eleven-column raw tuples delivered in two or more files.

    Two map-side combined aggregations: per (tuple, file), then per tuple.
    """
    raw = list(schemas.RAW_CSV_COLUMNS)
    per_file = encounter_intake.groupBy(*raw, "source_file").agg(F.count(F.lit(1)).alias("n"))
    with_time = per_file.join(manifest.select("source_file", "received_at"), "source_file", "left")
    per_tuple = with_time.groupBy(*raw).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n").alias("n_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).where(F.col("n_files") >= 2)
    return per_tuple.select(
        *[F.col(c).alias(schemas.STANDARD_NAMES[c]) for c in raw],
        F.col("n_files").cast("bigint"), F.col("n_rows").cast("bigint"),
        "first_received_at", "last_received_at",
    )


def lag_seconds(later: str | F.Column, earlier: str | F.Column) -> F.Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", col_of(earlier), col_of(later))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_arrival_profile(silver: DataFrame, manifest: DataFrame,
                         late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per event date: rows, rows landing over a week late, the largest and
    the exact lower median (smaller middle value for an even count) of the
    delivery lag in seconds.

    Rows are first counted per (date, lag); every figure then comes from
    one sort-based window pass per date over distinct lags, which spills
    rather than holding a large hash map, and the cleaned rows are read
    once.
    """
    timed = silver.where(F.col("event_date").isNotNull()).select("source_file", "event_date", "event_datetime")
    lagged = timed.join(F.broadcast(manifest.select("source_file", "received_at")), "source_file").select(
        "event_date", lag_seconds("received_at", "event_datetime").alias("lag")
    )
    counts = lagged.groupBy("event_date", "lag").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("event_date").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("event_date")
    ranked = counts.select(
        "event_date", "lag", "_c",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
        F.sum(F.when(F.col("lag") > late_after_seconds, F.col("_c")).otherwise(0)).over(whole).alias("_late"),
        F.max("lag").over(whole).alias("_max"),
    )
    middle = F.floor((F.col("_n") + 1) / 2)
    return ranked.where((F.col("_cum") >= middle) & (F.col("_cum") - F.col("_c") < middle)).select(
        "event_date",
        F.col("_n").cast("bigint").alias("encounters"),
        F.col("_late").cast("bigint").alias("late_rows"),
        F.col("_max").cast("bigint").alias("max_lag_seconds"),
        F.col("lag").cast("bigint").alias("median_lag_seconds"),
    )


def null_profile(silver: DataFrame) -> DataFrame:
    """Per column: real NULLs, exact 'nan' texts (text columns only) and the
    row count, from one aggregation pass."""
    cols = silver.columns
    string_cols = {f.name for f in silver.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"__null_{i}"))
        nan = F.count(F.when(F.col(c) == "nan", 1)) if c in string_cols else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"__nan_{i}"))
    one = silver.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_rows"),
                 F.col(f"__nan_{i}").alias("nan_rows"))
        for i, c in enumerate(cols)
    ])
    return one.select(F.inline(entries), F.col("__total").alias("total_rows")).select(
        "column_name", "null_rows", "nan_rows", "total_rows"
    )


def _value_at(pos_col: str) -> F.Column:
    """The value at 0-based sorted position ``pos_col`` of a group, from
    rows of (value, count, running count)."""
    k = F.col(pos_col)
    return F.max(F.when((F.col("_cum") - F.col("_c") <= k) & (k < F.col("_cum")), F.col("_v")))


def box_stats(df: DataFrame, value: str = "wait_time_minutes", group: str = "admitted") -> DataFrame:
    """Box-plot statistics per group: n, quartiles (linear interpolation at
    p(n-1)), whiskers (furthest values within 1.5 IQR, never inside the
    box) and the outlier count. NULL values and groups are left out.

    Everything comes from counts per (group, value): the rows are read
    once, and later steps see one row per distinct value, so a group with
    most of the rows costs no more than its number of distinct values.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    counts = rows.groupBy(group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(group).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    ranked = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = F.lit(p) * (F.col("_n") - 1)
        ranked = ranked.withColumn(f"_{name}_pos", pos).withColumn(f"_{name}_lo", F.floor(pos)).withColumn(
            f"_{name}_hi", F.ceil(pos))
    aggs = [F.first("_n").alias("n")]
    for name in ("q1", "median", "q3"):
        aggs += [F.first(f"_{name}_pos").alias(f"_{name}_pos"), F.first(f"_{name}_lo").alias(f"_{name}_lo"),
                 _value_at(f"_{name}_lo").alias(f"_{name}_vlo"), _value_at(f"_{name}_hi").alias(f"_{name}_vhi")]
    q = ranked.groupBy(group).agg(*aggs)
    for name in ("q1", "median", "q3"):
        q = q.withColumn(name, F.col(f"_{name}_vlo") + (F.col(f"_{name}_pos") - F.col(f"_{name}_lo"))
                         * (F.col(f"_{name}_vhi") - F.col(f"_{name}_vlo")))
    q = q.select(group, "n", "q1", "median", "q3").withColumn(
        "_lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    ).withColumn("_hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    v = F.col("_v")
    # A value is below whisker_low exactly when it is below the low fence
    # (no value lies between the two), and likewise on the high side.
    w = counts.join(q.select(group, "_lo_fence", "_hi_fence"), group).groupBy(group).agg(
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("_low"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("_high"),
        F.sum(F.when((v < F.col("_lo_fence")) | (v > F.col("_hi_fence")), F.col("_c")).otherwise(0)).alias("outliers"),
    )
    return q.join(w, group).select(
        F.col(group), F.col("n").cast("bigint"), "q1", "median", "q3",
        F.least(F.col("_low"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_high"), F.col("q3")).alias("whisker_high"),
        F.col("outliers").cast("bigint"),
    )


def outlier_rows(silver: DataFrame, stats: DataFrame, value: str = "wait_time_minutes",
                 group: str = "admitted",
                 columns: Sequence[str] = ("patient_id", "event_datetime", "department")) -> DataFrame:
    """Rows beyond the whiskers of their group, with the side. ``stats`` has one
    row per group and goes to the rows, as one group may hold most of them."""
    v = F.col(value)
    joined = silver.where(F.col(group).isNotNull() & v.isNotNull()).join(
        F.broadcast(stats.select(group, "whisker_low", "whisker_high")), group
    )
    side = F.when(v < F.col("whisker_low"), "low").when(v > F.col("whisker_high"), "high")
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).select(
        *columns, value, group, "side"
    )


def exact_percentiles(df: DataFrame, group: str, value: str,
                      probs: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """n (non-NULL values) and exact linear-interpolated percentiles per
    group; NULL percentiles when a group has no value."""
    names = [f"p{int(round(p * 100))}" for p in probs]
    agg = df.groupBy(group).agg(
        F.count(value).alias("n"), F.percentile(value, list(probs)).alias("_p")
    )
    return agg.select(group, F.col("n").cast("bigint"), *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def approx_percentiles(df: DataFrame, group: str, value: str,
                       probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group with rank error about
    1 / ``accuracy``; each result is one of the group's values. Groups with
    no value are left out."""
    names = [f"p{int(round(p * 100))}" for p in probs]
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(value).alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("_p")
    )
    return agg.select(group, F.col("n").cast("bigint"), *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_patients_per_day(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact rows and a HyperLogLog++ estimate of distinct
    patients (relative standard deviation ``rsd``)."""
    dated = fact.where(F.col("date_id").isNotNull())
    return dated.groupBy(F.col("date_id").alias("event_date")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("approx_patients"),
    )


def distinct_patients_per_department(fact: DataFrame) -> DataFrame:
    return fact.groupBy("department").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("patient_id").alias("patients"),
    )


def patient_visit_counts(silver: DataFrame) -> DataFrame:
    """Per patient: visits, first and last visit, distinct known
    departments and admissions. Partial aggregation keeps the placeholder
    walk-in id (a tenth of all rows) from landing whole in one task."""
    known = silver.where(F.col("patient_id").isNotNull())
    return known.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("event_datetime").alias("first_visit"),
        F.max("event_datetime").alias("last_visit"),
        F.countDistinct(F.when(F.col("department") != "nan", F.col("department"))).alias("departments"),
        F.coalesce(F.sum("admitted"), F.lit(0)).cast("bigint").alias("admissions"),
    )


def rolling_volume(fact: DataFrame, days: int = 7) -> DataFrame:
    """Per observed date: its rows, and rows and admission rate over the
    ``days`` calendar days ending on it. Aggregates per day first, so the
    range window runs over one row per day."""
    daily = fact.where(F.col("date_id").isNotNull()).groupBy(F.col("date_id").alias("event_date")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("admitted").alias("_admitted"),
        F.count("admitted").alias("_labelled"),
    ).withColumn("_day", F.unix_date("event_date"))
    w = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "event_date",
        F.col("encounters").cast("bigint"),
        F.sum("encounters").over(w).cast("bigint").alias("rolling_encounters"),
        F.try_divide(F.sum("_admitted").over(w), F.sum("_labelled").over(w)).alias("rolling_admission_rate"),
    )


def satisfaction_histogram(fact: DataFrame) -> DataFrame:
    """Rows per (department, score) and their share of the department's
    scored rows."""
    scored = fact.where(F.col("satisfaction_score").isNotNull())
    counts = scored.groupBy("department", "satisfaction_score").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("department")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))

