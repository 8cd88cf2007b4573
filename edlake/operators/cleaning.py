"""Bronze to silver: time parsing, deduplication, typing, range checks.

The steps run in this order, which decides what counts as a duplicate:

1. parse ``merged_datetime`` (the parsed value takes part in comparison);
2. keep one copy of rows equal in every column but ``source_file``, the
   copy of the earliest-received file (ties: smallest file name);
3. derive arrival and event times and the calendar features;
4. coerce numbers, map the admission flag, drop out-of-range rows and
   trim the categorical columns.

Rows meet the manifest of files once, which carries each file's validity and
delivery time, and are then grouped by the compared columns, with a partial
step before the shuffle. Files have numbers in the order of their delivery, and
the smallest number of a group gives its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edlake.functions.once import computed_once
from edlake.functions.text import (
    admission_label,
    category_or_missing,
    plain_double,
)
from edlake.functions.timeparse import TIMESTAMP_FORMATS, combine_date_time, parse_wall_clock

# Inclusive bounds of the range checks; None means unbounded.
AGE_RANGE = (0.0, 120.0)
WAIT_RANGE = (0.0, None)
SATISFACTION_RANGE = (0.0, 10.0)

# Columns compared by deduplication (every column but source_file).
DEDUP_COLUMNS: tuple[str, ...] = (
    "patient_id", "admission_date", "admission_time", "merged_datetime",
    "gender", "age", "race", "department", "admitted_raw",
    "satisfaction_score", "wait_time_minutes", "intake_note",
)

CATEGORICAL_COLUMNS: tuple[str, ...] = ("gender", "race", "department")


def parse_merged(scan: DataFrame, formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    return scan.withColumn("merged_datetime", parse_wall_clock("merged_datetime", formats))


def derive_event_time(df: DataFrame, formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """Arrival time from date and time text, the event time (registration
    time, else arrival) and its calendar parts (weekday Monday = 0)."""
    arrival = parse_wall_clock(combine_date_time("admission_date", "admission_time"), formats)
    return (
        df.withColumn("arrival_datetime", arrival)
        .withColumn("event_datetime", F.coalesce("merged_datetime", "arrival_datetime"))
        .withColumn("event_date", F.to_date("event_datetime"))
        .withColumn("event_hour", F.hour("event_datetime"))
        .withColumn("event_dayofweek", F.weekday("event_datetime"))
        .withColumn("event_month", F.month("event_datetime"))
    )


def delivery_order(manifest: DataFrame) -> DataFrame:
    """``source_file``, ``received_at`` and ``delivery``, a number that rises with
    the time of delivery and then with the file's name: the millisecond, and the
    place among its files."""
    millisecond = F.coalesce(F.unix_millis(F.col("received_at").cast("timestamp")), F.lit(0)).alias("at")
    files = manifest.groupBy(millisecond).agg(F.array_sort(F.collect_list(F.struct("received_at", "source_file"))).alias("files"))
    files = files.select("at", F.posexplode("files").alias("place", "file"))
    return files.select("file.*", (F.shiftleft("at", 20) + F.col("place")).alias("delivery"))


def deduplicate(scan: DataFrame, manifest: DataFrame,
                columns: Sequence[str] = DEDUP_COLUMNS) -> DataFrame:
    """Keep one copy of rows equal in ``columns`` (NULL equals NULL),
    attributed to the earliest-received file of the group.

    ``scan`` must already hold the parsed ``merged_datetime``. Output has
    ``columns`` plus ``source_file``, ``received_at`` and ``copies`` (the
    number of rows the group had).
    """
    # One small row per file: it goes to the rows, which are shuffled once.
    files = F.broadcast(delivery_order(manifest))
    # Numbers alone are aggregated, so rows are hashed and never sorted.
    groups = scan.join(F.broadcast(files.select("source_file", "delivery")), "source_file").groupBy(*columns).agg(
        F.min("delivery").alias("delivery"), F.count(F.lit(1)).alias("copies"))
    return groups.join(files, "delivery").select(*columns, "copies", "received_at", "source_file")


def row_id(columns: Sequence[str] = DEDUP_COLUMNS) -> Column:
    """128 bits that are equal for rows equal in ``columns`` (NULL equals NULL):
    two hashes that start from different values. A hash passes over NULLs, so
    it also takes in which values are NULL."""
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return F.struct(*[F.xxhash64(F.lit(start), *values).alias(name) for start, name in ((1, "a"), (2, "b"))])


def typed_values(df: DataFrame) -> DataFrame:
    """Numbers from their text, and ``admitted`` from the raw admission flag.
    The range and label checks read these several times a row."""
    numbers = {c: plain_double(c) for c in ("age", "wait_time_minutes", "satisfaction_score")}
    return computed_once(df, numbers | {"admitted": admission_label("admitted_raw")})


def _outside(c: Column, bounds: tuple[float | None, float | None]) -> Column:
    lo, hi = bounds
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < lo)
    if hi is not None:
        cond = cond | (c > hi)
    return c.isNotNull() & cond


def rejection_reasons(age: str = "age", wait: str = "wait_time_minutes",
                      satisfaction: str = "satisfaction_score") -> Column:
    """Array of 'age', 'wait', 'satisfaction' for each failing range check;
    NULL never fails."""
    age, wait, satisfaction = F.col(age), F.col(wait), F.col(satisfaction)
    return F.filter(
        F.array(
            F.when(_outside(age, AGE_RANGE), F.lit("age")),
            F.when(_outside(wait, WAIT_RANGE), F.lit("wait")),
            F.when(_outside(satisfaction, SATISFACTION_RANGE), F.lit("satisfaction")),
        ),
        lambda x: x.isNotNull(),
    )


def in_range(age: str = "age", wait: str = "wait_time_minutes", satisfaction: str = "satisfaction_score") -> Column:
    return ~(
        _outside(F.col(age), AGE_RANGE)
        | _outside(F.col(wait), WAIT_RANGE)
        | _outside(F.col(satisfaction), SATISFACTION_RANGE)
    )


def label_domain() -> Column:
    """Labels must be 0, 1 or NULL. After :func:`typed_values` this
    removes nothing; it guards callers that bring their own labels."""
    return F.coalesce(F.col("admitted").isin(0, 1), F.lit(True))


def trim_categoricals(df: DataFrame, missing_label: str | None = "nan",
                      columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    for c in columns:
        df = df.withColumn(c, category_or_missing(c, missing_label))
    return df


SILVER_OUTPUT: tuple[str, ...] = (
    "patient_id", "admission_date", "admission_time", "merged_datetime",
    "gender", "age", "race", "department", "satisfaction_score",
    "wait_time_minutes", "intake_note", "source_file", "arrival_datetime",
    "event_datetime", "event_date", "event_hour", "event_dayofweek",
    "event_month", "admitted",
)


def deduplicated_rows(scan: DataFrame, manifest: DataFrame,
                      formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """Deduplicated, typed rows before the range filter and trimming.

    Carries ``received_at`` and ``copies`` besides the silver columns and
    ``admitted_raw``.
    """
    deduped = deduplicate(parse_merged(scan, formats), manifest)
    return typed_values(derive_event_time(deduped, formats))


def silver_from_deduplicated(rows: DataFrame, missing_label: str | None = "nan", keep: Sequence[str] = ()) -> DataFrame:
    kept = trim_categoricals(rows.where(in_range() & label_domain()), missing_label)
    return kept.select(*SILVER_OUTPUT, *keep)


def silver_values(scan: DataFrame, missing_label: str | None = "nan",
                  formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """Silver-shaped rows *before* deduplication (copies kept).

    Deduplication keeps at least one copy of every group and the range
    filter only reads grouped columns, so the set of distinct values of any
    silver column is the same here as in silver. Dimensions built from
    distinct values therefore read these rows and skip the deduplication
    shuffle; counts must still come from silver.
    """
    rows = typed_values(derive_event_time(parse_merged(scan, formats), formats))
    return trim_categoricals(rows.where(in_range() & label_domain()), missing_label)


def identified_rows(scan: DataFrame, formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """Typed rows with all copies, whose ``row_id`` is the same for copies.

    A caller that reads few columns groups by the id and those: it shuffles
    them alone, where :func:`deduplicate` shuffles all compared columns."""
    return typed_values(derive_event_time(parse_merged(scan, formats).withColumn("row_id", row_id()), formats))


def silver_columns(scan: DataFrame, columns: Sequence[str], missing_label: str | None = "nan",
                   formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """``row_id`` and ``columns`` of every silver row. Copies may differ in
    ``source_file``, so that can't be one of them."""
    rows = identified_rows(scan, formats).where(in_range() & label_domain())
    return trim_categoricals(rows, missing_label).select("row_id", *columns).distinct()


def range_rejects(scan: DataFrame, manifest: DataFrame,
                  formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """Deduplicated rows the range filter drops, with the reasons.

    Copies fail the same checks, so only rows that fail are compared."""
    numbers = {f"_{c}": plain_double(c) for c in ("age", "wait_time_minutes", "satisfaction_score")}
    failing = computed_once(scan, numbers).where(~in_range(*numbers)).select(*scan.columns)
    return deduplicated_rows(failing, manifest, formats).select(
        "patient_id", "source_file", "age", "wait_time_minutes", "satisfaction_score",
        rejection_reasons().alias("reasons"),
    )
