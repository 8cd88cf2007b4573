import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from edlake.operators import profiling


def test_box_stats_worked_example(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (None, 5.0), (1, None)],
                               "admitted int, wait_time_minutes double")
    r = profiling.box_stats(df).collect()[0]
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (4, 1.75, 2.5, 4.75)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 4.75, 1)
    rows = profiling.outlier_rows(df.withColumn("patient_id", F.lit("x")).withColumn("event_datetime", F.lit(None).cast("timestamp_ntz"))
                                  .withColumn("department", F.lit("d")), profiling.box_stats(df)).collect()
    assert [(r["wait_time_minutes"], r["side"]) for r in rows] == [(10.0, "high")]


def test_box_stats_against_brute_force(spark):
    rnd = random.Random(3)
    values = [float(rnd.randint(0, 60)) for _ in range(301)] + [200.0, 250.0, -40.0]
    df = spark.createDataFrame([(0, v) for v in values], "admitted int, wait_time_minutes double")
    r = profiling.box_stats(df).collect()[0]
    s = sorted(values)

    def pct(p):
        pos = p * (len(s) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])

    q1, q3 = pct(0.25), pct(0.75)
    iqr = q3 - q1
    low = min(v for v in s if v >= q1 - 1.5 * iqr)
    high = max(v for v in s if v <= q3 + 1.5 * iqr)
    assert (r["q1"], r["q3"]) == pytest.approx((q1, q3))
    assert (r["whisker_low"], r["whisker_high"]) == (min(low, q1), max(high, q3))
    assert r["outliers"] == sum(1 for v in s if v < min(low, q1) or v > max(high, q3))


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(5)
    values = [float(rnd.randint(0, 500)) for _ in range(20_000)]
    df = spark.createDataFrame([("d", v) for v in values], "department string, wait_time_minutes double")
    r = profiling.approx_percentiles(df, "department", "wait_time_minutes").collect()[0]
    n = len(values)
    for p, q in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        assert q in set(values)
        below = sum(1 for v in values if v < q) / n
        at_or_below = sum(1 for v in values if v <= q) / n
        assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_approx_distinct_within_error(spark):
    rows = [(dt.date(2024, 1, 1 + i % 3), f"MRN{i % 2500:09d}") for i in range(30_000)]
    fact = spark.createDataFrame(rows, "date_id date, patient_id string")
    for r in profiling.approx_distinct_patients_per_day(fact).collect():
        exact = len({p for d, p in rows if d == r["event_date"]})
        assert abs(r["approx_patients"] - exact) <= 0.05 * exact + 1


def test_late_arrival_lower_median(spark):
    silver = spark.createDataFrame(
        [("f", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, s)) for s in (0, 10, 20, 30)],
        "source_file string, event_date date, event_datetime timestamp_ntz",
    )
    manifest = spark.createDataFrame([("f", dt.datetime(2024, 1, 9, 0, 0, 0, 500000))],
                                     "source_file string, received_at timestamp_ntz")
    r = profiling.late_arrival_profile(silver, manifest).collect()[0]
    base = 8 * 86400
    assert r["encounters"] == 4 and r["late_rows"] == 4
    assert r["max_lag_seconds"] == base and r["median_lag_seconds"] == base - 20


def test_rolling_window_uses_calendar_days(spark):
    fact = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 1), 0), (dt.date(2024, 1, 7), None), (dt.date(2024, 1, 8), 1)],
        "date_id date, admitted int",
    )
    got = {r["event_date"]: (r["encounters"], r["rolling_encounters"], r["rolling_admission_rate"])
           for r in profiling.rolling_volume(fact).collect()}
    assert got[dt.date(2024, 1, 7)] == (1, 3, 0.5)
    assert got[dt.date(2024, 1, 8)] == (1, 2, 1.0)


def test_name_variants(spark):
    silver = spark.createDataFrame([("General Practice",), ("general practice",), ("General Practice",),
                                    ("Renal",), ("Orthopédie",), ("Orthopedie",)], "department string")
    got = {r["department"]: (r["name_key"], r["variants"]) for r in profiling.department_name_variants(silver).collect()}
    assert set(got) == {"General Practice", "general practice", "General Practice"}
    assert all(v == ("general practice", 3) for v in got.values())
