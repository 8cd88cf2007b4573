import datetime as dt

from pyspark.sql import functions as F

from edlake.functions.text import admission_label, na_to_null, name_key, plain_double, unicode_trim
from edlake.functions.timeparse import parse_wall_clock


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_na_tokens_are_exact_and_untrimmed(spark):
    got = one_column(spark, ["None", " None", "nan", "NaN", "", "n/a", "N/A ", "x", None], na_to_null)
    assert got == [None, " None", None, None, None, None, "N/A ", "x", None]


def test_unicode_trim_strips_tabs_and_no_break_spaces(spark):
    got = one_column(spark, [" a ", "\tb ", "c ", "  ", "d e"], unicode_trim)
    assert got == ["a", "b", "c", "", "d e"]


def test_plain_decimal_only(spark):
    values = ["45", " 45", "45.0", "1e1", "-1", ".5", "abc", "NaN", "inf", "12d", "3f", "0x1p3", "1.2.3", None]
    got = one_column(spark, values, plain_double)
    assert got == [45.0, 45.0, 45.0, 10.0, -1.0, 0.5, None, None, None, None, None, None, None, None]


def test_admission_flag_spellings(spark):
    values = ["Admission", "Not Admission", " YES ", " no ", "1", "0", "true", "FALSE", "1.0", "maybe",
              "Not  Admission", None]
    got = one_column(spark, values, admission_label)
    assert got == [1, 0, 1, 0, 1, 0, 1, 0, None, None, None, None]


def test_name_key_collapses_case_and_spacing(spark):
    got = one_column(spark, [" General Practice\t", "general  practice", "Orthopédie"], name_key)
    assert got == ["general practice", "general practice", "orthopédie"]


def test_timestamp_formats_in_order(spark):
    values = ["2024-01-06 10:15:00", "1/6/2024 9:05:00", "1/6/2024 9:05:00 PM", "1/6/2024 21:05",
              "2024-02-30 10:00:00", "junk", " 2024-01-06 10:15:00", "2024-01-06 10:15", None]
    got = one_column(spark, values, parse_wall_clock)
    assert got == [
        dt.datetime(2024, 1, 6, 10, 15), dt.datetime(2024, 1, 6, 9, 5), dt.datetime(2024, 1, 6, 21, 5),
        dt.datetime(2024, 1, 6, 21, 5), None, None, None, None, None,
    ]


def test_wall_clock_survives_a_daylight_saving_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    from edlake.config import prepare_session
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        prepare_session(spark)
        got = one_column(spark, ["2024-03-10 02:30:00"], parse_wall_clock)
        assert got == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_shape_guard_never_rejects_a_parsable_text(spark):
    import random
    from edlake.functions.timeparse import TIMESTAMP_FORMATS
    rnd = random.Random(11)
    texts = []
    for _ in range(300):
        t = dt.datetime(2020, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 5 * 365 * 86400))
        hour12 = t.hour % 12 or 12
        texts += [
            t.strftime("%Y-%m-%d %H:%M:%S"),
            f"{t.month}/{t.day}/{t.year} {t.hour}:{t.minute:02d}:{t.second:02d}",
            f"{t.month:02d}/{t.day:02d}/{t.year} {t.hour:02d}:{t.minute:02d}:{t.second:02d}",
            f"{t.month}/{t.day}/{t.year} {hour12}:{t.minute:02d}:{t.second:02d} {'AM' if t.hour < 12 else 'pm'}",
            f"{t.month}/{t.day}/{t.year} {t.hour}:{t.minute:02d}",
        ]
    texts += ["2024-1-9 10:00:00", "13/45/2024 25:61", "1/2/2023 009:03:05", "junk", ""]
    df = spark.createDataFrame([(x,) for x in texts], "v string")
    guarded = df.select(parse_wall_clock("v").alias("g"),
                        F.coalesce(*[F.try_to_timestamp("v", F.lit(f)) for f in TIMESTAMP_FORMATS])
                        .cast("timestamp_ntz").alias("u")).collect()
    assert all(r["g"] == r["u"] for r in guarded)


def test_numbers_beyond_doubles_are_missing(spark):
    from edlake.functions.text import plain_double
    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",)], "x string")
    assert [r[0] for r in rows.select(plain_double("x")).collect()] == [None, None, 1000.0]
