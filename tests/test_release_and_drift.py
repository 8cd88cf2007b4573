"""De-identified releases, feature drift and volume forecasts on small made-up rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edlake.operators import features as feat
from edlake.operators.drift import feature_drift
from edlake.operators.forecasting import volume_forecast
from edlake.operators.release import deidentified
from fixtures import counted_reads

SILVER = ("patient_id string, gender string, race string, age double, department string, event_date date, event_hour int, "
          "wait_time_minutes double, satisfaction_score double, admitted int, intake_note string")


def encounter(patient, gender="Female", race="White", age=34.0):
    return patient, gender, race, age, "Surgery", dt.date(2024, 1, 2), 3, 10.0, None, 1, "a made-up note"


def test_release_suppresses_rare_groups_and_keeps_rows(spark):
    rows = [encounter(f"P{i % 5}") for i in range(8)] + [encounter(" P0 "), encounter(None)]
    rows += [encounter(f"P{i}", gender=None, age=None) for i in range(5)]
    rows += [encounter("P9", race="Other")] * 7 + [encounter(None, race="Other")] * 7
    silver = spark.createDataFrame(rows, SILVER)
    found = deidentified(silver, b"a key made up for this test").collect()
    assert len(found) == len(rows)
    shown = [r for r in found if not r.suppressed]
    assert {(r.gender, r.race, r.age_band) for r in shown} == {("Female", "White", 30), (None, "White", None)}
    assert len(shown) == 15 and all(r.gender is r.race is r.age_band is None for r in found if r.suppressed)
    tokens = {r.patient_token for r in found}
    assert len(tokens - {None}) == 6 and sum(r.patient_token is None for r in found) == 8
    assert not {"patient_id", "intake_note", "source_file", "event_datetime"} & set(found[0].asDict())

    again = {r.patient_token for r in deidentified(silver, b"a key made up for this test").collect()}
    other = {r.patient_token for r in deidentified(silver, b"another made-up key").collect()}
    assert again == tokens and other & tokens == {None}
    with pytest.raises(ValueError):
        deidentified(silver, b"")


def plain_drift(asked, known, numeric):
    values = set(asked) | set(known)

    def share(xs, x):
        return sum(v <= x if numeric else v == x for v in xs) / len(xs)

    gaps = [abs(share(asked, x) - share(known, x)) for x in values]
    return max(gaps) if numeric else sum(gaps) / 2


def test_drift_equals_plain_distances(spark):
    rng = random.Random(8)

    def row(shift):
        return (float(rng.randrange(20 + shift)), rng.choice(["Female", "Male", "X"][: 2 + shift]), rng.choice(["White", "nan", "Asian"]),
                rng.choice([1, 2, 3 + shift, None]), rng.randrange(24), rng.randrange(7), rng.choice([1.5, 2.0, 9.0 + shift]))

    columns = feat.TRAINING_COLUMNS[:-1]
    known = [row(0) for _ in range(150)]
    asked = [(dt.datetime(2024, 1 + i % 2, 5), *(x if x is not None else 7 for x in row(1))) for i in range(80)]
    types = "age double, gender string, race string, department_id int, event_hour int, event_dayofweek int, wait_time_minutes double"
    found = feature_drift(spark.createDataFrame(asked, "received_at timestamp, " + types), spark.createDataFrame(known, types)).collect()
    assert len(found) == 2 * len(columns)
    for r in found:
        k = columns.index(r.feature)
        month = [a[k + 1] for a in asked if a[0].month == r.month_start.month]
        rest = [x[k] for x in known if x[k] is not None and x[k] != "nan"]
        assert r.requests == 40 and r.drift == pytest.approx(plain_drift(month, rest, r.feature in feat.NUMERIC_FEATURES))


def test_drift_reads_requests_and_training_rows_once(spark):
    types = "age double, gender string, race string, department_id int, event_hour int, event_dayofweek int, wait_time_minutes double"
    row = (40.0, "Female", "White", 3, 9, 1, 12.0)
    asked, requests_read = counted_reads(spark.createDataFrame([(dt.datetime(2024, 3, 5), *row)] * 5, "received_at timestamp, " + types))
    known, training_read = counted_reads(spark.createDataFrame([row] * 7, types))
    assert {r.drift for r in feature_drift(asked, known).collect()} == {0.0}
    assert (requests_read.value, training_read.value) == (5, 7)


def history(site, days, busy):
    """A made-up site with more encounters on one weekday and none on another."""
    first = dt.date(2024, 1, 1)
    return [(site, first + dt.timedelta(days=d)) for d in range(days) for _ in range({busy: 9, (busy + 3) % 7: 0}.get(d % 7, 4))]


def forecast(spark, rows):
    silver = spark.createDataFrame([(f"{s}.csv", d) for s, d in rows], "source_file string, event_date date")
    files = silver.select("source_file", F.split("source_file", "[.]")[0].alias("site_code")).distinct()
    return {(r.site_code, r.event_date): r for r in volume_forecast(silver, files).collect()}


def test_forecast_learns_the_week_and_never_looks_ahead(spark):
    rows = history("a", 140, 2) + history("b", 56, 5) + history("short", 55, 1)
    found = forecast(spark, rows)
    counts = defaultdict(int)
    for key in rows:
        counts[key] += 1
    last = {s: max(d for t, d in rows if t == s) for s in "ab"}
    assert set(found) == {(s, last[s] + dt.timedelta(days=k)) for s in "ab" for k in range(-27, 29)}
    for (site, date), r in found.items():
        ahead = date > last[site]
        assert r.segment == ("future" if ahead else "holdout")
        assert r.actual == (None if ahead else counts[site, date])
        assert r.forecast == pytest.approx(counts[site, date - dt.timedelta(days=56 if ahead else 28)])

    more = forecast(spark, rows + [("a", last["a"])] * 500)
    assert all(more[k].forecast == r.forecast for k, r in found.items() if r.segment == "holdout")
