"""Queries about encounters in time, on made-up rows and against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest

from edlake.operators import visits
from edlake.plans.context import EncounterData

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2024, 1, 1, 8)
SCHEMA = ("patient_id string, event_datetime timestamp_ntz, arrival_datetime timestamp_ntz, event_date date, department string, "
          "admitted int, wait_time_minutes double, source_file string")


def silver(spark, rows):
    full = [(p, t, a, t.date() if t else None, d, adm, w, "f") for p, t, a, d, adm, w in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_readmissions(spark):
    rows = [("A", T0, "x"), ("A", T0, "x"), ("A", T0, "y"), (" A ", T0 + 30 * DAY, "x"), ("B", T0, "x"), ("B", T0 + 30 * DAY + dt.timedelta(microseconds=1), "x"),
            ("MRN000000000", T0, "x"), ("MRN000000000", T0 + DAY, "x"), (None, T0, "x"), ("", T0, "x"), ("C", None, "x")]
    got = {(r.month_start.month, r.department): (r.encounters, r.followed_encounters, r.readmission_rate)
           for r in visits.readmissions(silver(spark, [(p, t, None, d, 0, 1.0) for p, t, d in rows])).collect()}
    assert got == {(1, "x"): (4, 1, 0.25), (1, "y"): (1, 1, 1.0)}


def test_prior_visits_look_only_back(spark):
    rows = [("A", T0, 1), ("A", T0, 0), ("A", T0 + DAY, 0), (" A", T0 + 3 * DAY, None), ("MRN000000000", T0, 1), (None, T0, 1), ("A", None, 1)]
    found = visits.prior_utilisation(silver(spark, [(p, t, None, "x", a, 1.0) for p, t, a in rows])).collect()
    got = sorted(((r.patient_id, r.event_datetime, r.prior_visits, r.prior_admissions, r.days_since_last_visit) for r in found), key=str)
    assert got == sorted([("A", T0, 0, 0, None), ("A", T0, 0, 0, None), ("A", T0 + DAY, 1, 1, 1.0), (" A", T0 + 3 * DAY, 2, 1, 2.0),
                          ("MRN000000000", T0, None, None, None), (None, T0, None, None, None), ("A", None, None, None, None)], key=str)


def test_drift_needs_eight_weeks_and_a_wide_gap(spark):
    waits = [10.0, 12.0] * 4 + [11.0, 40.0]
    rows = [("A", T0 + 7 * i * DAY, None, "x", 0, w) for i, w in enumerate(waits)] + [("A", T0, None, "y", 0, 5.0), ("A", T0, None, "y", 0, None)]
    got = {(r.department, (r.week_start - T0.date()).days // 7): r for r in visits.wait_time_drift(silver(spark, rows)).collect()}
    assert [got["x", i].drifted for i in range(10)] == [None] * 8 + [False, True]
    assert got["x", 8].baseline_mean == 11 and got["y", 0].waits == 1 and got["y", 0].baseline_p90 is None


def test_census(spark):
    files = spark.createDataFrame([("f", "ed01")], "source_file string, site_code string")
    rows = [("A", T0, T0, "x", 0, 90.0), ("B", T0, T0 + dt.timedelta(minutes=90), "x", 0, 10.5), ("C", T0 + dt.timedelta(minutes=30), None, "x", 0, 45.0),
            ("D", T0, T0, "x", 0, 0.0), ("E", T0, T0, "x", 0, 10081.0), ("F", None, None, "x", 0, 5.0), ("G", T0, T0, "x", 0, None)]
    got = {r.hour_start: (r.peak_waiting, r.waiting_minutes) for r in visits.waiting_room_census(silver(spark, rows), files).collect()}
    assert got == {T0: (2, 90.0), T0 + dt.timedelta(hours=1): (2, 55.5)}


def test_prior_visits_and_census_on_the_tables(spark, small_dir):
    data = EncounterData(spark, small_dir)
    rows = data.silver.collect()
    seen = defaultdict(set)
    for r in rows:
        if r.patient_id and r.event_datetime:
            seen[r.patient_id.strip()].add(r.event_datetime)
    for r in visits.prior_utilisation(data.silver).where("prior_visits IS NOT NULL").collect():
        assert r.prior_visits == sum(t < r.event_datetime for t in seen[r.patient_id.strip()])
    total = sum(r.wait_time_minutes for r in rows if r.wait_time_minutes and r.wait_time_minutes <= 10080 and (r.arrival_datetime or r.event_datetime))
    census = visits.waiting_room_census(data.silver, data.intake_files).collect()
    assert sum(r.waiting_minutes for r in census) == pytest.approx(total)
