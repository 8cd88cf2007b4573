import datetime as dt

import pytest

from edlake import schemas
from edlake.operators import requests as req
from fixtures import counted_reads

T0 = dt.datetime(2024, 1, 1, 8, 0)

# Request bodies made up for the test, including malformed ones.
BODIES = [
    '{"age": 45, "gender": "Male", "race": "White", "department_id": 1, "event_hour": 14, "event_dayofweek": 2, "wait_time_minutes": 30}',
    '{"age": "7", "gender": "Female", "race": "", "department_id": 14.0, "event_hour": "9", "event_dayofweek": 0, "wait_time_minutes": 0.5}',
    '{"age": 121, "gender": 5, "race": null, "department_id": 13.5, "event_hour": 24, "event_dayofweek": 7, "wait_time_minutes": -1}',
    '{"age": 45, "gender": "Male"',
    '',
    '[1, 2]',
    '{"age": 0, "gender": "Other", "race": "White", "department_id": 999, "event_hour": 0, "event_dayofweek": 6, "wait_time_minutes": 0, "extra": 1}',
    '{"gender": "Male", "race": "White", "department_id": 1, "event_hour": 1, "event_dayofweek": 1, "wait_time_minutes": "x"}',
]


@pytest.fixture()
def requests(spark):
    rows = [(i + 1, T0 + dt.timedelta(days=i % 3, seconds=i), "dashboard" if i % 2 else "Dashboard ", b)
            for i, b in enumerate(BODIES)]
    rows.append((100, T0 + dt.timedelta(days=40), "dashboard", BODIES[0]))
    return spark.createDataFrame(rows, schemas.ADMISSION_REQUESTS)


def test_parse(requests):
    got = {r["request_id"]: r for r in req.parse_admission_requests(requests).collect()}
    a = got[1]
    assert a["body_ok"] and (a["age"], a["department_id"], a["event_hour"]) == (45.0, 1, 14)
    b = got[2]
    assert (b["age"], b["race"], b["department_id"], b["event_hour"], b["wait_time_minutes"]) == (7.0, "", 14, 9, 0.5)
    c = got[3]
    assert c["gender"] is None and c["race"] is None and c["department_id"] is None and c["event_hour"] == 24
    for bad in (4, 5, 6):
        assert not got[bad]["body_ok"] and got[bad]["age"] is None
    assert got[8]["wait_time_minutes"] is None and got[8]["age"] is None


def test_validate(requests):
    got = {r["request_id"]: (r["errors"], r["valid"]) for r in req.validate_scoring_rows(req.parse_admission_requests(requests)).collect()}
    assert got[1] == ([], True) and got[2] == ([], True) and got[7] == ([], True)
    assert got[3][0] == ["age", "gender", "race", "department_id", "event_hour", "event_dayofweek", "wait_time_minutes"]
    assert got[4] == (["body"], False) and got[5] == (["body"], False)
    assert got[8][0] == ["age", "wait_time_minutes"]


def test_summaries(requests):
    summary = req.request_rejections_summary(requests).collect()
    per_day = {}
    for r in summary:
        per_day.setdefault(r["request_date"], {})[r["field"]] = (r["rejected_requests"], r["total_requests"])
    assert per_day[dt.date(2024, 1, 1)]["body"] == (1, 3)
    volume = {(r["month_start"], r["client"]): (r["requests"], r["valid_requests"], r["repeated_bodies"])
              for r in req.request_volume_by_client(requests).collect()}
    assert volume[(dt.date(2024, 2, 1), "dashboard")] == (1, 1, 1)
    assert sum(v[0] for v in volume.values()) == 9


@pytest.mark.parametrize("tail", [" xyz", "{}", " {}", "] {}", "} {}", ", {}", ', "w": 2', "]", "}", ", null"])
def test_text_after_the_object_makes_a_body_invalid(spark, tail):
    rows = spark.createDataFrame([(1, T0, "dashboard", BODIES[0] + tail), (2, T0, "dashboard", BODIES[0] + " \n")], schemas.ADMISSION_REQUESTS)
    got = {r["request_id"]: r["body_ok"] for r in req.parse_admission_requests(rows).collect()}
    assert got == {1: False, 2: True}


def test_numbers_beyond_doubles_are_missing(spark):
    body = BODIES[0].replace('"age": 45', '"age": "1e999"').replace('"wait_time_minutes": 30', '"wait_time_minutes": 1e999')
    row = req.parse_admission_requests(spark.createDataFrame([(1, T0, "dashboard", body)], schemas.ADMISSION_REQUESTS)).first()
    assert row["age"] is None and row["wait_time_minutes"] is None


def test_choosing_valid_requests_parses_each_body_once(requests):
    valid = req.validate_scoring_rows(req.parse_admission_requests(requests)).where("valid")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("variant" in line or "parse_json" in line for line in filters)


def test_rejections_are_counted_in_one_pass(spark):
    """The bodies are made up for the test."""
    bodies = ["[]", "{}", '{"age": 200, "gender": "Female", "race": "White", "department_id": 1, "event_hour": 1, "event_dayofweek": 1, '
              '"wait_time_minutes": 1}']
    rows = spark.createDataFrame([(i, dt.datetime(2024, 5, 1, 7), "c", b) for i, b in enumerate(bodies)],
                                 "request_id long, received_at timestamp, client string, body string")
    counted, read = counted_reads(rows)
    found = {r.field: (r.rejected_requests, r.total_requests) for r in req.request_rejections_summary(counted).collect()}
    assert found["age"] == (2, 3) and found["body"] == (1, 3) and found["gender"] == (1, 3) and len(found) == 8
    assert read.value == 3
