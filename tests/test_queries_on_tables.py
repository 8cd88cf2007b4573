"""Checks of the queries that have no exact SQL statement, on the given
tables: approximation bounds against exact answers, split invariants, and
the balance of the audit."""

import os

import pytest
from pyspark.sql import functions as F

from edlake.operators import features as feat
from edlake.plans import catalog, modeling
from edlake.plans.context import EncounterData


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    approx = {r["department"]: r for r in catalog.approx_wait_quantiles_by_department(spark, folder).collect()}
    waits = {}
    for r in EncounterData(spark, folder).fact.where(F.col("wait_time_minutes").isNotNull()).select(
            "department", "wait_time_minutes").collect():
        waits.setdefault(r["department"], []).append(r["wait_time_minutes"])
    assert set(approx) == set(waits)
    for dep, values in waits.items():
        n = len(values)
        assert approx[dep]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            q = approx[dep][col]
            assert q in values
            assert sum(v < q for v in values) / n <= p + 0.01
            assert sum(v <= q for v in values) / n >= p - 0.01


def test_approx_distinct_patients_within_five_percent(spark, folder):
    got = {r["event_date"]: r for r in catalog.approx_distinct_patients_per_day(spark, folder).collect()}
    exact = EncounterData(spark, folder).fact.where(F.col("date_id").isNotNull()).groupBy("date_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("patient_id").alias("p")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["date_id"]]
        assert g["encounters"] == r["n"]
        assert abs(g["approx_patients"] - r["p"]) <= 0.05 * r["p"] + 1


def test_split_of_training_set(spark, folder):
    split = modeling.stratified_split(spark, folder).cache()
    rows = feat.training_set(EncounterData(spark, folder).fact)
    cols = rows.columns
    assert split.count() == rows.count()
    assert split.select(*cols).exceptAll(rows).count() == 0 and rows.exceptAll(split.select(*cols)).count() == 0
    n = rows.count()
    test = split.where("split = 'test'").count()
    assert test == -(-n // 5)
    by_label = {r["admitted"]: r["count"] for r in split.where("split = 'test'").groupBy("admitted").count().collect()}
    totals = {r["admitted"]: r["count"] for r in rows.groupBy("admitted").count().collect()}
    for label, count in totals.items():
        assert abs(by_label.get(label, 0) - test * count / n) < 1
    again = modeling.stratified_split(spark, folder)
    assert split.exceptAll(again).count() == 0


def test_audit_balances(spark, folder):
    audit = catalog.intake_cleaning_audit(spark, folder).collect()
    for r in audit:
        assert r["rows_read"] == r["duplicates_removed"] + r["range_rejected"] + r["rows_kept"] or not r["valid"]
    assert sum(r["rows_kept"] for r in audit) == EncounterData(spark, folder).silver.count()


def test_redelivered_tuples_span_files(spark, folder):
    for r in catalog.redelivered_encounters(spark, folder).collect():
        assert r["n_files"] >= 2 and r["n_rows"] >= r["n_files"]
        assert r["first_received_at"] <= r["last_received_at"]


def test_site_quality_adds_up(spark, folder):
    data = EncounterData(spark, folder)
    rows = catalog.site_intake_quality(spark, folder).collect()
    assert sum(r["files"] for r in rows) == data.intake_files.count()
    assert sum(r["rows_read"] for r in rows) == data.encounter_intake.count()
    assert sum(r["rows_kept"] for r in rows) == data.silver.count()
    for r in rows:
        assert r["late_rows"] <= r["rows_kept"]
        assert r["rows_read"] == r["duplicates_removed"] + r["range_rejected"] + r["rows_kept"] or r["invalid_files"]
