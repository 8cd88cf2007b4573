import datetime as dt

import fixtures
import pytest
from pyspark.sql import functions as F

from edlake.operators.warehouse import gold_department_waits
from edlake.plans import catalog, jobs
from edlake.plans.context import EncounterData
from edlake.operators.reports import UnknownReport


@pytest.fixture()
def f2(spark, scratch):
    return fixtures.write_tables(*fixtures.f2_tables(spark), scratch)


def test_dimensions(spark, f2):
    dates = {r["date_id"]: r["day_of_week"] for r in catalog.dim_date(spark, f2).collect()}
    assert dates == {dt.date(2024, 1, 6): 6, dt.date(2024, 1, 7): 0, dt.date(2024, 1, 8): 1}
    deps = [(r["department_id"], r["department"]) for r in catalog.dim_department(spark, f2).orderBy("department_id").collect()]
    assert deps == [(1, "Cardiology"), (2, "Neurology"), (3, "Renal")]


def test_kpi_tables(spark, f2):
    daily = {r["event_date"]: tuple(r)[1:] for r in catalog.gold_daily_volume(spark, f2).collect()}
    assert daily[dt.date(2024, 1, 6)] == (2, 30.0, 8.0, 0.5)
    assert daily[dt.date(2024, 1, 7)] == (2, 0.0, 5.0, 1.0)
    assert daily[dt.date(2024, 1, 8)] == (1, 90.0, 6.0, 1.0)
    assert daily[None] == (2, 10.0, 5.0, 0.0)
    deps = {r["department"]: tuple(r) for r in catalog.gold_department_waits(spark, f2).collect()}
    assert deps["Neurology"] == (2, "Neurology", 1, 90.0, 6.0, 1.0)
    assert deps["Renal"][:4] == (3, "Renal", 3, 10.0) and deps["Renal"][4] == pytest.approx(10 / 3)
    assert deps["nan"] == (None, "nan", 1, 0.0, 10.0, 1.0)


def test_fact_keeps_every_silver_row(spark, f2):
    data = EncounterData(spark, f2)
    assert data.fact.count() == data.silver.count() == 7
    assert data.fact.where("department = 'nan'").collect()[0]["department_id"] is None


def test_reports_order(spark, f2):
    metrics = [r["department"] for r in catalog.department_metrics(spark, f2).collect()]
    assert metrics == ["Renal", "Cardiology", "Neurology", "nan"]
    daily = [r["event_date"] for r in catalog.daily_volume(spark, f2).collect()]
    assert daily[-1] is None and daily[:-1] == sorted(daily[:-1])
    rates = [(r["department"], r["admission_rate"]) for r in catalog.department_admission_rate(spark, f2).collect()]
    assert rates == [("Neurology", 1.0), ("Cardiology", 0.5), ("Renal", 0.0)]


def test_named_report(spark, f2):
    out = catalog.named_report(spark, f2, "daily_volume")
    assert out.schema["event_date"].dataType.simpleString() == "string"
    assert out.collect()[0]["event_date"] == "2024-01-06"
    dep = catalog.named_report(spark, f2, "department_metrics")
    assert dep.columns == ["department", "total_encounters", "avg_wait_time_minutes", "admission_rate"]
    for bad in ("Daily_volume", " daily_volume", "nope"):
        with pytest.raises(UnknownReport, match="department_metrics"):
            catalog.named_report(spark, f2, bad)


def test_a_report_can_be_sql_text(spark, f2):
    from edlake.operators.reports import ReportRegistry
    registry = ReportRegistry()
    registry.register_sql("encounters", "SELECT sum(total_encounters) AS n FROM gold_department_waits")
    data = EncounterData(spark, f2)
    assert registry.run("encounters", data.gold()).first()["n"] == data.silver.count()


def test_department_kpis_from_silver_equal_those_from_the_fact(spark, f2):
    data = EncounterData(spark, f2)
    rows = [sorted(map(str, df.collect())) for df in (data.department_waits, gold_department_waits(data.fact))]
    assert rows[0] == rows[1]


def test_reports_follow_changed_input(spark, f2):
    def encounters():
        return sum(r["total_encounters"] for r in catalog.named_report(spark, f2, "department_metrics").collect())

    before = encounters()
    row = EncounterData(spark, f2).silver.select("source_file").limit(1)
    more = EncounterData(spark, f2).encounter_intake.join(row, "source_file").limit(1).withColumns(
        {"patient_id": F.lit("MRN000000999"), "patient_age": F.lit("50"), "patient_waittime": F.lit("5"), "patient_satisfaction_score": F.lit("5")})
    more.write.mode("append").parquet(f"{f2}/encounter_intake.parquet")
    spark.catalog.refreshByPath(f2)
    assert encounters() == before + 1


def test_parquet_view(spark, f2, scratch):
    from edlake.sources.sinks import overwrite_parquet, parquet_view
    silver = EncounterData(spark, f2).silver
    parquet_view(spark, overwrite_parquet(silver, f"{scratch}/silver"), "silver_encounters")
    assert spark.sql("SELECT count(*) AS n FROM silver_encounters").collect()[0]["n"] == 7


def test_gold_rebuild_is_repeatable(spark, f2, scratch):
    silver = EncounterData(spark, f2).silver
    first = {r["table_name"]: r["row_count"] for r in jobs.rebuild_gold(spark, silver, f"{scratch}/gold").collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.rebuild_gold(spark, silver, f"{scratch}/gold").collect()}
    assert first == second == {
        "dim_date": 3, "dim_department": 3, "fact_encounter": 7, "gold_daily_volume": 4, "gold_department_waits": 4,
    }


def test_top_k_with_many_departments(spark, scratch):
    rows = []
    for i in range(20):
        for j in range(i + 1):
            rows.append((f"p{i}_{j}", "1/6/2024", "09:15:00", None, "Female", "30", "A", f"Dept {i:02d}",
                         "Admission" if j % 2 else "No", "5", "10"))
    manifest, encounter = fixtures.intake_tables(spark, [("ed01/x.csv", dt.datetime(2024, 1, 9), fixtures.HEADER, rows)])
    d = fixtures.write_tables(manifest, encounter, scratch)
    top = [r["department"] for r in catalog.top_departments_by_volume(spark, d).collect()]
    assert top == [f"Dept {i:02d}" for i in range(19, 4, -1)]
    by_rate = catalog.top_departments_by_rate(spark, d).collect()
    assert len(by_rate) == 10
    assert [r["admission_rate"] for r in by_rate] == sorted([r["admission_rate"] for r in by_rate], reverse=True)
