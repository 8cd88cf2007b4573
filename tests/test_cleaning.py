import datetime as dt
import os

import fixtures

from edlake import schemas
from edlake.plans import catalog
from edlake.plans.context import EncounterData


def f2_dir(spark, scratch):
    return fixtures.write_tables(*fixtures.f2_tables(spark), scratch)


def test_f2_silver_rows(spark, scratch):
    d = f2_dir(spark, scratch)
    silver = EncounterData(spark, d).silver
    assert silver.columns == list(schemas.SILVER_COLUMNS)
    rows = silver.collect()
    assert len(rows) == 7
    by = {}
    for r in rows:
        by.setdefault(r["patient_id"], []).append(r)
    assert sorted(by) == ["p01", "p02", "p03", "p04", "p05", "p09"]
    assert len(by["p01"]) == 1 and by["p01"][0]["event_hour"] == 10
    p02 = by["p02"][0]
    assert p02["age"] == 120.0 and p02["department"] == "Cardiology"
    assert p02["event_datetime"] == dt.datetime(2024, 1, 6, 23, 30)
    p03 = by["p03"]
    assert len(p03) == 1 and p03[0]["department"] == "nan" and p03[0]["admitted"] == 1
    assert p03[0]["event_dayofweek"] == 6
    p04 = by["p04"][0]
    assert p04["age"] is None and p04["wait_time_minutes"] is None and p04["admitted"] is None
    assert p04["gender"] == "nan"
    assert len(by["p05"]) == 2 and all(r["event_date"] is None for r in by["p05"])
    assert by["p09"][0]["admitted"] == 1
    labels = sorted((r["admitted"] is None, r["admitted"]) for r in rows)
    assert [x[1] for x in labels] == [0, 0, 0, 1, 1, 1, None]


def test_f2_rejects_and_audit(spark, scratch):
    d = f2_dir(spark, scratch)
    rejects = {r["patient_id"]: r["reasons"] for r in catalog.range_filter_rejects(spark, d).collect()}
    assert rejects == {"p06": ["age"], "p07": ["wait"], "p08": ["satisfaction"], "p10": ["age"]}
    audit = catalog.intake_cleaning_audit(spark, d).collect()
    assert len(audit) == 1
    a = audit[0]
    assert (a["rows_read"], a["duplicates_removed"], a["range_rejected"], a["rows_kept"]) == (13, 2, 4, 7)


def test_duplicate_goes_to_earliest_file(spark, scratch):
    row = fixtures.F2_ROWS[0]
    late = dt.datetime(2024, 2, 1)
    early = dt.datetime(2024, 1, 10)
    manifest, encounter = fixtures.intake_tables(spark, [
        ("ed01/b.csv", late, fixtures.HEADER, [row]),
        ("ed01/a.csv", early, fixtures.HEADER, [row, row]),
        ("ed02/c.csv", early, fixtures.HEADER, [row]),
    ])
    d = fixtures.write_tables(manifest, encounter, scratch)
    silver = EncounterData(spark, d).silver.collect()
    assert [r["source_file"] for r in silver] == ["ed01/a.csv"]
    audit = {r["source_file"]: r for r in catalog.intake_cleaning_audit(spark, d).collect()}
    assert audit["ed01/a.csv"]["rows_kept"] == 1 and audit["ed01/a.csv"]["duplicates_removed"] == 1
    assert audit["ed01/b.csv"]["duplicates_removed"] == 1 and audit["ed02/c.csv"]["duplicates_removed"] == 1


def test_invalid_header_rejects_file_whole(spark, scratch):
    bad = fixtures.HEADER.replace("Patient Id", "Patient ID").replace(",Merged", "")
    quoted = ",".join(f'"{h}"' for h in reversed(schemas.REQUIRED_HEADERS)) + ",Intake Note"
    manifest, encounter = fixtures.intake_tables(spark, [
        ("ed01/bad.csv", dt.datetime(2024, 1, 9), bad, fixtures.F2_ROWS[:3]),
        ("ed01/ok.csv", dt.datetime(2024, 1, 10), quoted, fixtures.F2_ROWS[:1]),
        ("ed01/empty.csv", dt.datetime(2024, 1, 11), fixtures.HEADER, []),
    ])
    d = fixtures.write_tables(manifest, encounter, scratch)
    check = {r["source_file"]: r for r in catalog.validate_intake_headers(spark, d).collect()}
    assert check["ed01/bad.csv"]["missing_columns"] == ["Patient Id", "Merged"]
    assert not check["ed01/bad.csv"]["valid"] and check["ed01/bad.csv"]["data_rows"] == 3
    assert check["ed01/ok.csv"]["valid"] and check["ed01/ok.csv"]["missing_columns"] == []
    assert check["ed01/empty.csv"]["data_rows"] == 0
    scan = catalog.intake_scan(spark, d)
    assert scan.columns == list(schemas.INTAKE_SCAN.fieldNames())
    assert [r["source_file"] for r in scan.collect()] == ["ed01/ok.csv"]


def test_silver_job_writes_tables_and_counts(spark, scratch):
    from edlake.plans import jobs
    d = f2_dir(spark, scratch)
    result = jobs.run_silver_job(EncounterData(spark, d), f"{scratch}/out")
    assert result.row_count == 7
    assert sorted(result.label_counts, key=lambda x: (x[0] is None, x[0])) == [(0, 3), (1, 3), (None, 1)]
    again = jobs.run_silver_job(EncounterData(spark, d), f"{scratch}/out")
    assert again.row_count == 7
    assert spark.read.parquet(result.range_rejects_path).count() == 4
    assert sorted(os.listdir(f"{scratch}/out")) == ["quarantine", "silver_encounters"]  # no copy of all rows
    stored = spark.read.parquet(result.silver_path)
    assert stored.schema == schemas.SILVER


def test_each_cleaning_run_replaces_the_published_one(spark, scratch):
    from edlake.plans.published import stored_table
    d = f2_dir(spark, scratch)
    assert catalog.published_silver(spark, d) is None and stored_table(spark, d, "quarantine_range_rejects") is None
    first = catalog.silver_encounters(spark, d)
    assert catalog.published_silver(spark, d).inputFiles() == first.inputFiles()
    second = catalog.silver_encounters(spark, d)
    assert catalog.published_silver(spark, d).inputFiles() == second.inputFiles() != first.inputFiles()
    assert first.count() == second.count() == 7  # an earlier result stays readable
    rejects = catalog.range_filter_rejects(spark, d)
    assert stored_table(spark, d, "quarantine_range_rejects").count() == rejects.count() == 4


def test_flag_profile_keeps_exact_spellings(spark, scratch):
    d = f2_dir(spark, scratch)
    got = {r["admitted_raw"]: (r["rows"], r["admitted"]) for r in catalog.admission_flag_spellings(spark, d).collect()}
    assert got[" YES "] == (2, 1) and got["maybe"] == (1, None) and got["0"] == (1, 0)
    assert got["Admission"] == (5, 1)
