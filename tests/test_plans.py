"""Plan checks: no Python in the hot path, pushed-down scans, broadcast
joins for the small sides."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from edlake import config
from edlake.operators import cleaning, features, profiling
from edlake.operators.release import deidentified
from edlake.plans import catalog, training
from edlake.plans.context import EncounterData


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_no_python_udfs(spark, small_dir):
    data = EncounterData(spark, small_dir)
    for df in (data.silver, data.fact, data.daily, data.department_waits):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_join_is_broadcast(spark, small_dir):
    plan = executed_plan(EncounterData(spark, small_dir).fact)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_dimension_skips_the_deduplication_shuffle(spark, small_dir):
    plan = executed_plan(EncounterData(spark, small_dir).dim_department)
    assert "AS delivery" not in plan


def test_cleaning_never_sorts_all_rows(spark, small_dir):
    """With nothing small enough to broadcast, as on a large input."""
    limits = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    data = EncounterData(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = data.silver._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in limits.items():
            spark.conf.set(k, v)
    assert "SinglePartition" not in plan and "Window" not in plan
    assert "SortAggregate" not in plan
    shuffles = [line for line in plan.splitlines() if "- Exchange " in line]  # without those read again
    # The rows by all columns, and the manifest to number its deliveries.
    assert (sum("hashpartitioning(source_file" in x for x in shuffles), len(shuffles)) == (0, 2)


def test_release_deduplicates_once(spark, small_dir):
    data = EncounterData(spark, small_dir)
    released = deidentified(data.silver, b"made up for the test", seen=data.silver_values)
    assert released._jdf.queryExecution().optimizedPlan().toString().count("min(delivery") == 1
    assert released.count() == data.silver.count()


@pytest.mark.parametrize("query", [catalog.site_intake_quality, catalog.prior_utilisation_features, catalog.patient_visit_counts])
def test_columns_that_nobody_reads_are_not_shuffled(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("intake_note" in line for line in shuffles)


def test_row_ids_tell_rows_apart(spark):
    values = [("a", "b"), ("ab", ""), ("", "ab"), ("a", None), (None, "a"), (None, None), ("-", None), ("a1:b", None), ("é", "")]
    rows = spark.createDataFrame(values * 2, "x string, y string").select(cleaning.row_id(("x", "y")).alias("id"))
    assert sorted(r["n"] for r in rows.groupBy("id").agg(F.count("*").alias("n")).collect()) == [2] * len(values)


def test_range_checks_read_numbers_parsed_once(spark, small_dir):
    plan = EncounterData(spark, small_dir).silver._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert any("age#" in line for line in filters) and not any("RLIKE" in line for line in filters)


def test_outliers_are_found_without_gathering_a_group(spark, small_dir):
    limits = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    silver = EncounterData(spark, small_dir).silver
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = profiling.outlier_rows(silver, profiling.box_stats(silver))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in limits.items():
            spark.conf.set(k, v)
    gathered = [part for part in plan.split("Exchange ") if part.startswith("hashpartitioning(admitted")]
    assert not any("patient_id" in part.split("HashAggregate")[0] for part in gathered)


def test_scan_prunes_columns(spark, small_dir):
    data = EncounterData(spark, small_dir)
    plan = data.header_check._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string>" in plan


def test_model_rows_shuffle_no_other_columns(spark, small_dir):
    data = EncounterData(spark, small_dir)
    columns = ["patient_id", "date_id", *features.TRAINING_COLUMNS]
    rows = data.fact_columns(*columns)
    for df in (rows, training.exploration_rows(data)):
        shuffles = [x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
        assert shuffles and not any("intake_note" in x for x in shuffles)
    assert rows.dtypes == data.fact.select(*columns).dtypes
    assert Counter(rows.collect()) == Counter(data.fact.select(*columns).collect())


def test_kept_rows_are_read_by_column(spark):
    kept = config.cut_lineage(spark.range(5).selectExpr("id", "cast(id as string) as text", "cast(null as int) as n"))
    plan = kept.select("id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint>" in plan
    assert sorted(kept.collect()) == [(i, str(i), None) for i in range(5)]
