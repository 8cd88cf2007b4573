"""The training, comparison and scoring jobs as a whole, with small forests."""

import pytest
from edlake.plans import training
from edlake.plans.published import PublishedRuns


def test_a_stopped_run_leaves_the_published_one_in_use(spark, scratch):
    runs = PublishedRuns(spark, scratch)
    assert runs.current() is None
    first = runs.new_run()
    runs.publish(first)
    spark.range(1).write.parquet(f"{runs.new_run()}/model")
    assert runs.current() == first
