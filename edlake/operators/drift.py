"""How far the features of scoring requests have moved from the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edlake.config import cut_lineage
from edlake.functions.text import is_missing_category
from edlake.operators import features as feat


def _counts(rows: DataFrame, *by: str) -> DataFrame:
    """Rows per feature and value (NULL left out), for each group of ``by``, with
    ``number`` or ``text`` as the value. Rows themselves count as the feature ''.
    All features are counted in one pass and kept, as several steps read them."""
    def entry(name: str, number: Column, text: Column) -> Column:
        return F.struct(F.lit(name).alias("feature"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    none = F.lit(None)
    values = F.array(entry("", none, F.lit("")), *[entry(c, F.col(c), none) for c in feat.NUMERIC_FEATURES],
                     *[entry(c, none, F.col(c)) for c in feat.CATEGORICAL_FEATURES])
    known = rows.select(*by, F.inline(values)).where("number is not null or text is not null")
    return cut_lineage(known.groupBy(*by, "feature", "number", "text").agg(F.count("*").alias("n")))


def _of(counts: DataFrame, names: tuple[str, ...], value: str, *by: str) -> DataFrame:
    return counts.where(F.col("feature").isin(*names)).select(*by, "feature", F.col(value).alias("value"), "n")


def _running(n: Column, over: Window) -> tuple[Column, Column]:
    """Shares of the rows below a value, and at or below it."""
    total = F.sum(n).over(over)
    upto = F.sum(n).over(over.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    return F.try_divide(upto - n, total), F.try_divide(upto, total)


def _numeric_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Largest distance between the two cumulative shares.

    Between two values of a month's requests only the training share moves, and
    only upwards, so the distance is largest at such a value or just below it.
    The windows run over distinct values, not over rows."""
    asked = _of(requests, feat.NUMERIC_FEATURES, "number", "month_start")
    known = _of(training, feat.NUMERIC_FEATURES, "number")
    values = known.unionByName(asked.select("feature", "value").distinct().withColumn("n", F.lit(0).cast("bigint")))
    values = values.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    below, upto = _running(F.col("n"), Window.partitionBy("feature"))
    values = values.select("feature", "value", below.alias("known_below"), upto.alias("known_upto"))
    below, upto = _running(F.col("n"), Window.partitionBy("month_start", "feature"))
    steps = asked.select("month_start", "feature", "value", below.alias("below"), upto.alias("upto")).join(values, ["feature", "value"])
    gap = F.greatest(F.abs(F.col("below") - F.col("known_below")), F.abs(F.col("upto") - F.col("known_upto")))
    return steps.groupBy("month_start", "feature").agg(F.max(gap).alias("drift"))


def _categorical_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Half the sum of all differences in share. Values that a month's requests
    lack add their training share, which is one less the shares it has."""
    asked = _of(requests, feat.CATEGORICAL_FEATURES, "text", "month_start")
    known = _of(training, feat.CATEGORICAL_FEATURES, "text")
    known = known.select("feature", "value", (F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).alias("known"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("month_start", "feature"))
    both = asked.select("month_start", "feature", "value", share.alias("share")).join(known, ["feature", "value"], "left").fillna(0.0, ["known"])
    drift = (F.sum(F.abs(F.col("share") - F.col("known"))) + 1 - F.sum("known")) / 2
    # A feature without any training value can't be compared.
    features = known.select("feature").distinct()
    return both.groupBy("month_start", "feature").agg(drift.alias("drift")).join(features.withColumn("compared", F.lit(True)), "feature", "left").select(
        "month_start", "feature", F.when(F.col("compared"), F.col("drift")).alias("drift"))


def feature_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Per month and feature: valid ``requests`` and their ``drift`` from the
    ``training`` rows, from 0 (same distribution) to 1 (no overlap). NULL if no
    training row has the feature."""
    requests = requests.withColumn("month_start", F.trunc(F.to_date("received_at"), "month"))
    for name in ("gender", "race"):
        training = training.withColumn(name, F.when(~is_missing_category(name), F.col(name)))
    asked, known = _counts(requests.where("month_start is not null"), "month_start"), _counts(training)
    sizes = asked.where("feature = ''").select("month_start", F.col("n").alias("requests"))
    drift = _numeric_drift(asked, known).unionByName(_categorical_drift(asked, known))
    return drift.join(sizes, "month_start").select("month_start", "feature", "requests", "drift")
