"""Binary classification metrics over (label, score) rows.

Curve metrics need, for every distinct score s, the number of positives and
negatives scoring at least s. A window over all scores would run in one
task, so the running sums are built in three steps that stay distributed:

1. count positives and negatives per distinct score (map-side combined);
2. put each score in one of ``buckets`` contiguous score ranges, total each
   range and turn those totals into offsets (one row per range, so the
   small window there is cheap and the result can be broadcast);
3. run the ordered window inside each range and add the range's offset.

Scores are probabilities; values outside [0, 1] fall into the edge ranges,
which keeps the bucketing monotone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def threshold_prediction(df: DataFrame, score: str = "score", threshold: float = 0.5,
                         out: str = "prediction") -> DataFrame:
    """Predict 1 when the score is at least ``threshold`` (a tie predicts 1)."""
    return df.withColumn(out, F.when(F.col(score) >= threshold, 1).otherwise(0))


def stand_in_score(wait: str = "wait_time_minutes") -> Column:
    """A model-free score from the wait time: min(wait, 100) / 100, NULL
    wait taken as 0. Used to check the metrics without a fitted model."""
    return F.least(F.coalesce(F.col(wait).cast("double"), F.lit(0.0)), F.lit(100.0)) / 100.0


def confusion_counts(df: DataFrame, label: str = "admitted", prediction: str = "prediction") -> DataFrame:
    """One row with tp, fp, fn, tn from a single aggregation pass."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
    )


def confusion_matrix(df: DataFrame, label: str = "admitted", prediction: str = "prediction") -> DataFrame:
    """Always four rows (actual, predicted, rows), empty cells as 0."""
    c = confusion_counts(df, label, prediction)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")),
    )
    return c.select(F.inline(cells))


def _ratio(num: Column, den: Column) -> Column:
    """num / den with 0/0 (or anything over 0) giving 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def report_metrics(counts: DataFrame) -> DataFrame:
    """Add per-class precision, recall, F1, support, accuracy and the macro
    and weighted means to the one-row confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    out = counts.select(
        "tp", "fp", "fn", "tn",
        _ratio(tp, tp + fp).alias("precision_1"), _ratio(tp, tp + fn).alias("recall_1"),
        _ratio(tn, tn + fn).alias("precision_0"), _ratio(tn, tn + fp).alias("recall_0"),
        (tp + fn).alias("support_1"), (tn + fp).alias("support_0"),
        (tp + fp + fn + tn).alias("total"),
    )
    out = out.withColumn("f1_1", _f1(F.col("precision_1"), F.col("recall_1"))).withColumn(
        "f1_0", _f1(F.col("precision_0"), F.col("recall_0"))
    ).withColumn("accuracy", _ratio(tp + tn, F.col("total")))
    for m in ("precision", "recall", "f1"):
        out = out.withColumn(f"macro_{m}", (F.col(f"{m}_0") + F.col(f"{m}_1")) / 2).withColumn(
            f"weighted_{m}",
            _ratio(F.col(f"{m}_0") * F.col("support_0") + F.col(f"{m}_1") * F.col("support_1"), F.col("total")),
        )
    return out


def classification_report(df: DataFrame, label: str = "admitted", prediction: str = "prediction") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg'."""
    m = report_metrics(confusion_counts(df, label, prediction))

    def row(name: str, p, r, f, s) -> Column:
        return F.struct(
            F.lit(name).alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("precision_0"), F.col("recall_0"), F.col("f1_0"), F.col("support_0")),
        row("1", F.col("precision_1"), F.col("recall_1"), F.col("f1_1"), F.col("support_1")),
        row("accuracy", none, none, F.col("accuracy"), F.col("total")),
        row("macro avg", F.col("macro_precision"), F.col("macro_recall"), F.col("macro_f1"), F.col("total")),
        row("weighted avg", F.col("weighted_precision"), F.col("weighted_recall"), F.col("weighted_f1"), F.col("total")),
    )
    return m.select(F.inline(rows))


def score_steps(df: DataFrame, score: str = "score", label: str = "admitted",
                buckets: int = DEFAULT_BUCKETS, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: ``pos``, ``neg`` (rows at that score) and
    ``tp``, ``fp`` (rows scoring at least that score), plus the class totals
    ``P`` and ``N`` on every row. Rows with a NULL score or label are left
    out. With ``by``, a few columns without NULLs, each group has its own."""
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = rows.groupBy(*by, F.col(score).alias("score")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"),
    )
    per_score = per_score.withColumn(
        "bucket", F.least(F.greatest(F.floor(F.col("score") * buckets), F.lit(0)), F.lit(buckets)).cast("int")
    )
    totals = per_score.groupBy(*by, "bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    # Offsets: positives and negatives in strictly higher ranges.
    above = Window.partitionBy(*by).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        *by, "bucket",
        F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("bneg").over(above), F.lit(0)).alias("neg_above"),
        F.sum("bpos").over(everything).alias("P"),
        F.sum("bneg").over(everything).alias("N"),
    )
    within = Window.partitionBy(*by, "bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return per_score.join(F.broadcast(offsets), [*by, "bucket"]).select(
        *by, "score", "pos", "neg",
        (F.col("pos_above") + F.sum("pos").over(within)).cast("bigint").alias("tp"),
        (F.col("neg_above") + F.sum("neg").over(within)).cast("bigint").alias("fp"),
        F.col("P").cast("bigint").alias("P"), F.col("N").cast("bigint").alias("N"),
    )


def roc_curve(df: DataFrame, score: str = "score", label: str = "admitted",
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score plus the origin row with a
    NULL threshold; fpr or tpr is NULL when its class is absent."""
    steps = score_steps(df, score, label, buckets)
    points = steps.select(
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )
    origin = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def roc_auc(df: DataFrame, score: str = "score", label: str = "admitted",
            buckets: int = DEFAULT_BUCKETS, by: Sequence[str] = ()) -> DataFrame:
    """One row (for each group of ``by``): positives, negatives and the exact ROC-AUC (ties count one
    half), the trapezoid area under the curve. NULL when a class is
    absent.

    Each distinct score adds ``neg * (positives above it + pos / 2)``, so
    the sum needs no ordering beyond the running counts."""
    steps = score_steps(df, score, label, buckets, by)
    out = steps.groupBy(*by).agg(
        F.coalesce(F.max("P"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.max("N"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0)).alias("_u"),
    )
    return out.select(
        *by, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def average_precision(df: DataFrame, score: str = "score", label: str = "admitted",
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row: positives and the non-interpolated average precision,
    sum over distinct scores of (recall step) x (precision at that score)."""
    steps = score_steps(df, score, label, buckets)
    out = steps.agg(
        F.coalesce(F.max("P"), F.lit(0)).cast("bigint").alias("positives"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_s"),
    )
    return out.select(
        "positives",
        F.when(F.col("positives") > 0, F.col("_s") / F.col("positives")).alias("average_precision"),
    )
