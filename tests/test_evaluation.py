from fractions import Fraction

import pytest

from edlake.operators import evaluation as ev

# Scored labels worked by hand.
F4 = [(0.9, 1), (0.8, 0), (0.5, 1), (0.5, 0), (0.3, 1), (0.1, 0)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(F4, "score double, admitted int")


def test_threshold_tie_predicts_one(scored):
    got = [r["prediction"] for r in ev.threshold_prediction(scored).collect()]
    assert got == [1, 1, 1, 1, 0, 0]


def test_confusion_and_report(scored):
    predicted = ev.threshold_prediction(scored)
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in ev.confusion_matrix(predicted).collect()}
    assert cells == {(1, 1): 2, (0, 1): 2, (1, 0): 1, (0, 0): 1}
    rep = {r["label"]: r for r in ev.classification_report(predicted).collect()}
    assert rep["1"]["precision"] == pytest.approx(1 / 2) and rep["1"]["recall"] == pytest.approx(2 / 3)
    assert rep["1"]["f1"] == pytest.approx(4 / 7) and rep["1"]["support"] == 3
    assert rep["0"]["precision"] == pytest.approx(1 / 2) and rep["0"]["recall"] == pytest.approx(1 / 3)
    assert rep["0"]["f1"] == pytest.approx(2 / 5)
    assert rep["accuracy"]["f1"] == pytest.approx(1 / 2) and rep["accuracy"]["precision"] is None
    assert rep["macro avg"]["f1"] == pytest.approx(17 / 35)
    assert rep["weighted avg"]["f1"] == pytest.approx(17 / 35) and rep["weighted avg"]["support"] == 6


def test_empty_class_gives_zero_not_error(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 1)], "score double, admitted int")
    rep = {r["label"]: r for r in ev.classification_report(ev.threshold_prediction(df)).collect()}
    assert rep["0"]["precision"] == 0.0 and rep["0"]["f1"] == 0.0
    auc = ev.roc_auc(df).collect()[0]
    assert auc["negatives"] == 0 and auc["auc"] is None


def test_roc_curve_points(scored):
    pts = sorted((round(r["fpr"], 9), round(r["tpr"], 9)) for r in ev.roc_curve(scored).collect())
    expect = [(0, 0), (0, 1 / 3), (1 / 3, 1 / 3), (2 / 3, 2 / 3), (2 / 3, 1), (1, 1)]
    assert pts == sorted((round(a, 9), round(b, 9)) for a, b in expect)
    assert [r for r in ev.roc_curve(scored).collect() if r["threshold"] is None][0]["fpr"] == 0.0


def test_auc_and_average_precision(scored):
    auc = ev.roc_auc(scored).collect()[0]
    assert (auc["positives"], auc["negatives"]) == (3, 3)
    assert auc["auc"] == pytest.approx(11 / 18)
    ap = ev.average_precision(scored).collect()[0]
    assert ap["average_precision"] == pytest.approx(0.7)


def brute_force_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    total = Fraction(0)
    for p in pos:
        for n in neg:
            total += 1 if p > n else Fraction(1, 2) if p == n else 0
    return float(total / (len(pos) * len(neg)))


def brute_force_ap(rows):
    pos = sum(1 for _, y in rows if y == 1)
    total, prev = 0.0, 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for x, y in rows if x >= s and y == 1)
        n = sum(1 for x, _ in rows if x >= s)
        recall = tp / pos
        total += (recall - prev) * tp / n
        prev = recall
    return total


@pytest.mark.parametrize("buckets", [1, 7, 4096])
def test_bucketed_running_sums_match_brute_force(spark, buckets):
    import random
    rnd = random.Random(7)
    rows = [(round(rnd.random(), 2) if i % 9 else 1.5, rnd.randint(0, 1)) for i in range(400)]
    rows += [(-0.2, 1), (0.5, 0), (0.5, 1)]
    df = spark.createDataFrame(rows, "score double, admitted int")
    assert ev.roc_auc(df, buckets=buckets).collect()[0]["auc"] == pytest.approx(brute_force_auc(rows))
    assert ev.average_precision(df, buckets=buckets).collect()[0]["average_precision"] == pytest.approx(brute_force_ap(rows))
