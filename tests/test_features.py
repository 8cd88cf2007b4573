import pytest

from edlake.operators import features as feat


def test_quota_by_largest_remainder(spark):
    df = spark.createDataFrame([(0, i) for i in range(70)] + [(1, i) for i in range(30)], "admitted int, x int")
    split = feat.stratified_split(df)
    got = {(r["admitted"], r["split"]): r["count"] for r in split.groupBy("admitted", "split").count().collect()}
    assert got == {(0, "test"): 14, (0, "train"): 56, (1, "test"): 6, (1, "train"): 24}


def test_split_keeps_every_row_and_is_repeatable(spark):
    rows = [(i % 3, i % 7, f"v{i % 5}") for i in range(997)]
    df = spark.createDataFrame(rows, "admitted int, a int, b string")
    first = sorted(tuple(r) for r in feat.stratified_split(df).collect())
    again = sorted(tuple(r) for r in feat.stratified_split(df.repartition(13)).collect())
    assert first == again
    assert sorted(r[:3] for r in first) == sorted(rows)
    n_test = sum(1 for r in first if r[3] == "test")
    assert n_test == -(-997 // 5)


def test_split_expands_hot_rows(spark):
    df = spark.createDataFrame([(1, "hot")] * 250_001 + [(0, "cold")] * 5, "admitted int, k string")
    out = feat.stratified_split(df)
    got = {(r["admitted"], r["split"]): r["count"] for r in out.groupBy("admitted", "split").count().collect()}
    assert sum(got.values()) == 250_006
    assert got[(1, "test")] + got.get((0, "test"), 0) == -(-250_006 // 5)


def test_median_and_mode_fills(spark):
    df = spark.createDataFrame(
        [(1.0, "b", 2), (2.0, "a", 1), (3.0, "b", 1), (10.0, "a", 2), (None, "c", None), (None, None, 10)],
        "age double, gender string, department_id bigint",
    )
    med = {r["feature"]: (r["fill_value"], r["n_missing"]) for r in feat.median_fills(df, ["age"]).collect()}
    assert med == {"age": (2.5, 2)}
    mode = {r["feature"]: (r["fill_value"], r["n_missing"])
            for r in feat.mode_fills(df, ["gender", "department_id"]).collect()}
    assert mode == {"gender": ("a", 1), "department_id": ("1", 1)}


def test_one_hot_dictionary_orders(spark):
    df = spark.createDataFrame([("b", 10), ("a", 2), ("B", 1), ("", 2)], "gender string, department_id bigint")
    d = feat.one_hot_dictionary(df, ["gender", "department_id"])
    got = {(r["feature"], r["category"]): (r["position"], r["block_size"]) for r in d.collect()}
    assert got == {
        ("gender", ""): (0, 4), ("gender", "B"): (1, 4), ("gender", "a"): (2, 4), ("gender", "b"): (3, 4),
        ("department_id", "1"): (0, 3), ("department_id", "2"): (1, 3), ("department_id", "10"): (2, 3),
    }


def test_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "admitted int")
    got = {r["admitted"]: (r["rows"], r["weight"]) for r in feat.class_weights(df).collect()}
    assert got[0][0] == 3 and got[0][1] == pytest.approx(2 / 3)
    assert got[1] == (1, pytest.approx(2.0))
