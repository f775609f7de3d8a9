"""Jobs against values worked out by hand or with NumPy, on tables made up for the tests."""

from __future__ import annotations

import datetime
import hashlib
import math

import numpy as np
import pytest

from quarry.plans import diabetes, mileage, retail, segmentation

LINES = [
    ("P1,S1,2024-01-10,2,10.5,7,5.25,A,,X"), ("P1,S1,2024-01-10,1,5.25,7,5.25,A,,X"), ("P2,S1,2024-01-11,3,9.01,1,3,B,,Y"),
    ("P3,S2,2024-01-11,1,30,1,30,B,,Y"), ("P1,S2,2024-01-11,-2,-10.5,7,5.25,A,,X"), ("P1,S2,soon,4,1,7,0.25,A,,X"),
]


@pytest.fixture()
def shop(spark, tmp_path):
    when = datetime.datetime(2024, 1, 12)
    rows = [("f", i + 1, when, line) for i, line in enumerate(LINES)]
    table = spark.createDataFrame(rows, "feed_file string, line_no long, received_at timestamp, line string")
    table.write.parquet(f"{tmp_path}/shop_sales_lines.parquet")
    return str(tmp_path)


def test_feed_queries(spark, shop):
    day = datetime.date
    assert list(map(tuple, retail.top_products_by_revenue(spark, shop).orderBy("rank").collect())) == [
        (1, "P3", 30.0), (2, "P1", 16.75), (3, "P2", 9.01)
    ]
    assert {tuple(row) for row in retail.daily_store_sales(spark, shop).collect()} == {
        ("S1", day(2024, 1, 10), 3.0, 15.75, 2), ("S1", day(2024, 1, 11), 3.0, 9.01, 1), ("S2", day(2024, 1, 11), 1.0, 30.0, 1)
    }
    assert [tuple(row) for row in retail.returns_by_product(spark, shop).collect()] == [("P1", 1, 2.0, -10.5)]
    assert {tuple(row) for row in retail.revenue_mismatch_by_store(spark, shop).collect()} == {("S1", 3, 1, 0.01), ("S2", 2, 0, 0.0)}


def test_car_queries(spark, tmp_path):
    schema = "car_id long, mpg double, cylinders int, engine_disp double, horsepower int, weight int, accelerate double, year int, origin string"
    rows = [(1, 18.0, 8, 307.0, 130, 3504, 12.0, 70, "American"), (2, 19.9, 4, 97.0, 139, 2130, 14.5, 71, None),
            (3, 20.0, 4, 97.0, None, 2130, 14.5, 71, "Japanese "), (4, None, 4, 97.0, 88, 2130, 14.5, 71, "European")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/car_specs.parquet")
    root = str(tmp_path)
    assert {tuple(row) for row in mileage.horsepower_mpg_scatter_bins(spark, root).collect()} == {(13, 9, 2)}
    vectors = {row.car_id: (row.features, row.mpg) for row in mileage.mileage_feature_vectors(spark, root).collect()}
    assert vectors == {
        1: ([8.0, 307.0, 130.0, 3504.0, 12.0, 70.0], 18.0),
        2: ([4.0, 97.0, 139.0, 2130.0, 14.5, 71.0], 19.9),
        4: ([4.0, 97.0, 88.0, 2130.0, 14.5, 71.0], None),
    }


def test_mileage_predictions_match_numpy(spark, tiny_dir):
    columns = [*mileage.SIX_FEATURES, "mpg"]
    rows = mileage.cars(spark, tiny_dir).dropna(subset=columns).collect()
    x = np.array([[1.0, *(row[c] for c in mileage.SIX_FEATURES)] for row in rows])
    y = np.array([row.mpg for row in rows])
    train = np.array([hashlib.md5(f"42:{row.car_id}".encode()).hexdigest()[:8] < "b3333333" for row in rows])
    weights = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    want = sorted((row.car_id, row.mpg, p) for row, p, t in zip(rows, x @ weights, train, strict=True) if not t)
    found = sorted(map(tuple, mileage.mileage_test_predictions(spark, tiny_dir).collect()))
    assert [r[:2] for r in found] == [r[:2] for r in want]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in want], rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cross_validation_matches_numpy(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = [r for r in mileage.cars(spark, root).collect() if None not in (r.mpg, *(r[c] for c in mileage.SIX_FEATURES)) and r.mpg == r.mpg]
    folds = np.array([int(hashlib.md5(f"42:{r.car_id}".encode()).hexdigest()[:8], 16) % 5 for r in rows])
    y = np.array([r.mpg for r in rows])
    want = {}
    for name, features in (("two_features", mileage.TWO_FEATURES), ("six_features", mileage.SIX_FEATURES)):
        x = np.array([[1.0, *(r[c] for c in features)] for r in rows])
        error = np.zeros(len(rows))
        for fold in range(5):
            held_out = folds == fold
            error[held_out] = y[held_out] - x[held_out] @ np.linalg.lstsq(x[~held_out], y[~held_out], rcond=None)[0]
        want[name] = (len(rows), 1 - sum(error**2) / sum((y - y.mean()) ** 2), math.sqrt(np.mean(error**2)), np.mean(abs(error)))
    found = {r.model: r for r in mileage.mileage_cross_validation_job(spark, root).collect()}
    assert found.keys() == want.keys()
    for name, values in want.items():
        assert tuple(found[name])[1:5] == pytest.approx(values, rel=1e-8)
    best = min(want, key=lambda name: want[name][2])
    assert {name: r.is_best for name, r in found.items()} == {name: name == best for name in want}


def test_cross_validation_of_equal_models(spark, tmp_path):
    schema = "car_id long, mpg double, cylinders int, engine_disp double, horsepower int, weight int, accelerate double, year int, origin string"
    spark.createDataFrame([(i, 20.0, 4, 97.0, 80, 2000, 14.0, 71, None) for i in range(20)], schema).write.parquet(f"{tmp_path}/car_specs.parquet")
    found = {r.model: tuple(r)[1:] for r in mileage.mileage_cross_validation_job(spark, str(tmp_path)).collect()}
    assert found == {"two_features": (20, None, 0.0, 0.0, True), "six_features": (20, None, 0.0, 0.0, False)}


def test_patient_predictions_follow_the_coefficients(spark, tiny_dir):
    weights = {row.term: row.coefficient for row in diabetes.logistic_coefficients(spark, tiny_dir).collect()}
    held_out = {row.patient_id for row in diabetes.patient_exact_split(spark, tiny_dir).filter("is_test").collect()}
    patients = {row.patient_id: row for row in diabetes.patients(spark, tiny_dir).dropna(subset=[diabetes.LABEL, *diabetes.FEATURES]).collect()}
    found = diabetes.patient_class_predictions(spark, tiny_dir).collect()
    assert {row.patient_id for row in found} == held_out
    for row in found:
        total = weights["intercept"] + sum(weights[f] * patients[row.patient_id][f] for f in diabetes.FEATURES)
        assert row.probability == pytest.approx(1 / (1 + math.exp(-total)), abs=1e-9)
        assert row.prediction == (row.probability > 0.5)
    grid = {(row.actual, row.predicted): row.row_count for row in diabetes.diabetes_confusion_matrix(spark, tiny_dir).collect()}
    assert grid == {(a, p): sum((r.outcome, r.prediction) == (a, p) for r in found) for a in (0, 1) for p in (0, 1)}


def test_segments_of_separated_accounts(spark, tmp_path):
    rows = [(i, *(int(base + i % 3) for _ in range(4))) for i, base in enumerate([10, 10, 10, 5000, 5000, 5000, 90000, 90000, 90000])]
    rows.append((99, 1, None, 1, 1))
    spark.createDataFrame(rows, "account_id long, fresh_food long, milk long, grocery long, frozen_food long").write.parquet(
        f"{tmp_path}/wholesale_accounts.parquet"
    )
    root = str(tmp_path)
    assert {row.account_id: row.cluster for row in segmentation.customer_segmentation_job(spark, root).collect()} == {i: i // 3 for i in range(9)}
    costs = {row.k: row.within_cluster_sse for row in segmentation.kmeans_cost_by_k(spark, root).collect()}
    assert costs[3] == pytest.approx(24.0) and costs[2] > costs[3] >= costs[8]
