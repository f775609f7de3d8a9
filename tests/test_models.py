"""Models and metrics on small cases with known answers, and the jobs against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.operators import metrics, models
from quarry.plans import airfoil, diabetes, mileage, segmentation
from quarry.session import new_path


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "y double, prediction double")
    m = metrics.regression_metrics(df, "y").first()
    assert m.test_rows == 4 and m.mse == 1.5 and m.mae == 1.0
    assert m.rmse == pytest.approx(1.224745, abs=1e-6) and m.r2 == pytest.approx(4 / 7, abs=1e-12)
    constant = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "y double, prediction double")
    assert metrics.regression_metrics(constant, "y").first().r2 is None


def test_classification_metrics(spark):
    rows = [(1, 1)] * 2 + [(1, 0)] * 2 + [(0, 1)] + [(0, 0)] * 5
    df = spark.createDataFrame(rows, "y int, prediction int")
    m = metrics.classification_metrics(df, "y").first()
    assert (m.tp, m.fn, m.fp, m.tn) == (2, 2, 1, 5)
    assert m.accuracy == pytest.approx(0.7) and m.precision == pytest.approx(2 / 3)
    assert m.recall == pytest.approx(0.5) and m.f1 == pytest.approx(4 / 7)
    cells = {(r.actual, r.predicted): r.row_count for r in metrics.confusion_matrix(df, "y").collect()}
    assert cells == {(0, 0): 5, (0, 1): 1, (1, 0): 2, (1, 1): 2}
    none_predicted = spark.createDataFrame([(1, 0), (0, 0)], "y int, prediction int")
    m = metrics.classification_metrics(none_predicted, "y").first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    cells = {(r.actual, r.predicted): r.row_count for r in metrics.confusion_matrix(none_predicted, "y").collect()}
    assert cells[(1, 1)] == 0 and len(cells) == 4


def test_linear_fit_and_reload(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0), (1.0, 0.0, 3.0), (0.0, 1.0, -2.0), (2.0, 1.0, 2.0)], "x1 double, x2 double, y double")
    model = models.fit_linear(df, ["x1", "x2"], "y")
    lr = model.stages[-1]
    assert list(lr.coefficients) == pytest.approx([2.0, -3.0], abs=1e-9)
    assert lr.intercept == pytest.approx(1.0, abs=1e-9)
    point = spark.createDataFrame([(10.0, 5.0)], "x1 double, x2 double")
    assert model.transform(point).first().prediction == pytest.approx(6.0, abs=1e-9)
    path = new_path(spark, "test_model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    assert again.transform(point).first().prediction == model.transform(point).first().prediction


def test_scaling_does_not_centre(spark):
    df = spark.createDataFrame([(2.0, 5.0, 1.0), (4.0, 5.0, 2.0), (6.0, 5.0, 3.5)], "a double, b double, y double")
    model = models.fit_linear(df, ["a", "b"], "y", scale=True)
    scaled = [list(r.scaled_features) for r in model.transform(df).orderBy("a").collect()]
    assert scaled == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_kmeans_small(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (30.0, 40.0), (30.0, 42.0)], "x double, y double")
    model = models.fit_kmeans(df, ["x", "y"], k=2, seed=1)
    centers = models.lexicographic_order(models.lloyd_refine(df, ["x", "y"], models.kmeans_centers(model)))
    assert centers == [[0.0, 1.0], [30.0, 41.0]]
    point = spark.createDataFrame([(0.0, 1.0)], "x double, y double")
    dist = point.select(*models.euclidean_distances(["x", "y"], centers).values()).first()
    assert tuple(dist) == (0.0, 50.0)


def test_airfoil_model_laws(spark, tiny_dir):
    job = airfoil.airfoil_noise_model_job(spark, tiny_dir).first()
    assert job.rows_raw >= job.rows_deduplicated >= job.rows_clean == job.train_rows + job.test_rows
    report = {r.term: r for r in airfoil.airfoil_model_report(spark, tiny_dir).collect()}
    scaling = {r.feature: r.train_stddev for r in airfoil.airfoil_feature_scaling(spark, tiny_dir).collect()}
    for f in airfoil.FEATURES:
        assert report[f].raw_coefficient == pytest.approx(report[f].scaled_coefficient / scaling[f], rel=1e-9)
    assert report["intercept"].scaled_coefficient == pytest.approx(job.intercept, rel=1e-12)
    scored = airfoil.airfoil_model_save_reload(spark, tiny_dir)
    raw = {f: report[f].raw_coefficient for f in airfoil.FEATURES}
    clean = airfoil.airfoil_clean_parquet(spark, tiny_dir)
    check = scored.join(clean.dropDuplicates(["run_id"]), ["run_id", "sound_level_db"]).withColumn(
        "direct", models.linear_prediction(raw, report["intercept"].scaled_coefficient))
    worst = check.agg(F.max(F.abs(F.col("prediction") - F.col("direct")) / F.abs("direct"))).first()[0]
    assert worst < 1e-9
    metrics_row = airfoil.airfoil_test_metrics(spark, tiny_dir).first()
    assert metrics_row.test_rows == job.test_rows and metrics_row.mse == pytest.approx(job.mse, rel=1e-12)


def test_candidate_scoring_keeps_missing_features(spark, tiny_dir):
    scored = airfoil.design_candidate_scoring(spark, tiny_dir)
    candidates = spark.read.parquet(f"{tiny_dir}/design_candidates.parquet")
    assert scored.count() == candidates.count()
    missing = candidates.filter(F.col("suction_side_displacement").isNull() | F.isnan("suction_side_displacement")).count()
    assert scored.filter(F.col("predicted_sound_level_db").isNull()).count() == missing


def test_mileage_matches_numpy(spark, small_dir):
    job = mileage.mileage_regression_job(spark, small_dir).first()
    cars = mileage.cars(spark, small_dir).dropna(subset=["mpg", *mileage.SIX_FEATURES])
    from quarry.operators.sampling import keyed_split

    train = keyed_split(cars, "car_id").filter("is_train").select(*mileage.SIX_FEATURES, "mpg").toPandas()
    x = np.column_stack([np.ones(len(train)), train[mileage.SIX_FEATURES].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(x, train["mpg"].to_numpy(float), rcond=None)
    assert job.train_rows == len(train)
    assert job.intercept == pytest.approx(beta[0], rel=1e-6)
    for name, b in zip(mileage.SIX_FEATURES, beta[1:]):
        assert job[f"coef_{name}"] == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_two_feature_model_and_grid(spark, small_dir):
    job = mileage.mileage_two_feature_regression(spark, small_dir).first()
    n = job.train_rows + job.test_rows
    assert job.test_rows == math.ceil(0.3 * n)
    grid = {(r.horsepower, r.weight): r.predicted_mpg for r in mileage.mileage_what_if_grid(spark, small_dir).collect()}
    assert len(grid) == 25
    assert grid[(100, 2000)] == pytest.approx(job.mpg_at_100_2000, rel=1e-12)
    assert job.rmse == pytest.approx(math.sqrt(job.mse), rel=1e-12)


def _newton_logistic(x, y, iterations=50):
    """Minimise sum of log-losses + 0.5 * ||w||^2 with a free intercept (last column of x is 1)."""
    beta = np.zeros(x.shape[1])
    penalty = np.eye(x.shape[1])
    penalty[-1, -1] = 0.0
    for _ in range(iterations):
        p = 1.0 / (1.0 + np.exp(-(x @ beta)))
        gradient = x.T @ (p - y) + penalty @ beta
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, gradient)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_logistic_matches_newton(spark, small_dir):
    stored, train_rows, test_rows = diabetes.split_patients(spark, small_dir)
    train = stored.filter(~F.col("is_test")).select(*diabetes.FEATURES, "outcome").toPandas()
    x = np.column_stack([train[diabetes.FEATURES].to_numpy(float), np.ones(len(train))])
    beta = _newton_logistic(x, train["outcome"].to_numpy(float))
    got = {r.term: r.coefficient for r in diabetes.logistic_coefficients(spark, small_dir).collect()}
    for name, b in zip([*diabetes.FEATURES, "intercept"], beta):
        assert got[name] == pytest.approx(b, rel=1e-4, abs=1e-6)
    job = diabetes.diabetes_classification_job(spark, small_dir).first()
    assert (job.train_rows, job.test_rows) == (train_rows, test_rows)
    assert job.tp + job.fp + job.fn + job.tn == test_rows


def test_segmentation_laws(spark, tiny_dir):
    assigned, centers = segmentation.segment(spark, tiny_dir)
    assert centers == sorted(centers)
    means = {r.cluster: r for r in segmentation.kmeans_cluster_centers(spark, tiny_dir).collect()}
    assert sorted(means) == [0, 1, 2]
    for i, c in enumerate(centers):
        for f, v in zip(segmentation.FEATURES, c):
            assert means[i][f] == pytest.approx(v, rel=1e-6)
    dist = segmentation.kmeans_cluster_distances(spark, tiny_dir)
    own = F.element_at(F.array("distance_0", "distance_1", "distance_2"), F.col("cluster") + 1)
    worst = dist.agg(F.max(own - F.least("distance_0", "distance_1", "distance_2"))).first()[0]
    assert worst <= 1e-9 * max(1.0, max(max(c) for c in centers))
    sizes = segmentation.kmeans_cluster_sizes(spark, tiny_dir).collect()
    assert sum(r.row_count for r in sizes) == segmentation.kept_accounts(spark, tiny_dir).count()
    assert all(r.row_count > 0 for r in sizes)


def test_points_must_match_model_features(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0), (1.0, 0.0, 3.0), (0.0, 1.0, -2.0)], "x1 double, x2 double, y double")
    model = models.fit_linear(df, ["x1", "x2"], "y")
    with pytest.raises(ValueError):
        models.predict_points(model, spark.createDataFrame([(5.4,)], "x1 double"))
    assert models.predict_points(model, spark.createDataFrame([(1.0, 1.0)], "x1 double, x2 double")).count() == 1


def test_cost_by_k_on_separated_blobs(spark):
    # Made-up points: three tight, far-apart groups of four around (0,0), (100,0) and (0,100).
    offsets = [(-1.0, 0.0), (1.0, 0.0), (0.0, -1.0), (0.0, 1.0)]
    centres = [(0.0, 0.0), (100.0, 0.0), (0.0, 100.0)]
    rows = [(cx + dx, cy + dy) for cx, cy in centres for dx, dy in offsets]
    df = spark.createDataFrame(rows, "x double, y double").persist()
    costs = dict(models.cost_by_k(df, ["x", "y"], [2, 3], seed=3))
    assert costs[3] == pytest.approx(12.0)  # each point is 1 away from its group's centre
    assert costs[2] > 1000 * costs[3]  # two of the far-apart groups must share a centre
    df.unpersist()


def test_lloyd_rounds_refill_an_emptied_cluster(spark):
    from quarry.operators import models

    points = [(0.0, 0.0), (0.0, 1.0), (10.0, 0.0), (10.0, 1.0), (50.0, 50.0)]
    df = spark.createDataFrame(points, "x double, y double")
    # Nothing is near the third starting centre.
    centers = models.lexicographic_order(models.lloyd_refine(df, ["x", "y"], [[0.0, 0.0], [9.0, 0.0], [-900.0, 0.0]]))
    assert centers == [[0.0, 0.5], [10.0, 0.5], [50.0, 50.0]]
    same = spark.createDataFrame([(1.0, 1.0)] * 3, "x double, y double")
    assert [1.0, 1.0] in models.lloyd_refine(same, ["x", "y"], [[0.0, 0.0], [5.0, 5.0]])
