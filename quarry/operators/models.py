"""Model fitting with Spark MLlib, and small tables that describe fitted models.

Every fit returns a stock ``PipelineModel`` that starts with its own
feature assembler, so a model scores, saves and reloads the same way
whatever its kind. Only bounded values (coefficients, centres, standard
deviations) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = "features"
SCALED = "scaled_features"

# Short names of the stages of a scaled regression pipeline, in order.
STAGE_NAMES = {"VectorAssembler": "assemble", "StandardScaler": "scale", "LinearRegression": "regress",
               "LogisticRegression": "classify", "KMeans": "cluster"}


def assembler(features: list[str]) -> VectorAssembler:
    """Ordered feature vector; rows with a missing feature get NaN and a NaN prediction."""
    return VectorAssembler(inputCols=features, outputCol=FEATURES, handleInvalid="keep")


def fit_linear(train: DataFrame, features: list[str], label: str, scale: bool = False) -> PipelineModel:
    """Least squares with an intercept and no penalty, optionally on scaled features.

    Scaling divides each feature by its training-row sample standard
    deviation without centring (a constant feature becomes 0). The normal
    equations are accumulated in one pass over the training rows and solved
    on the driver, so the fit is exact and does not iterate.
    """
    stages = [assembler(features)]
    input_col = FEATURES
    if scale:
        stages.append(StandardScaler(inputCol=FEATURES, outputCol=SCALED, withMean=False, withStd=True))
        input_col = SCALED
    stages.append(
        LinearRegression(
            featuresCol=input_col, labelCol=label, solver="normal", regParam=0.0, elasticNetParam=0.0,
            fitIntercept=True, standardization=False,
        )
    )
    return Pipeline(stages=stages).fit(train)


def fit_logistic(train: DataFrame, features: list[str], label: str, train_rows: int, c: float = 1.0) -> PipelineModel:
    """Binary logistic regression minimising sum(log-loss) + ||w||^2 / (2c), intercept free.

    MLlib minimises mean(log-loss) + regParam * ||w||^2 / 2, so regParam is
    1 / (c * n) for n training rows; the penalty applies to the raw
    (unstandardised) weights.
    """
    if train_rows <= 0:
        raise ValueError("logistic regression needs at least one training row")
    lr = LogisticRegression(
        featuresCol=FEATURES, labelCol=label, family="binomial", regParam=1.0 / (c * train_rows),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, threshold=0.5, tol=1e-12, maxIter=2000,
    )
    return Pipeline(stages=[assembler(features), lr]).fit(train)


def stage_names(model: PipelineModel) -> list[str]:
    names = []
    for stage in model.stages:
        kind = type(stage).__name__.removesuffix("Model")
        names.append(STAGE_NAMES.get(kind, kind))
    return names


def describe_pipeline(model: PipelineModel, label: str) -> str:
    """Stage names, stage count, label column and named coefficients, as text."""
    last = model.stages[-1]
    features = model.stages[0].getInputCols()
    lines = [f"stages: {', '.join(stage_names(model))}", f"stage count: {len(model.stages)}", f"label column: {label}"]
    if hasattr(last, "coefficients"):
        for name, value in zip(features, last.coefficients.toArray()):
            lines.append(f"coefficient {name}: {value:.4f}")
        lines.append(f"intercept: {last.intercept:.4f}")
    return "\n".join(lines)


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """term, position, coefficient: features in model order, then the intercept."""
    features = model.stages[0].getInputCols()
    last = model.stages[-1]
    rows = [(name, i + 1, float(v)) for i, (name, v) in enumerate(zip(features, last.coefficients.toArray()))]
    rows.append(("intercept", len(features) + 1, float(last.intercept)))
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def scaled_coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """term, position, scaled_coefficient, raw_coefficient of a scaled linear pipeline.

    A raw coefficient is the scaled one divided by the feature's training
    standard deviation (null when that is 0); the intercept is unchanged.
    """
    features = model.stages[0].getInputCols()
    stds = model.stages[1].std.toArray()
    last = model.stages[-1]
    rows = []
    for i, (name, coef, std) in enumerate(zip(features, last.coefficients.toArray(), stds)):
        raw = float(coef) / float(std) if std != 0 else None
        rows.append((name, i + 1, float(coef), raw))
    rows.append(("intercept", len(features) + 1, float(last.intercept), float(last.intercept)))
    return spark.createDataFrame(rows, "term string, position int, scaled_coefficient double, raw_coefficient double")


def linear_prediction(coefficients: dict[str, float], intercept: float) -> Column:
    """intercept + sum(coefficient * feature) as a column expression."""
    expr = F.lit(intercept)
    for name, coef in coefficients.items():
        expr = expr + F.lit(coef) * F.col(name).cast("double")
    return expr


def predict_points(model: PipelineModel, points: DataFrame) -> DataFrame:
    """Score new, unlabelled feature rows; their columns must be exactly the model's features."""
    features = model.stages[0].getInputCols()
    if sorted(points.columns) != sorted(features):
        raise ValueError(f"points must have exactly the model's features {features}, found {points.columns}")
    return model.transform(points)


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted pipeline, replacing any earlier copy at `path`."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Reload a stored pipeline for scoring."""
    return PipelineModel.load(path)


def null_if_nan(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


# ---------------------------------------------------------------- k-means


def fit_kmeans(data: DataFrame, features: list[str], k: int, seed: int, max_iter: int = 300,
               tol: float = 1e-9) -> PipelineModel:
    """Euclidean k-means (k-means|| start) on unscaled features."""
    km = KMeans(featuresCol=FEATURES, k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||")
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol=FEATURES), km]).fit(data)


def kmeans_centers(model: PipelineModel) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.stages[-1].clusterCenters()]


def squared_distance(features: list[str], center: list[float]) -> Column:
    total = F.lit(0.0)
    for name, value in zip(features, center):
        diff = F.col(name).cast("double") - F.lit(float(value))
        total = total + diff * diff
    return total


def nearest_center(features: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest centre (lowest index on ties), as a column expression."""
    dists = [squared_distance(features, c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = F.lit(len(centers) - 1)
    for i in range(len(centers) - 2, -1, -1):
        expr = F.when(dists[i] == best, F.lit(i)).otherwise(expr)
    return expr


def center_means(data: DataFrame, features: list[str], cluster: str, k: int) -> list[tuple[list[float], int]]:
    """Mean feature vector and row count of each cluster (k rows reach the driver)."""
    rows = data.groupBy(cluster).agg(*[F.avg(f).alias(f) for f in features], F.count("*").alias("_n")).collect()
    found = {r[cluster]: ([float(r[f]) for f in features], int(r["_n"])) for r in rows}
    return [found.get(i, (None, 0)) for i in range(k)]


def farthest_row(data: DataFrame, features: list[str], centers: list[list[float]]) -> list[float]:
    """Features of the row that is farthest from its nearest centre."""
    distance = F.array_min(F.array(*[squared_distance(features, c) for c in centers]))
    row = data.select(*features, distance.alias("_d")).orderBy(F.desc("_d"), *features).first()
    return [float(row[f]) for f in features]


def lloyd_refine(data: DataFrame, features: list[str], centers: list[list[float]], rel_tol: float = 1e-12) -> list[list[float]]:
    """Lloyd iterations from the given centres until assignments are stable.

    Each round is one aggregation: assign every row to its nearest centre,
    then move each centre to the mean of its rows. Every round lowers the
    summed squared distance, so the rounds end. On return every centre is the
    mean of the rows nearest to it. An emptied cluster starts again at the row
    farthest from all centres; it stays empty only if there are fewer different
    rows than clusters.
    """
    current = [list(c) for c in centers]
    while True:
        assigned = data.withColumn("_c", nearest_center(features, current))
        new = [mean for mean, _ in center_means(assigned, features, "_c", len(current))]
        if None in new:
            filled = [mean for mean in new if mean is not None]
            if not filled:
                return current  # no rows at all
            restart = farthest_row(data, features, filled)
            new[new.index(None)] = restart if restart not in filled else current[new.index(None)]
            new = [old if mean is None else mean for old, mean in zip(current, new)]
        moved = any(
            abs(a - b) > rel_tol * max(1.0, abs(a), abs(b)) for old, mean in zip(current, new) for a, b in zip(old, mean)
        )
        current = new
        if not moved:
            return current


def within_cluster_sse(data: DataFrame, features: list[str], centers: list[list[float]]) -> float:
    """Sum over rows of the squared distance to the nearest centre (one aggregation)."""
    nearest = F.least(*[squared_distance(features, c) for c in centers]) if len(centers) > 1 else squared_distance(features, centers[0])
    value = data.agg(F.sum(nearest).alias("sse")).first()["sse"]
    return float(value or 0.0)


def cost_by_k(data: DataFrame, features: list[str], ks, seed: int) -> list[tuple[int, float]]:
    """(k, within-cluster squared error) of a converged k-means fit for each k.

    `data` is read once per Lloyd round; callers should pass stored or
    persisted rows.
    """
    costs = []
    for k in ks:
        model = fit_kmeans(data, features, k=k, seed=seed)
        centers = lloyd_refine(data, features, kmeans_centers(model))
        costs.append((int(k), within_cluster_sse(data, features, centers)))
    return costs


def lexicographic_order(centers: list[list[float]]) -> list[list[float]]:
    return sorted(centers, key=lambda c: tuple(c))


def euclidean_distances(features: list[str], centers: list[list[float]], prefix: str = "distance_") -> dict[str, Column]:
    """Columns distance_i: Euclidean (not squared) distance of each row to centre i."""
    return {f"{prefix}{i}": F.sqrt(squared_distance(features, c)) for i, c in enumerate(centers)}
