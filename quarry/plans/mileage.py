"""Fuel-economy jobs over car models (table ``car_specs``).

The six-feature job predicts miles per gallon by least squares on a seeded
70/30 split by car_id; the two-feature job uses horsepower and weight on an
exact 30% test split and scores hypothetical cars. The rest profiles the
table: shape, schema inference from a CSV export, preview, random sample,
distinct rows, value counts and a horsepower/mileage grid. Cross-validation tells
which of the two models predicts unseen cars better.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_md5
from quarry.operators import cleaning, least_squares, metrics, models
from quarry.operators.retail_reports import value_counts
from quarry.operators.sampling import (
    exact_split,
    exact_split_sized,
    keyed_split,
    preview,
    sample_any_rows,
)
from quarry.session import new_path, read_table
from quarry.sources.delimited import export_csv, infer_csv_schema

CARS_TABLE = "car_specs"
LABEL = "mpg"
SIX_FEATURES = ["cylinders", "engine_disp", "horsepower", "weight", "accelerate", "year"]
TWO_FEATURES = ["horsepower", "weight"]
SPLIT_SEED = 42
FOLDS = 5

# The what-if grid of hypothetical cars scored by the two-feature model.
WHAT_IF_HORSEPOWER = [60, 100, 140, 180, 220]
WHAT_IF_WEIGHT = [2000, 2500, 3000, 3500, 4000]

CAR_SPECS_TABLE_SHAPE_SQL = "SELECT COUNT(*) AS row_count, CAST(9 AS INTEGER) AS column_count FROM car_specs"

CAR_SPECS_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM car_specs"

ORIGIN_VALUE_COUNTS_SQL = """
SELECT origin, row_count,
       CAST(ROW_NUMBER() OVER (ORDER BY row_count DESC, origin ASC) AS INTEGER) AS rank
FROM (SELECT origin, COUNT(*) AS row_count FROM car_specs WHERE origin IS NOT NULL GROUP BY origin) c
"""

HORSEPOWER_MPG_SCATTER_BINS_SQL = """
SELECT CAST(floor(horsepower / 10) AS BIGINT) AS hp_bin, CAST(floor(mpg / 2) AS BIGINT) AS mpg_bin,
       COUNT(*) AS row_count
FROM car_specs WHERE horsepower IS NOT NULL AND mpg IS NOT NULL
GROUP BY 1, 2
"""

CAR_SPECS_EXACT_SPLIT_SQL = """
WITH o AS (
  SELECT car_id, ROW_NUMBER() OVER (
           ORDER BY md5('42:' || CAST(car_id AS VARCHAR)),
                    mpg ASC NULLS FIRST, cylinders ASC NULLS FIRST, engine_disp ASC NULLS FIRST,
                    horsepower ASC NULLS FIRST, weight ASC NULLS FIRST, accelerate ASC NULLS FIRST,
                    year ASC NULLS FIRST, origin ASC NULLS FIRST) AS pos,
         COUNT(*) OVER () AS n
  FROM car_specs
)
SELECT car_id, pos <= CAST(ceil(0.3 * n) AS BIGINT) AS is_test FROM o
"""

CAR_SPECS_SCHEMA_INFERENCE_SQL = """
SELECT * FROM (VALUES
  ('car_id', 1, 'bigint', true), ('mpg', 2, 'double', true), ('cylinders', 3, 'int', true),
  ('engine_disp', 4, 'double', true), ('horsepower', 5, 'int', true), ('weight', 6, 'int', true),
  ('accelerate', 7, 'double', true), ('year', 8, 'int', true), ('origin', 9, 'string', true)
) AS t(column_name, position, data_type, nullable)
"""

MILEAGE_FEATURE_VECTORS_SQL = """
SELECT car_id,
       [CAST(cylinders AS DOUBLE), engine_disp, CAST(horsepower AS DOUBLE), CAST(weight AS DOUBLE),
        accelerate, CAST(year AS DOUBLE)] AS features,
       mpg
FROM car_specs
WHERE cylinders IS NOT NULL AND engine_disp IS NOT NULL AND horsepower IS NOT NULL
  AND weight IS NOT NULL AND accelerate IS NOT NULL AND year IS NOT NULL
"""


def cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CARS_TABLE)


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.filter(cleaning.is_complete(df.select(*cols)))


# ------------------------------------------------------------------ profiling


def car_specs_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.table_shape(cars(spark, data_dir))


def car_specs_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicates(cars(spark, data_dir))


def car_specs_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few rows for a quick look; reading stops as soon as five rows are found."""
    return preview(cars(spark, data_dir), 5)


def car_specs_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows drawn uniformly without replacement (seed 42); repeated rows are drawn per copy."""
    return sample_any_rows(cars(spark, data_dir), 5, seed=SPLIT_SEED)


def origin_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(cars(spark, data_dir), "origin")


def horsepower_mpg_scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars per (horsepower / 10, mpg / 2) grid cell: the data behind a scatter plot."""
    return cleaning.scatter_bins(cars(spark, data_dir), "horsepower", "mpg", 10, 2, "hp_bin", "mpg_bin")


def car_specs_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cars as headed CSV and infer each column's type from all values."""
    path = new_path(spark, "car_specs_csv")
    export_csv(cars(spark, data_dir), path)
    return infer_csv_schema(spark, path)


def car_specs_exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every car row with is_test: exactly ceil(0.3 n) rows first in seeded hash order."""
    table = cars(spark, data_dir)
    split = exact_split(table, "car_id", seed=SPLIT_SEED, test_fraction=0.3)
    return split.select("car_id", "is_test")


def mileage_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows' six features as an ordered array of doubles next to mpg."""
    table = cars(spark, data_dir)
    complete = _complete(table, SIX_FEATURES)
    dropped = table.filter(
        F.exists(F.array(*[F.col(c).isNull() for c in SIX_FEATURES]), lambda v: v)
    ).count()
    print(f"rows left out for a missing feature: {dropped}")
    return complete.select("car_id", F.array(*[F.col(c).cast("double") for c in SIX_FEATURES]).alias("features"), "mpg")


# ------------------------------------------------------------------ six-feature model


def _six_feature_fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel]:
    table = cars(spark, data_dir)
    table.printSchema()
    data = keyed_split(_complete(table, [LABEL, *SIX_FEATURES]), "car_id", seed=SPLIT_SEED)
    model = models.fit_linear(data.filter("is_train"), SIX_FEATURES, LABEL)
    model.transform(data).select(models.FEATURES, LABEL).show(5, truncate=False)
    return data, model


def mileage_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-feature least squares on a seeded 70/30 split: sizes, coefficients, test errors."""
    data, model = _six_feature_fit(spark, data_dir)
    lr = model.stages[-1]
    scored = model.transform(data)
    summary = scored.agg(
        F.count_if(F.col("is_train")).alias("train_rows"),
        *metrics.regression_measures(LABEL, where=~F.col("is_train")),
    )
    coefs = {f"coef_{name}": float(v) for name, v in zip(SIX_FEATURES, lr.coefficients.toArray())}
    return summary.select(
        "train_rows",
        "test_rows",
        F.lit(float(lr.intercept)).alias("intercept"),
        *[F.lit(v).alias(k) for k, v in coefs.items()],
        "r2",
        "rmse",
        "mae",
    )


def mileage_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and measured mileage of every held-out car row."""
    data, model = _six_feature_fit(spark, data_dir)
    return model.transform(data.filter(~F.col("is_train"))).select("car_id", LABEL, "prediction")


# ------------------------------------------------------------------ two-feature model


def _two_feature_fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel, int, int]:
    table = cars(spark, data_dir)
    complete = _complete(table, [LABEL, *TWO_FEATURES])
    split, test_rows, train_rows = exact_split_sized(complete, "car_id", seed=SPLIT_SEED, test_fraction=0.3)
    path = new_path(spark, "car_split")
    split.write.parquet(path)
    stored = spark.read.parquet(path)
    model = models.fit_linear(stored.filter(~F.col("is_test")), TWO_FEATURES, LABEL)
    return stored, model, train_rows, test_rows


def mileage_two_feature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horsepower and weight model on an exact 30% test split, with the 100 hp / 2000 lb estimate."""
    stored, model, train_rows, test_rows = _two_feature_fit(spark, data_dir)
    lr = model.stages[-1]
    hp_coef, weight_coef = (float(v) for v in lr.coefficients.toArray())
    intercept = float(lr.intercept)
    measures = metrics.regression_metrics(model.transform(stored.filter("is_test")), LABEL)
    return measures.select(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.col("test_rows"),
        F.lit(intercept).alias("intercept"),
        F.lit(hp_coef).alias("coef_horsepower"),
        F.lit(weight_coef).alias("coef_weight"),
        "r2",
        "mse",
        "rmse",
        "mae",
        F.lit(intercept + hp_coef * 100 + weight_coef * 2000).alias("mpg_at_100_2000"),
    )


def mileage_what_if_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted mileage for every pair of the horsepower and weight grid values."""
    _, model, _, _ = _two_feature_fit(spark, data_dir)
    cases = spark.createDataFrame(
        [(hp, w) for hp in WHAT_IF_HORSEPOWER for w in WHAT_IF_WEIGHT], "horsepower int, weight int"
    )
    return models.predict_points(model, cases).select("horsepower", "weight", F.col("prediction").alias("predicted_mpg"))


# ------------------------------------------------------------------ choice of model


def mileage_cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the two-feature and the six-feature model in five-fold cross-validation, and which is better.

    Every car is predicted by the model fitted on the other folds. One scan sums the
    moments of all folds, from which all ten models are solved, and a second scan
    measures their errors. Both models are judged on the rows that have all features.
    """
    fold = (F.conv(F.substring(seeded_md5(SPLIT_SEED, F.col("car_id")), 1, 8), 16, 10).cast("long") % FOLDS).cast("int")
    data = _complete(cars(spark, data_dir), [LABEL, *SIX_FEATURES]).withColumn("fold", fold)
    columns = [*SIX_FEATURES, LABEL]
    moments = least_squares.moments_by(data, columns, "fold")
    choices = {"two_features": TWO_FEATURES, "six_features": SIX_FEATURES}
    predictions = {}
    for name, features in choices.items():
        predicted = F.lit(None).cast("double")
        for held_out in moments:
            others = sum((m for f, m in moments.items() if f != held_out), least_squares.no_moments(columns))
            model = least_squares.fit(others, features, LABEL)
            predicted = F.when(F.col("fold") == held_out, model.prediction()).otherwise(predicted)
        predictions[name] = predicted
    measured = data.withColumns(predictions).agg(
        *[F.struct(*metrics.regression_measures(LABEL, name)).alias(name) for name in choices]
    )
    six_is_best = F.coalesce(F.col("six_features.rmse") < F.col("two_features.rmse"), F.lit(False))
    rows = [
        F.struct(
            F.lit(name).alias("model"), F.col(name).test_rows.alias("row_count"), F.col(name).r2.alias("r2"),
            F.col(name).rmse.alias("rmse"), F.col(name).mae.alias("mae"), is_best.alias("is_best"),
        )
        for name, is_best in (("two_features", ~six_is_best), ("six_features", six_is_best))
    ]
    return measured.select(F.inline(F.array(*rows)))
