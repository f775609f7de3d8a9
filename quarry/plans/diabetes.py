"""Diabetes screening jobs (table ``patient_screenings``).

A penalised logistic model predicts the outcome from eight unscaled test
values on an exact 70/30 split (seed 40). Zeros in the test columns are
ordinary values; only nulls make a row incomplete.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cleaning, metrics, models
from quarry.operators.retail_reports import value_counts
from quarry.operators.sampling import exact_split_sized
from quarry.session import new_path, read_table

PATIENTS_TABLE = "patient_screenings"
FEATURES = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "diabetes_pedigree", "age"]
LABEL = "outcome"
SPLIT_SEED = 40
# Share of the cases that screening must find.
LEAST_RECALL = 0.9

OUTCOME_VALUE_COUNTS_SQL = """
SELECT outcome, row_count,
       CAST(ROW_NUMBER() OVER (ORDER BY row_count DESC, outcome ASC) AS INTEGER) AS rank
FROM (SELECT outcome, COUNT(*) AS row_count FROM patient_screenings WHERE outcome IS NOT NULL GROUP BY outcome) c
"""

PATIENT_COMPLETE_ROWS_SQL = """
SELECT * FROM patient_screenings
WHERE patient_id IS NOT NULL AND pregnancies IS NOT NULL
  AND glucose IS NOT NULL AND NOT isnan(glucose) AND blood_pressure IS NOT NULL AND NOT isnan(blood_pressure)
  AND skin_thickness IS NOT NULL AND NOT isnan(skin_thickness) AND insulin IS NOT NULL AND NOT isnan(insulin)
  AND bmi IS NOT NULL AND NOT isnan(bmi) AND diabetes_pedigree IS NOT NULL AND NOT isnan(diabetes_pedigree)
  AND age IS NOT NULL AND outcome IS NOT NULL
"""

PATIENT_CLEANING_AUDIT_SQL = f"""
SELECT (SELECT COUNT(*) FROM patient_screenings) AS rows_raw,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM patient_screenings) d) AS rows_deduplicated,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ({PATIENT_COMPLETE_ROWS_SQL}) c) d) AS rows_complete
"""

PATIENT_EXACT_SPLIT_SQL = """
WITH c AS (
  SELECT * FROM patient_screenings
  WHERE outcome IS NOT NULL AND pregnancies IS NOT NULL AND glucose IS NOT NULL AND blood_pressure IS NOT NULL
    AND skin_thickness IS NOT NULL AND insulin IS NOT NULL AND bmi IS NOT NULL
    AND diabetes_pedigree IS NOT NULL AND age IS NOT NULL
), o AS (
  SELECT patient_id, outcome,
         ROW_NUMBER() OVER (ORDER BY md5('40:' || CAST(patient_id AS VARCHAR)),
             pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, diabetes_pedigree, age, outcome) AS pos,
         COUNT(*) OVER () AS n
  FROM c
)
SELECT patient_id, outcome, pos <= CAST(ceil(0.3 * n) AS BIGINT) AS is_test FROM o
"""


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PATIENTS_TABLE)


def split_patients(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int]:
    """Rows with outcome and all features present, with is_test; stored once.

    Returns the stored split and the (train, test) row counts.
    """
    table = patients(spark, data_dir)
    complete = table.filter(cleaning.is_complete(table.select(LABEL, *FEATURES)))
    split, test_rows, train_rows = exact_split_sized(complete, "patient_id", seed=SPLIT_SEED, test_fraction=0.3)
    path = new_path(spark, "patient_split")
    split.write.parquet(path)
    return spark.read.parquet(path), train_rows, test_rows


def fit_outcome_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel, int, int]:
    stored, train_rows, test_rows = split_patients(spark, data_dir)
    train = stored.filter(~F.col("is_test"))
    model = models.fit_logistic(train, FEATURES, LABEL, train_rows=train_rows, c=1.0)
    return stored, model, train_rows, test_rows


def _predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        "patient_id",
        LABEL,
        vector_to_array(F.col("probability")).getItem(1).alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


# ------------------------------------------------------------------ queries


def outcome_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(patients(spark, data_dir), LABEL)


def patient_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing(patients(spark, data_dir))


def patient_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(patients(spark, data_dir), clean_name="rows_complete")


def patient_exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    stored, _, _ = split_patients(spark, data_dir)
    return stored.select("patient_id", LABEL, "is_test")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model, _, _ = fit_outcome_model(spark, data_dir)
    return models.coefficient_table(spark, model)


def patient_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    stored, model, _, _ = fit_outcome_model(spark, data_dir)
    return _predictions(model, stored.filter("is_test"))


def diabetes_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    stored, model, _, _ = fit_outcome_model(spark, data_dir)
    return metrics.confusion_matrix(_predictions(model, stored.filter("is_test")), LABEL)


def diabetes_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole screening job: shape and class balance, fit, and held-out scores."""
    table = patients(spark, data_dir)
    shape = cleaning.table_shape(table).first()
    print(f"input: {shape.row_count} rows, {shape.column_count} columns")
    for row in table.groupBy(LABEL).count().orderBy(LABEL).collect():
        print(f"outcome {row[LABEL]}: {row['count']} rows")
    stored, model, train_rows, test_rows = fit_outcome_model(spark, data_dir)
    scored = _predictions(model, stored.filter("is_test"))
    scores = metrics.classification_metrics(scored, LABEL)
    return scores.select(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.lit(test_rows).cast("long").alias("test_rows"),
        "accuracy", "precision", "recall", "f1", "tp", "fp", "fn", "tn",
    )


def screening_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases found, missed and falsely raised at each cut-off, and the highest that finds enough of them."""
    stored, model, _, _ = fit_outcome_model(spark, data_dir)
    return metrics.scores_by_cut_off(_predictions(model, stored.filter("is_test")), LABEL, LEAST_RECALL)
