"""Airfoil self-noise jobs (tables ``airfoil_runs`` and ``design_candidates``).

The noise job cleans the wind-tunnel runs (repeated rows and rows with a
missing value are removed), stores the clean table as Parquet, splits it
70/30 by a seeded hash of run_id, fits a pipeline that assembles the five
measurements, scales each by its training standard deviation and regresses
the sound level on them, evaluates it on the held-out runs, and saves the
fitted pipeline for scoring new designs.

Counting rows raw, de-duplicated and clean takes no extra scan of the
input: the counts come from the grouped rows that the clean table is
written from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cleaning, metrics, models
from quarry.operators.sampling import keyed_split
from quarry.session import join_path, new_path, read_table
from quarry.sources.delimited import export_csv, read_csv
from quarry.sources.tables import write_parquet

RUNS_TABLE = "airfoil_runs"
CANDIDATES_TABLE = "design_candidates"
FEATURES = ["frequency", "angle_of_attack", "chord_length", "free_stream_velocity", "suction_side_displacement"]
RAW_LABEL = "sound_level"
LABEL = "sound_level_db"
SPLIT_SEED = 42
RUNS_SCHEMA = (
    "run_id bigint, frequency double, angle_of_attack double, chord_length double, "
    "free_stream_velocity double, suction_side_displacement double, sound_level double"
)

AIRFOIL_TABLE_SHAPE_SQL = "SELECT COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM airfoil_runs"

AIRFOIL_CLEANING_AUDIT_SQL = """
WITH g AS (
  SELECT COUNT(*) AS copies,
         bool_and(run_id IS NOT NULL AND frequency IS NOT NULL AND NOT isnan(frequency)
              AND angle_of_attack IS NOT NULL AND NOT isnan(angle_of_attack)
              AND chord_length IS NOT NULL AND NOT isnan(chord_length)
              AND free_stream_velocity IS NOT NULL AND NOT isnan(free_stream_velocity)
              AND suction_side_displacement IS NOT NULL AND NOT isnan(suction_side_displacement)
              AND sound_level IS NOT NULL AND NOT isnan(sound_level)) AS complete
  FROM airfoil_runs
  GROUP BY run_id, frequency, angle_of_attack, chord_length, free_stream_velocity, suction_side_displacement, sound_level
)
SELECT CAST(SUM(copies) AS BIGINT) AS rows_raw, COUNT(*) AS rows_deduplicated,
       COUNT(*) FILTER (WHERE complete) AS rows_clean FROM g
"""

AIRFOIL_CLEAN_ROWS_SQL = """
SELECT DISTINCT run_id, frequency, angle_of_attack, chord_length, free_stream_velocity,
       suction_side_displacement, sound_level AS sound_level_db
FROM airfoil_runs
WHERE run_id IS NOT NULL AND frequency IS NOT NULL AND NOT isnan(frequency)
  AND angle_of_attack IS NOT NULL AND NOT isnan(angle_of_attack)
  AND chord_length IS NOT NULL AND NOT isnan(chord_length)
  AND free_stream_velocity IS NOT NULL AND NOT isnan(free_stream_velocity)
  AND suction_side_displacement IS NOT NULL AND NOT isnan(suction_side_displacement)
  AND sound_level IS NOT NULL AND NOT isnan(sound_level)
"""

AIRFOIL_KEYED_SPLIT_SQL = f"""
SELECT DISTINCT run_id, substr(md5('42:' || CAST(run_id AS VARCHAR)), 1, 8) < 'b3333333' AS is_train
FROM ({AIRFOIL_CLEAN_ROWS_SQL}) c
"""

AIRFOIL_FEATURE_SCALING_SQL = f"""
WITH t AS (SELECT * FROM ({AIRFOIL_CLEAN_ROWS_SQL}) c
           WHERE substr(md5('42:' || CAST(run_id AS VARCHAR)), 1, 8) < 'b3333333')
SELECT 'frequency' AS feature, CAST(1 AS INTEGER) AS position, stddev_samp(frequency) AS train_stddev FROM t
UNION ALL SELECT 'angle_of_attack', 2, stddev_samp(angle_of_attack) FROM t
UNION ALL SELECT 'chord_length', 3, stddev_samp(chord_length) FROM t
UNION ALL SELECT 'free_stream_velocity', 4, stddev_samp(free_stream_velocity) FROM t
UNION ALL SELECT 'suction_side_displacement', 5, stddev_samp(suction_side_displacement) FROM t
"""

AIRFOIL_CSV_READ_SQL = "SELECT * FROM airfoil_runs"


def raw_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUNS_TABLE)


def clean_runs(runs: DataFrame) -> DataFrame:
    """Distinct complete runs with the label renamed; other columns keep name and order."""
    clean = cleaning.distinct_complete_rows(runs)
    return cleaning.rename_columns(clean, {RAW_LABEL: LABEL})


def store_clean_runs(runs: DataFrame, path: str) -> dict[str, int]:
    """Write the clean runs as Parquet (failing if `path` exists) and return the audit counts.

    Rows are grouped by all columns once (a single shuffle). The grouped
    rows are kept (memory, spilling to disk) while the clean rows are
    written, and the three counts are then taken from them without reading
    the input again.
    """
    groups = cleaning.distinct_row_counts(runs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = groups.filter(F.col("_complete")).drop("_copies", "_complete")
        write_parquet(cleaning.rename_columns(clean, {RAW_LABEL: LABEL}), path)
        counts = groups.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_raw"),
            F.count(F.lit(1)).alias("rows_deduplicated"),
            F.count_if(F.col("_complete")).alias("rows_clean"),
        ).first()
    finally:
        groups.unpersist()
    return {k: int(counts[k]) for k in ("rows_raw", "rows_deduplicated", "rows_clean")}


@dataclass
class NoiseModelRun:
    """Everything the noise job produced."""

    counts: dict[str, int]
    clean_path: str
    model_path: str
    model: PipelineModel
    clean: DataFrame  # the stored clean runs with is_train


def run_noise_model(spark: SparkSession, data_dir: str) -> NoiseModelRun:
    """Clean, store, split, fit, save and reload the airfoil noise model."""
    root = new_path(spark, "airfoil")
    clean_path = join_path(root, "clean_runs.parquet")
    counts = store_clean_runs(raw_runs(spark, data_dir), clean_path)
    clean = keyed_split(spark.read.parquet(clean_path), "run_id", seed=SPLIT_SEED)
    fitted = models.fit_linear(clean.filter("is_train"), FEATURES, LABEL, scale=True)
    model_path = join_path(root, "noise_model")
    models.save_model(fitted, model_path)
    print(models.describe_pipeline(fitted, LABEL))
    reloaded = models.load_model(model_path)
    return NoiseModelRun(counts, clean_path, model_path, reloaded, clean)


# ------------------------------------------------------------------ queries


def airfoil_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.table_shape(raw_runs(spark, data_dir))


def airfoil_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts raw, de-duplicated, and de-duplicated without missing values."""
    return cleaning.cleaning_audit(raw_runs(spark, data_dir), clean_name="rows_clean")


def airfoil_clean_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean runs as Parquet (never overwriting) and return the stored table."""
    path = new_path(spark, "airfoil_clean")
    store_clean_runs(raw_runs(spark, data_dir), path)
    return spark.read.parquet(path)


def airfoil_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every clean run_id in the seeded 70/30 split."""
    clean = clean_runs(raw_runs(spark, data_dir))
    return keyed_split(clean.select("run_id").distinct(), "run_id", seed=SPLIT_SEED)


def airfoil_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of each feature over the training runs: the scale factors."""
    train = keyed_split(clean_runs(raw_runs(spark, data_dir)), "run_id", seed=SPLIT_SEED).filter("is_train")
    row = train.agg(*[F.stddev_samp(f).alias(f) for f in FEATURES])
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f).alias("train_stddev"))
                      for i, f in enumerate(FEATURES)])
        ).alias("s")
    ).select("s.feature", F.col("s.position").cast("int").alias("position"), "s.train_stddev")


def airfoil_noise_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; one row of audit counts, split sizes, test errors and the intercept.

    The reloaded model scores every clean run once; split sizes and the test
    measures are conditional aggregates of that single pass.
    """
    run = run_noise_model(spark, data_dir)
    scored = run.model.transform(run.clean)
    test = ~F.col("is_train")
    summary = scored.agg(
        F.count_if(F.col("is_train")).alias("train_rows"),
        *metrics.regression_measures(LABEL, where=test),
    )
    intercept = float(run.model.stages[-1].intercept)
    return summary.select(
        *[F.lit(run.counts[c]).cast("long").alias(c) for c in ("rows_raw", "rows_deduplicated", "rows_clean")],
        "train_rows",
        "test_rows",
        "mse",
        "mae",
        "r2",
        F.lit(intercept).alias("intercept"),
    )


def airfoil_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the noise model, on scaled and on raw features."""
    run = run_noise_model(spark, data_dir)
    return models.scaled_coefficient_table(spark, run.model)


def airfoil_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_noise_model(spark, data_dir)
    test = run.clean.filter(~F.col("is_train"))
    return metrics.regression_metrics(run.model.transform(test), LABEL)


def airfoil_model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out runs scored by the model reloaded from storage."""
    run = run_noise_model(spark, data_dir)
    test = run.clean.filter(~F.col("is_train"))
    return run.model.transform(test).select("run_id", LABEL, "prediction")


def score_candidates(spark: SparkSession, candidates: DataFrame, model_path: str, out_path: str) -> DataFrame:
    """Predict the noise of design candidates with a saved noise model; store and return the scores.

    A candidate with a missing feature keeps its row with a null prediction.
    """
    model = models.load_model(model_path)
    scored = model.transform(candidates).select(
        "candidate_id", "component", models.null_if_nan(F.col("prediction")).alias("predicted_sound_level_db")
    )
    write_parquet(scored, out_path)
    return spark.read.parquet(out_path)


def design_candidate_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the noise model, then score every design candidate with the saved copy."""
    run = run_noise_model(spark, data_dir)
    candidates = read_table(spark, data_dir, CANDIDATES_TABLE)
    return score_candidates(spark, candidates, run.model_path, new_path(spark, "scored_candidates"))


def airfoil_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the runs as headed CSV and read them back with the declared schema."""
    path = new_path(spark, "airfoil_csv")
    export_csv(raw_runs(spark, data_dir), path)
    return read_csv(spark, path, schema=RUNS_SCHEMA)
