"""Model evaluation as single aggregations over scored rows.

All regression measures come from one pass, and all classification measures
from another, instead of one pass per metric. `where` restricts a measure to
some rows (for example held-out rows) so that counts of other rows can be
taken in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _only(where: Column | None, value: Column) -> Column:
    return value if where is None else F.when(where, value)


def regression_measures(label: str, prediction: str = "prediction", where: Column | None = None) -> list[Column]:
    """Aggregate columns: test_rows, mse, rmse, mae, r2 over rows where `where` holds.

    r2 = 1 - SSE / SST with SST the squared deviation about the mean of the
    evaluated labels; it is null when SST is 0.
    """
    y, p = F.col(label), F.col(prediction)
    err = y - p
    n = F.count(_only(where, F.lit(1)))
    mse = F.avg(_only(where, err * err))
    sse = F.sum(_only(where, err * err))
    sst = F.var_pop(_only(where, y)) * n
    return [
        n.alias("test_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(_only(where, F.abs(err))).alias("mae"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
    ]


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, mse, rmse, mae, r2."""
    return scored.agg(*regression_measures(label, prediction))


def classification_counts(label: str, prediction: str = "prediction", where: Column | None = None) -> list[Column]:
    """Aggregate columns tp, fp, fn, tn for class 1."""
    y, p = F.col(label), F.col(prediction)
    cond = (lambda c: c) if where is None else (lambda c: where & c)
    return [
        F.count_if(cond((y == 1) & (p == 1))).alias("tp"),
        F.count_if(cond((y != 1) & (p == 1))).alias("fp"),
        F.count_if(cond((y == 1) & (p != 1))).alias("fn"),
        F.count_if(cond((y != 1) & (p != 1))).alias("tn"),
    ]


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def classification_scores(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1 for class 1 to a row of tp, fp, fn, tn."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
            "precision": _ratio(tp, tp + fp),
            "recall": _ratio(tp, tp + fn),
            "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def classification_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn, accuracy, precision, recall, f1."""
    return classification_scores(scored.agg(*classification_counts(label, prediction)))


def confusion_matrix(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Rows by (actual, predicted) class with zero cells included.

    The classes are those occurring as label or prediction; their number is
    small and bounded by the model, so the whole grid is built from the
    collected counts and the rows are scored once.
    """
    spark = scored.sparkSession
    counts = scored.groupBy(
        F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")
    ).agg(F.count("*").alias("row_count"))
    found = {(r["actual"], r["predicted"]): r["row_count"] for r in counts.collect()}
    classes = sorted({c for pair in found for c in pair})
    grid = [(a, p, found.get((a, p), 0)) for a in classes for p in classes]
    return spark.createDataFrame(grid, "actual int, predicted int, row_count long")


def scores_by_cut_off(scored: DataFrame, label: str, least_recall: float, probability: str = "probability") -> DataFrame:
    """Counts, precision and recall for every cut-off from 1 to 99 percent, and which one to use.

    A row is predicted 1 when its probability exceeds the cut-off. The chosen cut-off
    is the highest that still has the least recall. Rows are first counted by
    the highest cut-off that they exceed, so at most 200 counts are left to add up.
    """
    exceeded = F.ceil(F.col(probability) * 100).cast("int") - 1
    counted = scored.groupBy(exceeded.alias("exceeded"), (F.col(label) == 1).alias("is_case")).agg(F.count("*").alias("n"))
    cut_offs = counted.select("*", F.explode(F.sequence(F.lit(1), F.lit(99))).alias("cut_off_percent"))
    found, case = F.col("cut_off_percent") <= F.col("exceeded"), F.col("is_case")

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = cut_offs.groupBy("cut_off_percent").agg(
        rows_where(case & found).alias("tp"), rows_where(~case & found).alias("fp"),
        rows_where(case & ~found).alias("fn"), rows_where(~case & ~found).alias("tn"),
    )
    enough = F.when(F.col("recall") >= least_recall, F.col("cut_off_percent"))
    chosen = F.max(enough).over(Window.partitionBy(F.lit(0)))
    return classification_scores(counts).select(
        "cut_off_percent", "tp", "fp", "fn", "tn", "precision", "recall",
        F.coalesce(F.col("cut_off_percent") == chosen, F.lit(False)).alias("is_chosen"),
    )
