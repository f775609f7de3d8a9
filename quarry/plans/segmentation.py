"""Customer segmentation of wholesale accounts (table ``wholesale_accounts``).

Accounts are grouped into k = 3 clusters by unscaled yearly spend on four
categories with k-means. After MLlib's fit, Lloyd rounds continue until no
row changes cluster, so every reported centre is the mean of its rows and
every row is nearest to its own centre. Clusters are numbered by the
lexicographic order of their centres, which makes the numbering independent
of the initialisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.operators.cleaning import is_complete
from quarry.session import new_path, read_table

ACCOUNTS_TABLE = "wholesale_accounts"
FEATURES = ["fresh_food", "milk", "grocery", "frozen_food"]
K = 3
SEED = 42
COST_K_RANGE = range(2, 9)


def kept_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all four spend values; repeats stay and each counts."""
    table = read_table(spark, data_dir, ACCOUNTS_TABLE)
    kept = table.filter(is_complete(table.select(*FEATURES))).select("account_id", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    return kept


def segment(spark: SparkSession, data_dir: str, k: int = K) -> tuple[DataFrame, list[list[float]]]:
    """Fit k-means and return (assigned rows with `cluster`, ordered centres).

    The kept rows are stored once so that the fit and every Lloyd round read
    the same compact table.
    """
    path = new_path(spark, "accounts")
    kept_accounts(spark, data_dir).write.parquet(path)
    data = spark.read.parquet(path).persist()
    try:
        model = models.fit_kmeans(data, FEATURES, k=k, seed=SEED)
        centers = models.lloyd_refine(data, FEATURES, models.kmeans_centers(model))
    finally:
        data.unpersist()
    ordered = models.lexicographic_order(centers)
    assigned = spark.read.parquet(path).withColumn("cluster", models.nearest_center(FEATURES, ordered).cast("int"))
    return assigned, ordered


def _centre_table(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES], F.count("*").alias("row_count"))


def customer_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every kept account row; centres and sizes are printed."""
    assigned, _ = segment(spark, data_dir)
    for row in _centre_table(assigned).orderBy("cluster").collect():
        centre = ", ".join(f"{row[f]:.2f}" for f in FEATURES)
        print(f"cluster {row.cluster}: centre ({centre}), {row.row_count} rows")
    return assigned.select("account_id", "cluster")


def kmeans_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned, _ = segment(spark, data_dir)
    return _centre_table(assigned)


def kmeans_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned, _ = segment(spark, data_dir)
    return assigned.groupBy("cluster").agg(F.count("*").alias("row_count"))


def kmeans_cluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance from every kept row to each of the three centres."""
    assigned, centers = segment(spark, data_dir)
    return assigned.select("account_id", "cluster", *[c.alias(n) for n, c in models.euclidean_distances(FEATURES, centers).items()])


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances for k = 2..8, to choose the number of segments."""
    path = new_path(spark, "accounts")
    kept_accounts(spark, data_dir).write.parquet(path)
    data = spark.read.parquet(path).persist()
    try:
        rows = models.cost_by_k(data, FEATURES, COST_K_RANGE, seed=SEED)
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "k int, within_cluster_sse double")
