"""Cleaning counts, value counts, global ranks, samples and splits."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarry.operators import cleaning
from quarry.operators.ranking import with_global_rank
from quarry.operators.retail_reports import (
    PARTITION_DIMENSION,
    partition_profile,
    partition_profile_from_measures,
    value_counts,
)
from quarry.operators.sampling import exact_split, keyed_split, sample_any_rows, sample_rows
from quarry.plans import airfoil, diabetes, mileage
from tests.helpers import assert_same_rows


def test_nan_and_null_cleaning(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (None,), (None,)], "x double")
    audit = cleaning.cleaning_audit(df).first()
    assert (audit.rows_raw, audit.rows_deduplicated, audit.rows_clean) == (5, 3, 1)
    assert cleaning.drop_duplicates(df).count() == 3
    assert cleaning.drop_missing(df).count() == 1
    assert cleaning.distinct_complete_rows(cleaning.distinct_complete_rows(df)).count() == 1


def test_empty_table_audit(spark):
    df = spark.createDataFrame([], "x double, y string")
    audit = cleaning.cleaning_audit(df).first()
    assert (audit.rows_raw, audit.rows_deduplicated, audit.rows_clean) == (0, 0, 0)


def test_value_counts_rank_in_binary_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("b",), ("a",), (None,), ("Ä",)], "v string")
    got = [(r.v, r.row_count, r.rank) for r in value_counts(df, "v").orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("B", 1, 3), ("Ä", 1, 4)]


def test_global_rank_spans_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(9)
    ranked = with_global_rank(df, [F.col("v").desc()], "r").collect()
    assert sorted((r.r, r.v) for r in ranked) == [(i + 1, 999 - i) for i in range(1000)]


def test_partition_profile_includes_empty_partitions(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int").repartition(5)
    profile = partition_profile(df).collect()
    assert len(profile) == 5 and sum(r.row_count for r in profile) == 2
    assert all(r.partition_count == 5 for r in profile)


def test_partition_profile_when_the_scan_had_more_partitions_than_planned(spark):
    counted = [(PARTITION_DIMENSION, "0", 4), (PARTITION_DIMENSION, "3", 2), ("sales_by_store", "S1", 6)]
    measures = spark.createDataFrame(counted, "dimension string, group_key string, row_count long")
    found = sorted(map(tuple, partition_profile_from_measures(measures, 2).collect()))
    assert found == [(0, 4, 4), (1, 0, 4), (2, 0, 4), (3, 2, 4)]


def test_exact_split_is_exact_and_partition_free(spark):
    rows = [(i % 40, float(i % 7), None if i % 11 == 0 else f"t{i % 3}") for i in range(500)]
    rows += [(5, 1.0, "dup")] * 60  # a heavily repeated row
    df = spark.createDataFrame(rows, "k long, x double, s string")
    one = exact_split(df, "k", seed=42, test_fraction=0.3)
    other = exact_split(df.repartition(13), "k", seed=42, test_fraction=0.3)
    n = df.count()
    assert one.filter("is_test").count() == math.ceil(0.3 * n)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, other.collect()), key=repr)


def test_exact_split_brute_force(spark):
    import hashlib

    rows = [(i % 23, float(i % 5), f"t{i % 4}") for i in range(300)]
    df = spark.createDataFrame(rows, "k long, x double, s string")
    got = sorted(map(tuple, exact_split(df, "k", seed=7, test_fraction=0.3).collect()))
    ordered = sorted(rows, key=lambda r: (hashlib.md5(f"7:{r[0]}".encode()).hexdigest(), r[1], r[2]))
    cut = math.ceil(0.3 * len(rows))
    expected = sorted([(*r, True) for r in ordered[:cut]] + [(*r, False) for r in ordered[cut:]])
    assert got == expected


def test_keyed_split_keeps_keys_together(spark):
    df = spark.createDataFrame([(i % 50, i) for i in range(400)], "k long, v long")
    sides = keyed_split(df, "k").groupBy("k").agg(F.countDistinct("is_train").alias("n"))
    assert sides.filter("n > 1").count() == 0


def test_sample_of_repeated_rows(spark, tiny_dir):
    table = mileage.cars(spark, tiny_dir)
    first = sample_any_rows(table, 5, 42)
    assert first.count() == 5
    assert first.exceptAll(table).count() == 0
    copies = spark.createDataFrame([(1,)] * 3 + [(2,)], "x int")
    assert sorted(r.x for r in sample_any_rows(copies, 9, 1).collect()) == [1, 1, 1, 2]
    small = spark.createDataFrame([(1,), (1,)], "x int")
    assert sample_rows(small.withColumn("i", F.monotonically_increasing_id()), 5, 1, ["i"]).count() == 2


def test_sample_does_not_depend_on_storage(spark, tiny_dir, tmp_path):
    drawn = sorted(map(tuple, mileage.car_specs_sample(spark, tiny_dir).collect()), key=repr)
    mileage.cars(spark, tiny_dir).repartition(3).write.parquet(f"{tmp_path}/car_specs.parquet")
    assert sorted(map(tuple, mileage.car_specs_sample(spark, str(tmp_path)).collect()), key=repr) == drawn


def test_profiling_queries_match_sql(spark, small_dir, duck_small):
    cases = [
        (mileage.car_specs_table_shape, mileage.CAR_SPECS_TABLE_SHAPE_SQL),
        (mileage.car_specs_distinct_rows, mileage.CAR_SPECS_DISTINCT_ROWS_SQL),
        (mileage.origin_value_counts, mileage.ORIGIN_VALUE_COUNTS_SQL),
        (mileage.horsepower_mpg_scatter_bins, mileage.HORSEPOWER_MPG_SCATTER_BINS_SQL),
        (mileage.car_specs_exact_split, mileage.CAR_SPECS_EXACT_SPLIT_SQL),
        (mileage.car_specs_schema_inference, mileage.CAR_SPECS_SCHEMA_INFERENCE_SQL),
        (mileage.mileage_feature_vectors, mileage.MILEAGE_FEATURE_VECTORS_SQL),
        (airfoil.airfoil_table_shape, airfoil.AIRFOIL_TABLE_SHAPE_SQL),
        (airfoil.airfoil_cleaning_audit, airfoil.AIRFOIL_CLEANING_AUDIT_SQL),
        (airfoil.airfoil_clean_parquet, airfoil.AIRFOIL_CLEAN_ROWS_SQL),
        (airfoil.airfoil_keyed_split, airfoil.AIRFOIL_KEYED_SPLIT_SQL),
        (airfoil.airfoil_csv_read, airfoil.AIRFOIL_CSV_READ_SQL),
        (diabetes.outcome_value_counts, diabetes.OUTCOME_VALUE_COUNTS_SQL),
        (diabetes.patient_complete_rows, diabetes.PATIENT_COMPLETE_ROWS_SQL),
        (diabetes.patient_cleaning_audit, diabetes.PATIENT_CLEANING_AUDIT_SQL),
        (diabetes.patient_exact_split, diabetes.PATIENT_EXACT_SPLIT_SQL),
    ]
    for fn, sql in cases:
        assert_same_rows(fn(spark, small_dir).collect(), duck_small.execute(sql).fetchall())


def test_feature_scaling_matches_sql(spark, small_dir, duck_small):
    assert_same_rows(
        airfoil.airfoil_feature_scaling(spark, small_dir).collect(),
        duck_small.execute(airfoil.AIRFOIL_FEATURE_SCALING_SQL).fetchall(),
        digits=9,
    )


def test_preview_rows_come_from_input(spark, tiny_dir):
    preview = mileage.car_specs_preview(spark, tiny_dir)
    assert preview.count() == 5
    assert preview.exceptAll(mileage.cars(spark, tiny_dir)).count() == 0


def test_exact_ceil_uses_decimal_fraction():
    from quarry.operators.sampling import exact_ceil

    assert [exact_ceil(0.3, n) for n in (0, 1, 10, 11, 392)] == [0, 1, 3, 4, 118]
    assert exact_ceil(0.3, 10**15) == 3 * 10**14


def test_select_columns_keeps_order_and_odd_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Engine Disp` int, b int, c int")
    assert cleaning.select_columns(df, ["c", "Engine Disp"]).columns == ["c", "Engine Disp"]
