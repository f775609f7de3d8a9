"""Jobs on the small tables with nulls, repeated rows and repeated keys, against their SQL."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from quarry.plans import airfoil, diabetes, mileage, retail
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

CASES = [
    (retail.sales_by_product, retail.SALES_BY_PRODUCT_SQL),
    (retail.retail_sales_reports, retail.RETAIL_SALES_REPORTS_SQL),
    (retail.sales_lines_quarantine, retail.SALES_LINES_QUARANTINE_SQL),
    (retail.feed_file_audit, retail.FEED_FILE_AUDIT_SQL),
    (retail.resent_feed_files, retail.RESENT_FEED_FILES_SQL),
    (retail.late_sales_lines, retail.LATE_SALES_LINES_SQL),
    (airfoil.airfoil_cleaning_audit, airfoil.AIRFOIL_CLEANING_AUDIT_SQL),
    (airfoil.airfoil_clean_parquet, airfoil.AIRFOIL_CLEAN_ROWS_SQL),
    (airfoil.airfoil_csv_read, airfoil.AIRFOIL_CSV_READ_SQL),
    (mileage.car_specs_distinct_rows, mileage.CAR_SPECS_DISTINCT_ROWS_SQL),
    (mileage.car_specs_exact_split, mileage.CAR_SPECS_EXACT_SPLIT_SQL),
    (mileage.origin_value_counts, mileage.ORIGIN_VALUE_COUNTS_SQL),
    (mileage.car_specs_schema_inference, mileage.CAR_SPECS_SCHEMA_INFERENCE_SQL),
    (diabetes.patient_cleaning_audit, diabetes.PATIENT_CLEANING_AUDIT_SQL),
    (diabetes.patient_exact_split, diabetes.PATIENT_EXACT_SPLIT_SQL),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_odd_tables_match_sql(spark, odd_dir, duck_odd, job, sql):
    with contextlib.redirect_stdout(io.StringIO()):
        rows = job(spark, odd_dir).collect()
    assert_same_rows(rows, duck_odd.execute(sql).fetchall())


def test_models_run_on_odd_tables(spark, odd_dir):
    with contextlib.redirect_stdout(io.StringIO()):
        job = airfoil.airfoil_noise_model_job(spark, odd_dir).first()
        cars = mileage.mileage_two_feature_regression(spark, odd_dir).first()
        screening = diabetes.diabetes_classification_job(spark, odd_dir).first()
    assert job.rows_raw >= job.rows_deduplicated >= job.rows_clean == job.train_rows + job.test_rows
    assert cars.test_rows > 0 and cars.r2 is not None
    assert screening.tp + screening.fp + screening.fn + screening.tn == screening.test_rows
