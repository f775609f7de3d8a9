"""Repeats, revenue alerts, price elasticity, revenue classes and cut-offs against SQL and plain versions."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest

from quarry.operators import metrics
from quarry.plans import diabetes, merchandise
from tests.conftest import duck_for
from tests.helpers import assert_same_rows
from tests.test_merchandise import assert_close, feed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (merchandise.resent_sales_correction_job, merchandise.RESENT_SALES_CORRECTION_SQL),
    (merchandise.product_revenue_classes_job, merchandise.PRODUCT_REVENUE_CLASSES_SQL),
])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir).collect(), duck_for(data_dir).execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, exact", [
    (merchandise.store_revenue_alerts_job, merchandise.STORE_REVENUE_ALERTS_SQL, [0, 1, 5]),
    (merchandise.price_elasticity_job, merchandise.PRICE_ELASTICITY_SQL, [0, 1, 2]),
])
def test_job_is_close_to_sql(spark, data_root, folder, job, sql, exact):
    data_dir = os.path.join(data_root, folder)
    found = sorted(map(tuple, job(spark, data_dir).collect()), key=lambda r: (r[0], str(r[1])))
    want = sorted(duck_for(data_dir).execute(sql).fetchall(), key=lambda r: (r[0], str(r[1])))
    assert found and [[r[i] for i in exact] for r in found] == [[r[i] for i in exact] for r in want]
    for a, b in zip(found, want, strict=True):
        assert_close([v for i, v in enumerate(a) if i not in exact], [v for i, v in enumerate(b) if i not in exact], rel=1e-9)


def test_repeats_are_later_equal_lines_and_resent_files(spark, tmp_path, capsys):
    early, late = datetime.datetime(2024, 3, 4), datetime.datetime(2024, 3, 5)
    a, b = "A,S,2024-03-01,2,10,1,1,,,", "B,S,2024-03-01,3,0.1,1,1,,,"
    rows = [(a, early, "f1", 1), (b, early, "f1", 2), (a, early, "f1", 3), (a + " ", early, "f1", 4)]
    rows += [(r[0], late, "f2", r[3]) for r in rows]  # the whole file again
    rows += [(a, late, "f3", 1), ("C,s,2024-03-01,1,-4,1,1,,,", late, "f3", 2)]  # the same line in another file
    found = merchandise.resent_sales_correction_job(spark, feed(spark, tmp_path, rows)).collect()
    assert sorted(map(tuple, found)) == [("S", 9, 5, 20.0, 70.2, 9.0, 30.1), ("s", 1, 0, 1.0, -4.0, 1.0, -4.0)]
    corrected = spark.read.parquet(capsys.readouterr().out.split("rows: ")[1].strip())
    assert sorted((r.feed_file, r.line_no) for r in corrected.collect()) == [("f1", 1), ("f1", 2), ("f1", 4), ("f3", 1), ("f3", 2)]


def test_alerts_after_steady_days_and_long_gaps(spark, tmp_path):
    def day(i):
        return datetime.date(2024, 1, 1) + datetime.timedelta(days=i)

    sales = {i: 10.1 for i in range(30)} | {30: 10.2, 100: 5.0, 101: 0.0}
    rows = [(f"A,S,{day(i)},1,{revenue},1,1,,,",) for i, revenue in sales.items()]
    rows += [(f"A,T,{day(i)},1,{i % 2},1,1,,,",) for i in range(28)] + [(f"A,T,{day(28)},1,-9,1,1,,,",)]
    arrival = datetime.datetime.combine(day(108), datetime.time(23))
    found = merchandise.store_revenue_alerts_job(spark, feed(spark, tmp_path, rows, arrival)).collect()
    assert sorted((r.store_id, r.sale_date, r.direction) for r in found if r.store_id == "T")[0] == ("T", day(28), "low")
    steady = {r.sale_date: (r.direction, r.deviation) for r in found if r.store_id == "S"}
    # Day 101 is after the last reported one; the first day without sales is low, and sales after the gap are high.
    assert steady[day(30)] == ("high", pytest.approx(0, abs=1e-9)) and steady[day(31)][0] == "low"
    assert steady[day(100)] == ("high", 0.0) and day(101) not in steady and day(29) not in steady


def test_elasticity_of_few_rows_and_its_scale(spark, tmp_path):
    rows = [f"{name},S,d,{sales * factor},1,1,{price * factor},,," for name, factor in (("A", 1), ("B", 8))
            for price, sales in ((1, 16), (2, 4), (4, 1), (4, 1))]
    rows += ["one,S,d,3,1,1,5,,,", "one,S,d,4,1,1,5.0,,,", "flat,S,d,3,1,1,5,,,", "flat,S,d,3,1,1,6,,,"]
    found = {r[0]: tuple(r)[1:] for r in merchandise.price_elasticity_job(spark, feed(spark, tmp_path, [(r,) for r in rows])).collect()}
    assert found["A"] == (4, 3, pytest.approx(-2), pytest.approx(1)) == found["B"]
    assert found["one"] == (2, 1, None, None)
    assert found["flat"] == (2, 2, pytest.approx(0, abs=1e-12), None)


def test_classes_at_exact_limits_and_without_revenue(spark, tmp_path):
    revenue = {"a": "0.5", "b": "0.3", "c": "0.15", "d": "0.05", "e": "0", "f": "-7", "é": "0", "z": "0"}
    rows = [(f"{name},S,d,1,{value},1,1,,,",) for name, value in revenue.items()]
    found = merchandise.product_revenue_classes_job(spark, feed(spark, tmp_path, rows)).orderBy("rank").collect()
    assert [(r.product_id, r["rank"], r.revenue_class) for r in found] == [
        ("a", 1, "A"), ("b", 2, "A"), ("c", 3, "B"), ("d", 4, "C"), ("e", 5, "C"), ("z", 6, "C"), ("é", 7, "C"), ("f", 8, "C")]
    assert [r.cumulative_share for r in found] == pytest.approx([0.5, 0.8, 0.95, 1, 1, 1, 1, 1]) and found[-1].cumulative_share == 1
    nothing = merchandise.product_revenue_classes_job(spark, feed(spark, tmp_path / "none", [("f,S,d,1,-7,1,1,,,",)])).collect()
    assert [tuple(r) for r in nothing] == [("f", 1, -7.0, None, "C")]


def test_cut_offs_match_counts_of_the_predictions(spark, small_dir):
    scored = diabetes.patient_class_predictions(spark, small_dir).collect()
    case, p = np.array([r.outcome == 1 for r in scored]), np.array([r.probability for r in scored])
    found = sorted(map(tuple, diabetes.screening_threshold_job(spark, small_dir).collect()))
    assert [r[0] for r in found] == list(range(1, 100))
    recalls = {}
    for cut, tp, fp, fn, tn, precision, recall, _ in found:
        raised = p > cut / 100
        assert (tp, fp, fn, tn) == ((case & raised).sum(), (~case & raised).sum(), (case & ~raised).sum(), (~case & ~raised).sum())
        assert precision == (tp / (tp + fp) if tp + fp else 0) and recall == tp / (tp + fn)
        recalls[cut] = recall
    assert [r[0] for r in found if r[7]] == [max(c for c, r in recalls.items() if r >= 0.9)]


def test_no_cut_off_is_chosen_without_cases(spark):
    scored = spark.createDataFrame([(0, 0.0), (0, 1.0)], "outcome int, probability double")
    found = metrics.scores_by_cut_off(scored, "outcome", 0.9).collect()
    assert len(found) == 99 and all(tuple(r)[1:] == (0, 1, 0, 1, 0.0, 0.0, False) for r in found)
