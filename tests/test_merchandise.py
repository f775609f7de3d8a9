"""Stock, promotion and forecast jobs against their SQL, plain versions and values worked out by hand."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

import numpy as np
import pytest

from quarry.operators import demand, least_squares
from quarry.plans import merchandise
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

DAY = datetime.date


def assert_close(found, want, rel=1e-6):
    """Equal numbers within a relative error; null equals null only."""
    assert [v is None for v in found] == [v is None for v in want]
    assert [v for v in found if v is not None] == pytest.approx([v for v in want if v is not None], rel=rel, abs=1e-9)


def feed(spark, folder, rows, arrival=datetime.datetime(2024, 3, 5, 9)):
    """A feed table of (line, arrival, file, line number), where all but the line may be left out."""
    full = [(r[2] if len(r) > 2 else "f", r[3] if len(r) > 3 else i + 1, r[1] if len(r) > 1 else arrival, r[0]) for i, r in enumerate(rows)]
    table = spark.createDataFrame(full, "feed_file string, line_no long, received_at timestamp, line string")
    table.write.parquet(f"{folder}/shop_sales_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_cover_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = merchandise.stock_cover_job(spark, data_dir).collect()
    assert_same_rows(found, duck_for(data_dir).execute(merchandise.STOCK_COVER_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_promotion_uplift_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = {r[:2]: r[2:] for r in map(tuple, merchandise.promotion_uplift_job(spark, data_dir).collect())}
    want = {r[:2]: r[2:] for r in duck_for(data_dir).execute(merchandise.PROMOTION_UPLIFT_SQL).fetchall()}
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key][:2] == values[:2]
        assert_close(found[key][2:], values[2:], rel=1e-9)


def test_latest_stock_is_found_through_all_ties(spark, tmp_path):
    early, late = datetime.datetime(2024, 3, 4), datetime.datetime(2024, 3, 5, 23)
    rows = [
        ("A,S,2024-03-01,1,1,10,1,,,", early, "f9", 9), ("A,S,2024-03-01,2,1,11,1,,,", late, "f1", 9),
        ("A,S,2024-03-01,4,1,12,1,,,", late, "f2", 1), ("A,S,2024-03-01,8,1,-13,1,,,", late, "f2", 2),
        ("A,S,2024-02-06,16,1,99,1,,,", late, "f3", 1), ("A,S,2024-02-07,32,1,99,1,,,", late, "f3", 2),
        ("A,S,2024-03-06,64,1,99,1,,,", late, "f3", 3), ("A,S,2024-02-30,64,1,99,1,,,", late, "f3", 4),
        ("A,s,2024-01-01,5,1,7,1,,,", late, "f4", 1), ("B,S,2024-03-05,0.5,1,2,1,,,", early, "f5", 1),
        ("B,S,2024-03-05,-1,1,3,1,,,", late, "f6", 1),
    ]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in merchandise.stock_cover_job(spark, feed(spark, tmp_path, rows)).collect()}
    assert found == {
        ("A", "S"): (DAY(2024, 3, 1), -13.0, 47.0, pytest.approx(-13 / (47 / 28))),
        ("A", "s"): (DAY(2024, 1, 1), 7.0, 0.0, None),
        ("B", "S"): (DAY(2024, 3, 5), 2.0, 0.5, pytest.approx(112.0)),
    }


def test_uplift_of_products_with_and_without_a_base(spark, tmp_path):
    rows = [
        ("A,S,x,2,1,1,1,none,,",), ("A,S,x,4,1,1,1, NONE ,,None",), ("A,S,x,9,1,1,1, Flyer,,none",), ("A,S,x,3,1,1,1,FLYER ,,Bogo",),
        ("B,S,x,5,1,1,1,flyer,,",), ("B,S,x,7,1,1,1,,,coupon",), ("a,S,x,100,1,1,1,,,",),
    ]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in merchandise.promotion_uplift_job(spark, feed(spark, tmp_path, rows)).collect()}
    assert found == {
        ("promo_type_1", "flyer"): (3, 2, 12.0, 6.0, 2.0), ("promo_type_2", "bogo"): (1, 1, 3.0, 3.0, 1.0),
        ("promo_type_2", "coupon"): (1, 0, None, None, None),
    }


def test_weeks(spark):
    assert demand.last_full_week(DAY(2024, 3, 4)) == DAY(2024, 2, 26)  # a Monday: the week ended yesterday
    assert demand.last_full_week(DAY(2024, 3, 10)) == DAY(2024, 2, 26)  # a Sunday: its week has not ended
    weekly = spark.createDataFrame([("A", DAY(2024, 2, 5), 3.0), ("A", DAY(2024, 2, 19), 4.0), ("B", DAY(2024, 2, 26), 5.0)], "product_id string, week date, units double")
    filled = demand.fill_weeks(weekly, DAY(2024, 2, 26))
    assert sorted(map(tuple, filled.collect())) == [
        ("A", DAY(2024, 2, 5), 3.0), ("A", DAY(2024, 2, 12), 0.0), ("A", DAY(2024, 2, 19), 4.0), ("A", DAY(2024, 2, 26), 0.0), ("B", DAY(2024, 2, 26), 5.0)
    ]


def plain_forecast(rows, day):
    """The forecast from (product, date, units), with lists of weeks and NumPy."""
    last = day - datetime.timedelta(days=day.weekday() + 7)
    units = defaultdict(lambda: defaultdict(float))
    for product, date, sold in rows:
        week = (date - datetime.timedelta(days=date.weekday()) - last).days // 7
        if week <= 0:
            units[product][week] += sold
    series = {p: [found[w] for w in range(min(found), 1)] for p, found in units.items()}
    examples = [(p, i - len(s) + 1, s[i - 4 : i][::-1], s[i]) for p, s in series.items() for i in range(4, len(s))]
    x = np.array([[1.0, *lags] for _, week, lags, _ in examples if week <= -8])
    y = np.array([sold for _, week, _, sold in examples if week <= -8])
    weights = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = defaultdict(list)
    for p, week, lags, sold in examples:
        if week > -8:
            errors[p].append(abs(sold - weights @ [1.0, *lags]))
    monday = last + datetime.timedelta(days=7)
    return {
        p: (monday, s[-1], float(weights @ [1.0, *s[-4:][::-1]]) if len(s) >= 4 else None, float(np.mean(errors[p])) if errors[p] else None)
        for p, s in series.items()
    }


def test_forecast_equals_a_plain_version(spark, small_dir, duck_small, capsys):
    rows = duck_small.execute(f"SELECT product_id, sale_date, sales FROM ({merchandise.DATED_SALES_SQL}) d").fetchall()
    day = duck_small.execute("SELECT CAST(timezone('UTC', MAX(received_at)) AS DATE) FROM shop_sales_lines").fetchone()[0]
    want = plain_forecast(rows, day)
    found = {r.product_id: tuple(r)[1:] for r in merchandise.demand_forecast_job(spark, small_dir).collect()}
    assert found.keys() == want.keys()
    for product, values in want.items():
        assert found[product][0] == values[0]
        assert_close(found[product][1:], values[1:])
    assert "RMSE" in capsys.readouterr().out


def test_forecast_with_gaps_and_short_histories(spark, tmp_path):
    day, draw = DAY(2024, 3, 5), np.random.default_rng(1)
    rows = [("long", day - datetime.timedelta(days=int(d)), int(n)) for d, n in zip(draw.integers(8, 200, 60), draw.integers(1, 9, 60), strict=True)]
    rows += [("old", DAY(2023, 9, 1), 4), ("old", DAY(2023, 11, 5), 6), ("new", DAY(2024, 2, 20), 3), ("four", DAY(2024, 2, 10), 2), ("five", DAY(2024, 2, 4), 2)]
    lines = [(f"{p},S,{d},{n},1,1,1,,,",) for p, d, n in rows]
    later = [("late,S,2024-03-04,5,1,1,1,,,",), ("new,S,2024-03-03,5,1,1,1,,,",), ("long,S,2024-04-01,5,1,1,1,,,",)]
    root = feed(spark, tmp_path, [*lines, *later])
    want = plain_forecast([*rows, ("new", DAY(2024, 3, 3), 5)], day)
    found = {r.product_id: tuple(r)[1:] for r in merchandise.demand_forecast_job(spark, root).collect()}
    assert found.keys() == want.keys() == {"long", "old", "new", "four", "five"}
    for product, values in want.items():
        assert found[product][0] == values[0] == DAY(2024, 3, 4)
        assert_close(found[product][1:], values[1:])
    assert found["new"][2:] == (None, None) and found["four"][2] is not None and found["four"][3] is None and found["five"][3] is not None


def test_jobs_on_an_empty_feed(spark, tmp_path):
    root = feed(spark, tmp_path, [])
    for job in (merchandise.stock_cover_job, merchandise.promotion_uplift_job, merchandise.demand_forecast_job):
        assert job(spark, root).collect() == []


def test_moments_of_parts_add_up(spark):
    draw = np.random.default_rng(3)
    data = np.column_stack([draw.normal(1e6, 3, 90), draw.normal(-5, 0.1, 90), np.full(90, 7.0)])
    label = data @ [2.0, -30.0, 0.0] + draw.normal(0, 0.5, 90)
    rows = [(int(i % 4), *map(float, x), float(y)) for i, (x, y) in enumerate(zip(data, label, strict=True))]
    parts = least_squares.moments_by(spark.createDataFrame(rows, "part int, a double, b double, c double, y double"), ["a", "b", "c", "y"], "part")
    for left_out in range(4):
        others = sum((m for p, m in parts.items() if p != left_out), least_squares.no_moments(["a", "b", "c", "y"]))
        model = least_squares.fit(others, ["a", "b", "c"], "y")
        kept = np.arange(90) % 4 != left_out
        centred = data[kept, :2] - data[kept, :2].mean(axis=0)
        want = np.linalg.lstsq(centred, label[kept] - label[kept].mean(), rcond=None)[0]
        assert [model.coefficients["a"], model.coefficients["b"]] == pytest.approx(want, rel=1e-8)
        assert model.coefficients["c"] == 0
