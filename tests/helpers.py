"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math


def _norm(value, digits):
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) if digits is not None else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalized(rows, digits=None):
    """Rows as sorted tuples, datetimes made naive, NaN comparable, floats optionally rounded."""
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_rows, sql_rows, digits=None):
    a = normalized(spark_rows, digits)
    b = normalized(sql_rows, digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"rows differ\nonly in Spark: {only_a}\nonly in SQL: {only_b}")
