"""Constant columns, bins without a number or graded twice, and open date bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotwise.operators.profile import correlations, feature_profiles
from lotwise.plans.yields import filter_dates
from tests.builders import ts


@pytest.mark.parametrize("value", [0.1, 3.3, 1e9 + 0.3])
def test_constant_columns_have_no_shape_in_any_partitioning(spark, value):
    df = spark.range(0, 999, 1, 7).select(F.lit(value).alias("a"), (F.col("id") % 10).cast("double").alias("b"))
    profile = {r["feature"]: r for r in feature_profiles({"t": df}, {"t": ["a", "b"]}).collect()}
    assert profile["a"]["skewness"] is None and profile["a"]["kurtosis"] is None and profile["b"]["kurtosis"] is not None
    found = {(r["feature_a"], r["feature_b"]): r["corr"] for r in correlations({"t": df}, {"t": ["a", "b"]}).collect()}
    assert found == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): pytest.approx(1.0)}


def test_open_date_bounds_leave_out_their_ends(spark):
    df = spark.createDataFrame([(i, ts(f"2025-01-0{i} 00:00:00")) for i in range(1, 6)], "id int, at timestamp_ntz")
    assert [r["id"] for r in filter_dates(df, "at", after="2025-01-02 00:00:00", before="2025-01-05 00:00:00").collect()] == [3, 4]
