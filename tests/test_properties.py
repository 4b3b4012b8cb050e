"""Properties over random small inputs: exact quantiles equal NumPy's interpolated ones on
both of their paths, bin counts add up to the non-null count, and results do not depend on
how the rows are partitioned."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelforge.operators import descriptives as D
from panelforge.operators import features as V
from panelforge.operators.quantiles import exact_quantiles

values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False),
                            st.sampled_from([0.0, 1.0, -2.5])), min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(xs=values, leaf=st.sampled_from([3, 1_000]), parts=st.integers(1, 5))
def test_exact_quantiles_equal_numpy(spark, xs, leaf, parts):
    df = spark.createDataFrame([(x,) for x in xs], "x double").repartition(parts)
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    got = {r.prob: r.value for r in exact_quantiles(df, ["x"], probs, buckets=4,
                                                    leaf_rows=leaf).collect()}
    present = np.array([x for x in xs if x is not None])
    if len(present) == 0:
        assert got == {}
        return
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(present, p)), rel=1e-12, abs=1e-9)


@SETTINGS
@given(xs=values, n=st.integers(1, 12))
def test_bin_counts_sum_to_non_null_count(spark, xs, n):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    non_null = sum(x is not None for x in xs)
    if non_null == 0:
        return
    hist = D.histogram(df, "x", n).collect()
    assert len(hist) == n and sum(r.rows for r in hist) == non_null
    binned, _ = V.bin_equal_width(df, "x", n)
    bins = [r.bin for r in binned.collect() if r.bin is not None]
    assert len(bins) == non_null and all(0 <= b < n for b in bins)


@pytest.mark.parametrize("leaf", [5, 100_000])
def test_infinite_values_rank_last_at_every_size(spark, leaf):
    xs = [float(i) for i in range(40)] + [float("inf"), float("-inf"), 1.7e308]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = {r.prob: r.value for r in exact_quantiles(df, ["x"], [0.0, 0.5, 0.75, 1.0],
                                                    leaf_rows=leaf).collect()}
    assert got == {0.0: float("-inf"), 0.5: 20.0, 0.75: 30.5, 1.0: float("inf")}
