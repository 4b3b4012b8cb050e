"""Jobs whose result is not a single exact value: approximate quantiles are held to their
stated rank error, and the cleaning manifest to the panel it describes."""

from __future__ import annotations

import numpy as np
import pytest

from panelforge.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def rank_distance(values: np.ndarray, v: float, target: float) -> float:
    """Distance from ``target`` to the rank interval that ``v`` occupies (0-based)."""
    below = np.sum(values < v)
    upto = np.sum(values <= v) - 1
    lo, hi = (below, max(below, upto)) if upto >= below else (below - 1, below)
    return 0.0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))


def test_approx_winsor_bounds_within_rank_error(spark, folder):
    core = jobs.StudyRun(spark, folder).steps.core.toPandas()
    for r in jobs.approx_winsor_bounds(spark, folder).collect():
        x = np.sort(core[r.variable].dropna().to_numpy())
        n = len(x)
        assert rank_distance(x, r.lower, 0.01 * (n - 1)) <= 0.001 * n + 1
        assert rank_distance(x, r.upper, 0.99 * (n - 1)) <= 0.001 * n + 1


def test_approx_median_by_year_within_rank_error(spark, folder):
    sample = jobs.StudyRun(spark, folder).sample.toPandas()
    got = {r.fyear: r for r in jobs.approx_median_roa_by_year(spark, folder).collect()}
    assert set(got) == set(sample["fyear"].unique())
    for year, part in sample.groupby("fyear"):
        x = np.sort(part["roa"].dropna().to_numpy())
        assert got[year].rows == len(part)
        assert rank_distance(x, got[year].median_roa, (len(x) - 1) / 2) <= 0.001 * len(x) + 1


def test_cleaning_manifest_describes_the_panel(spark, folder):
    m = jobs.cleaning_manifest(spark, folder).first()
    ov = jobs.panel_overview(spark, folder).first()
    fund = spark.read.parquet(f"{folder}/fundamentals.parquet")
    newest = fund.agg({"pull_id": "max"}).first()[0]
    assert m.source_snapshot == newest and m.currency_filter == "EUR"
    assert (m.rows, m.firms, m.first_year, m.last_year, m.countries) == (
        ov.rows, ov.firms, ov.first_year, ov.last_year, ov.countries)
    years = {r.fyear for r in jobs.chunk_row_counts(spark, folder).collect()
             if r.pull_id == newest and r.status == "ok" and r.rows > 0}
    assert m.files_read == len(years)
    assert m.output_bytes > 0 and m.run_at is not None
