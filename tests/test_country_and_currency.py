"""Fixed effects by country, the joint slope test, and the study in any currency."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.config import DEFAULT as CFG
from panelforge.functions.distributions import chi_square_above
from panelforge.operators import inference as I
from panelforge.operators import regression as R
from panelforge.plans import study as S

XS = ["a", "b"]


@pytest.fixture(scope="module")
def panel(spark):
    draw = np.random.default_rng(3)
    rows = []
    for firm in range(40):
        level = draw.normal()
        for year in range(2015, 2022):
            if draw.random() < 0.75:
                a, b = draw.normal(level, 1), draw.normal()
                rows.append(("AUT" if firm < 25 else "DEU", f"f{firm}", year, a, b,
                             0.5 * a - b + level + year / 10 + draw.normal()))
    rows += [("ONE", "x", y, y % 3 * 1.0, y % 2 * 1.0, 1.0) for y in range(2015, 2022)]
    rows += [("FLT", f"y{i}", y, 1.0 * i, float(y % 3), float(i * y % 5)) for i in (1, 2, 3)
             for y in range(2015, 2020)]
    rows += [(None, "z", 2015, 1.0, 1.0, 1.0), ("AUT", "f1", 2015, 0.3, 0.2, 0.1)]
    return spark.createDataFrame(rows, "loc string, gvkey string, fyear int, a double, b double, y double")


def test_each_country_equals_its_own_fit(panel):
    found = R.twfe_by_group(panel, "y", XS, "loc", "gvkey", "fyear").toPandas()
    assert set(found["loc"]) == {"AUT", "DEU", "ONE", "FLT"} and len(found) == 8
    for country in ("AUT", "DEU"):
        alone = panel.where(F.col("loc") == country)
        fit = R.twfe_clustered(alone, "y", XS, "gvkey", "fyear")
        got = found[found["loc"] == country].set_index("term").loc[XS]
        assert (got["rows"] == alone.count()).all()
        for name in ("estimate", "std_error", "p_value"):
            assert np.allclose(got[name], getattr(fit, name), rtol=1e-8, atol=1e-12)
    rest = found[found["loc"].isin(["ONE", "FLT"])]
    assert rest[["estimate", "std_error", "p_value"]].isna().all().all()


def test_joint_slope_test(spark, panel):
    data = panel.where("loc IN ('AUT', 'DEU')")
    fit = R.random_effects(data, "y", XS, "gvkey")
    got = I.hausman_test(spark, fit).first()
    rows = data.toPandas()
    firm = rows.groupby("gvkey")
    means, size = firm[["y", *XS]].transform("mean"), firm["y"].transform("size")
    s2e, s2u = fit.extra["sigma2_e"], fit.extra["sigma2_u"]
    theta = 1 - np.sqrt(s2e / (size * s2u + s2e))
    slopes, inverses = [], []
    for part in (rows[["y", *XS]] - means, rows[["y", *XS]] - means.mul(theta, axis=0)):
        x = part[XS].to_numpy()
        inverses.append(np.linalg.inv(x.T @ x))
        slopes.append(inverses[-1] @ x.T @ part["y"].to_numpy())
    d = slopes[0] - slopes[1]
    expected = d @ np.linalg.inv(s2e * (inverses[0] - inverses[1])) @ d
    assert abs(got.statistic - expected) < 1e-7 * expected and got.df == 2
    scaled = I.hausman_test(spark, R.random_effects(data.withColumn("a", F.col("a") * -1000), "y", XS, "gvkey"))
    assert abs(scaled.first().statistic - expected) < 1e-7 * expected


def test_chi_square_tail():
    for x, df, p in ((9.487729, 4, 0.05), (3.841459, 1, 0.05), (16.811894, 6, 0.01), (11.070498, 5, 0.05)):
        assert abs(chi_square_above(x, df) - p) < 1e-6
    assert chi_square_above(0.0, 4) == 1.0


def test_currency_of_accounts_does_not_matter(spark):
    draw = np.random.default_rng(5)
    rows = [(f"f{i % 30}", 2015 + i % 8, "AUT", *map(float, draw.uniform(1, 9, 4)), float(draw.normal()),
             float(draw.uniform(0, 0.4)), float(draw.uniform(0, 1))) for i in range(240)]
    names = ["gvkey", "fyear", "loc", "at", "sale", "seq", "dltt", "ib", "emp", "capx"]
    money = ["at", "sale", "seq", "dltt", "ib", "capx", "che"]
    euro = spark.createDataFrame(rows, names).withColumn("che", F.col("capx") / 2)
    other = euro.withColumns({c: F.when(F.col("gvkey") < "f2", F.col(c) * 0.0078125).otherwise(F.col(c))
                              for c in money})
    columns = ["gvkey", "fyear", *CFG.winsor_vars]
    a, b = (S.all_currency_sample(x).select(columns).toPandas().sort_values(columns).to_numpy()
            for x in (euro, other))
    assert len(a) and (a[:, 0] == b[:, 0]).all() and np.allclose(a[:, 1:].astype(float), b[:, 1:].astype(float))
