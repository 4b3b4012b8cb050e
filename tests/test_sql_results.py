"""Every job whose result plain SQL can state returns exactly what its statement returns,
on the smallest scale and on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest
from frames import duck, mismatch

from panelforge.plans import jobs, result_sql

STATEMENTS = sorted(k for k in vars(result_sql) if k.endswith("_SQL"))


@pytest.mark.parametrize("constant", STATEMENTS)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_statement(spark, request, which, constant):
    folder = request.getfixturevalue(which)
    name = constant[: -len("_SQL")].lower()
    job = getattr(jobs, name)
    problem = mismatch(job(spark, folder), duck(folder), getattr(result_sql, constant))
    assert problem is None, problem
