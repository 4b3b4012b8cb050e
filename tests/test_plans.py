"""Physical plans: filters and column pruning reach the Parquet scan and no Python runs per row."""

from __future__ import annotations

from panelforge.plans import jobs

PYTHON_EXECS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_standard_record_filters_are_pushed_to_the_scan(spark, small):
    plan = plan_text(jobs.StudyRun(spark, small).loaded)
    assert "PushedFilters" in plan
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    for needle in ("EqualTo(datafmt,HIST_STD)", "EqualTo(indfmt,INDL)", "EqualTo(popsrc,I)",
                   "EqualTo(consol,C)", "EqualTo(pull_id,", "In(fyear,"):
        assert needle in pushed, pushed


def test_narrow_reports_prune_columns(spark, small):
    plan = plan_text(jobs.StudyRun(spark, small).t["fundamentals"].groupBy("loc").count())
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "loc" in schema and "conm" not in schema and "sale" not in schema


def test_no_python_in_row_level_plans(spark, small):
    run = jobs.StudyRun(spark, small)
    frames = [run.clean.panel, run.steps.ratios, run.sample,
              run.ctx.within(["roa", "leverage"]).frame,
              jobs.leverage_bins(spark, small), jobs.completeness(spark, small)]
    for df in frames:
        text = plan_text(df)
        assert not any(p in text for p in PYTHON_EXECS), text
