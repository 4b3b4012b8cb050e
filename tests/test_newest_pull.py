"""The newest pull is loaded or the job fails: an older pull never takes its place. A record table
may be one file or a folder of part files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from frames import normalized
from pyspark.sql import functions as F

from panelforge.plans import jobs

NEWEST = "2030-01-01_00-00-00"
OTHER_TABLES = ("source_columns", "model_specs", "hypotheses", "variable_labels")


def with_newest_pull(spark, small, logged):
    """The test tables and a made-up newest pull that holds only non-standard records."""
    folder = tempfile.mkdtemp(prefix="newest-")
    for name in ("fundamentals", "pull_log"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "fundamentals":
            more = table.limit(20).withColumn("datafmt", F.lit("STD"))
        else:
            more = table.filter("status = 'ok'").limit(int(logged))
        table.union(more.withColumn("pull_id", F.lit(NEWEST))).write.parquet(f"{folder}/{name}.parquet")
    for name in OTHER_TABLES:
        shutil.copy(f"{small}/{name}.parquet", folder)
    return folder


@pytest.mark.parametrize("logged", [False, True])
def test_no_job_falls_back_to_an_older_pull(spark, small, logged):
    folder = with_newest_pull(spark, small, logged)
    for job in (jobs.latest_snapshot_load, jobs.clean_panel, jobs.clean_panel_incremental,
                jobs.full_study):
        with pytest.raises((ValueError, FileNotFoundError)):
            job(spark, folder).collect()


def test_stream_reads_a_folder_of_parts_and_goes_on_from_its_state(spark, small):
    folder, state = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="state-")
    for name in ("pull_log", *OTHER_TABLES):
        shutil.copy(f"{small}/{name}.parquet", folder)
    source = spark.read.parquet(f"{small}/fundamentals.parquet")
    source.repartition(5).write.parquet(f"{folder}/fundamentals.parquet")
    rows = lambda df: normalized([tuple(r) for r in df.select(*sorted(df.columns)).collect()])
    expected = rows(jobs.clean_panel(spark, small))
    assert rows(jobs.clean_panel_incremental(spark, small)) == expected
    assert rows(jobs.clean_panel_incremental(spark, folder, state)) == expected
    batches = os.listdir(f"{state}/staged")
    assert rows(jobs.clean_panel_incremental(spark, folder, state)) == expected
    assert os.listdir(f"{state}/staged") == batches


def test_filters_store_nothing_and_regressions_store_no_wide_table(spark, small, monkeypatch):
    stored = {}

    def noted(df, name, real=jobs.materialize):
        stored[name] = len(df.columns)
        return real(df, name)

    for module in (jobs, jobs.S):
        monkeypatch.setattr(module, "materialize", noted)
    for job in (jobs.quality_filter, jobs.min_size_filter, jobs.sme_filter, jobs.sample_ratios):
        job(spark, small)
    assert stored == {}
    jobs.pooled_ols_hc3(spark, small)
    assert max(stored.values()) < 20 and "core" not in stored
