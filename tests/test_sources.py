"""Snapshots, CSV result tables and unions by name, through fresh temporary folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelforge.config import DEFAULT
from panelforge.sources import snapshot as SN
from panelforge.sources.csv import read_table_csv, write_table_csv
from panelforge.sources.pulls import extract_standard_records, standard_records, union_by_name


def test_snapshot_round_trip_one_file_per_year(spark, small):
    source = spark.read.parquet(f"{small}/fundamentals.parquet")
    cols = spark.read.parquet(f"{small}/source_columns.parquet")
    root = tempfile.mkdtemp(prefix="snapshots-")
    folders = SN.write_snapshots(source, root, cols)
    assert [os.path.basename(f) for f in folders] == sorted(
        r[0] for r in source.select("pull_id").distinct().collect())
    newest = folders[-1]
    years = [d for d in os.listdir(newest) if d.startswith("year=")]
    for y in years:
        files = [f for f in os.listdir(f"{newest}/{y}") if f.endswith(".parquet")]
        assert len(files) == 1
    back = SN.read_snapshot(spark, newest)
    want = extract_standard_records(source, cfg=DEFAULT)
    assert back.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(back.select(*want.columns)).count() == 0
    with pytest.raises(Exception):
        SN.write_snapshot(want, root, os.path.basename(newest))   # never overwrite a snapshot


def test_latest_snapshot_skips_corrupt_files_and_never_falls_back(spark, small):
    source = spark.read.parquet(f"{small}/fundamentals.parquet")
    root = tempfile.mkdtemp(prefix="snapshots-")
    folders = SN.write_snapshots(source, root)
    newest = folders[-1]
    years = sorted(d for d in os.listdir(newest) if d.startswith("year="))
    # Deliberately corrupted file, made up for this test.
    with open(f"{newest}/{years[0]}/part-00000-corrupt.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    loaded = SN.read_latest_snapshot(spark, root)
    assert loaded.select("pull_id").distinct().collect()[0][0] == os.path.basename(newest)
    want = extract_standard_records(source, cfg=DEFAULT)
    assert loaded.count() == want.count()
    empty_root = tempfile.mkdtemp(prefix="snapshots-")
    os.makedirs(f"{empty_root}/2099-01-01_00-00-00/year=2020")
    with open(f"{empty_root}/2099-01-01_00-00-00/year=2020/part-0.parquet", "wb") as fh:
        fh.write(b"garbage")
    with pytest.raises(FileNotFoundError):
        SN.read_latest_snapshot(spark, empty_root)


def test_union_by_name_fills_missing_and_turns_conflicts_to_text(spark):
    a = spark.createDataFrame([(1, 2.5)], "k int, v double")
    b = spark.createDataFrame([(2, "n/a", "x")], "k int, v string, w string")
    out = union_by_name([a, b])
    assert dict(out.dtypes)["v"] == "string"
    got = sorted((r.k, r.v, r.w) for r in out.collect())
    assert got == [(1, "2.5", None), (2, "n/a", "x")]


def test_csv_table_round_trip(spark):
    df = spark.createDataFrame([("leverage", "-0.1400***", "(0.0300)", 1), ("N", "1,234", None, 2)],
                               "variable string, model_1 string, model_1_se string, row_order int")
    path = tempfile.mkdtemp(prefix="csv-") + "/table"
    write_table_csv(df, path, headers={"model_1": "(1) OLS", "model_1_se": "(1) OLS_se"},
                    order_by="row_order")
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    header = open(f"{path}/{files[0]}").readline().strip()
    assert header == "variable,(1) OLS,(1) OLS_se,row_order"
    back = read_table_csv(spark, path, "variable string, model_1 string, model_1_se string, "
                                       "row_order int")
    assert sorted(tuple(r) for r in back.collect()) == [
        ("N", "1,234", "", 2), ("leverage", "-0.1400***", "(0.0300)", 1)]


def test_extract_lays_out_one_partition_per_year(spark, small):
    source = spark.read.parquet(f"{small}/fundamentals.parquet")
    out = extract_standard_records(source)
    per_part = (out.withColumn("p", F.spark_partition_id())
                .groupBy("p").agg(F.countDistinct("fyear").alias("years")).collect())
    assert all(r.years == 1 for r in per_part)
    assert out.rdd.getNumPartitions() == out.select("fyear").distinct().count()


def test_yearly_files_with_drifting_types_union_as_text(spark):
    folder = tempfile.mkdtemp(prefix="snapshot-") + "/2030-01-01_00-00-00"
    spark.createDataFrame([("a", 2015.0, 1.5)], "gvkey string, fyear double, xrd double") \
        .write.parquet(f"{folder}/year=2015")
    spark.createDataFrame([("b", 2016.0, "n/a", 3.0)],
                          "gvkey string, fyear double, xrd string, ebitda double") \
        .write.parquet(f"{folder}/year=2016")
    out = SN.read_snapshot(spark, folder)
    assert dict(out.dtypes)["xrd"] == "string"
    got = sorted((r.gvkey, r.xrd, r.ebitda) for r in out.collect())
    assert got == [("a", "1.5", None), ("b", "n/a", 3.0)]


def test_period_predicates_carry_the_record_filter():
    from panelforge.sources.jdbc import period_predicates, standard_where
    preds = period_predicates("fyear", [2015, 2016], standard_where())
    assert preds == [
        "fyear = 2015 AND (datafmt = 'HIST_STD' AND indfmt = 'INDL' AND popsrc = 'I' "
        "AND consol = 'C')",
        "fyear = 2016 AND (datafmt = 'HIST_STD' AND indfmt = 'INDL' AND popsrc = 'I' "
        "AND consol = 'C')"]
    assert period_predicates("k", ["it's"]) == ["k = 'it''s'"]


def test_read_panel_reads_nan_as_null(spark):
    from panelforge.sources.tables import read_panel, write_panel
    path = tempfile.mkdtemp(prefix="panel-") + "/p"
    write_panel(spark.createDataFrame([(1, float("nan")), (2, 1.5)], "k int, at double"), path)
    assert sorted((r.k, r.at) for r in read_panel(spark, path).collect()) == [(1, None), (2, 1.5)]


def test_only_corrupt_files_are_skipped_and_reported(spark):
    folder = tempfile.mkdtemp(prefix="snapshot-") + "/2030-01-01_00-00-00"
    for year in (2015, 2016, 2017):
        (spark.range(10).selectExpr("id", f"{year}.0 AS fyear").repartition(2)
         .write.parquet(f"{folder}/year={year}"))
    damaged = SN.list_files(spark, f"{folder}/year=2016") + SN.list_files(spark, f"{folder}/year=2017")[:1]
    for path in (path.removeprefix("file:") for path in damaged):
        os.remove(f"{os.path.dirname(path)}/.{os.path.basename(path)}.crc")
        with open(path, "w") as file:  # damage made up for the test
            file.write("not a table, but long enough to be read as one")
    skipped = []
    rows = SN.read_snapshot(spark, folder, skipped=skipped)
    assert sorted(skipped) == sorted(damaged) and 10 < rows.count() < 20
    report = {r.fyear: (r.file_name, r.status, r.rows) for r in SN.read_report(spark, folder).collect()}
    assert report[2015] == ("fyear_2015.parquet", "read", 10)
    assert report[2016] == ("fyear_2016.parquet", "skipped", 0)
    assert report[2017][1] == "read" and 0 < report[2017][2] < 10


def test_a_year_may_span_several_files(spark, small):
    source = spark.read.parquet(f"{small}/fundamentals.parquet")
    root = tempfile.mkdtemp(prefix="snapshots-")
    pull = source.agg(F.max("pull_id")).first()[0]
    records = standard_records(source.where(F.col("pull_id") == pull))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    try:
        folder = SN.write_snapshot(records.repartition(6), root, pull, files_per_year=None)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    names = SN.list_folders(spark, folder)
    assert any(len(SN.list_files(spark, f"{folder}/{n}")) > 1 for n in names if n.startswith("year="))
    assert SN.read_snapshot(spark, folder).count() == records.count()


def test_one_scan_reads_all_files_of_the_same_types(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="snapshot-") + "/2030-01-01_00-00-00"
    for year, kind in ((2015, "double"), (2016, "string"), (2017, "double"), (2018, "string")):
        (spark.range(100).selectExpr("id", f"CAST(id AS {kind}) AS xrd").repartition(25)
         .write.parquet(f"{folder}/year={year}"))
    spark.range(0).selectExpr("id", "CAST(id AS double) AS xrd").write.parquet(f"{folder}/year=2019")
    damaged = SN.list_files(spark, f"{folder}/year=2016")[3].removeprefix("file:")
    os.remove(f"{os.path.dirname(damaged)}/.{os.path.basename(damaged)}.crc")
    with open(damaged, "w") as file:  # damage made up for the test
        file.write("not a table, but long enough to be read as one")
    reads = []
    read_if = SN._read_if
    monkeypatch.setattr(SN, "_read_if", lambda spark, paths, unless: (
        reads.append(len(paths)), read_if(spark, paths, unless))[1])
    skipped = []
    rows = SN.read_snapshot(spark, folder, skipped=skipped)
    assert [path.removeprefix("file:") for path in skipped] == [damaged]
    assert dict(rows.dtypes)["xrd"] == "string" and 390 < rows.count() < 400
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2
    # Of over 100 files, only the damaged and the empty one are opened alone.
    assert sum(reads.count(n) for n in (0, 1)) <= 3 and len(reads) < 13
