"""Places of rows, by which operators find whole documents again."""

import pytest

from panelforge.llm import exact, mixing, simhash

TEXTS = [f"text {i // 2} of some words" for i in range(400)]


@pytest.mark.parametrize("step,kept", [
    (exact.drop_exact_copies, 200), (simhash.drop_near_copies, None), (mixing.mix, None)])
def test_rows_are_found_however_files_are_shared_out(spark, tmp_path, step, kept):
    """A cluster that loses or gains executors reads the same files in other portions."""
    rows = [(i, text, f"s{i % 3}") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7).write.parquet(
        f"{tmp_path}/docs")
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    try:
        results = []
        for later in (usual, "900b"):
            spark.conf.set(setting, usual)
            result = step(spark.read.parquet(f"{tmp_path}/docs").filter("doc_id >= 0"))
            spark.conf.set(setting, later)
            results.append(sorted(row.doc_id for row in result.collect()))
    finally:
        spark.conf.set(setting, usual)
    assert results[0] == results[1] and len(results[0]) == (kept or len(results[0]))
