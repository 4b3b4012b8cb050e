"""The incremental clean panel: records arrive in shuffled batches (newest pull first, older
pulls later), the query is stopped and restarted, and a batch is replayed; the final panel
equals the batch clean panel of the whole table."""

from __future__ import annotations

import tempfile

from frames import normalized
from pyspark.sql import functions as F

from panelforge.plans import study as S
from panelforge.streaming import incremental as INC


def rows_of(df):
    cols = sorted(df.columns)
    return normalized([tuple(r) for r in df.select(*cols).collect()])


def test_stream_restart_and_replay_match_batch(spark, small):
    source = spark.read.parquet(f"{small}/fundamentals.parquet")
    pull_log = spark.read.parquet(f"{small}/pull_log.parquet")
    scratch = tempfile.mkdtemp(prefix="incremental-")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    # Arrival order: the newest pull first, then older pulls, each split into shuffled parts.
    parts = (source.withColumn("_part", F.pmod(F.xxhash64(*source.columns), F.lit(3)))
             .withColumn("_order", F.dense_rank().over(
                 __import__("pyspark.sql").sql.Window.orderBy(F.desc("pull_id"), "_part"))))
    orders = sorted(r[0] for r in parts.select("_order").distinct().collect())
    half = len(orders) // 2

    def land(selected):
        for o in selected:
            (parts.where(F.col("_order") == o).drop("_part", "_order").coalesce(1)
             .write.mode("overwrite").parquet(f"{landing}/part={o:03d}"))

    def run():
        stream = (spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(landing))
        q = INC.start_incremental_clean(stream, out, ck, available_now=True)
        q.awaitTermination()

    land(orders[:half])
    run()                      # first run stops after the files present so far
    land(orders[half:])
    run()                      # restart from the checkpoint: only new files are processed
    # A replayed batch (same id, same rows) changes nothing.
    first = spark.read.parquet(f"{landing}/part={orders[0]:03d}")
    INC.stage_batch(first, 0, out)

    got = INC.newest_clean_panel(spark, out, source.schema, pull_log)
    want = S.clean_panel(S.newest_snapshot_rows(spark, small))
    assert rows_of(got) == rows_of(want)
    newest = source.agg(F.max("pull_id")).first()[0]
    staged = spark.read.parquet(f"{out}/staged")
    assert staged.select("pull_id").distinct().count() > 1     # older pulls arrived too
    assert got.count() > 0 and newest is not None
