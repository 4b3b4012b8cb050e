"""The clean panel kept current while pull records arrive as a stream.

Records of any pull may arrive in any order and batching. Each micro-batch is reduced to its
standard records (record flags and fiscal-year window), de-duplicated within the batch and
written under ``<root>/staged/batch_id=<id>/pull_id=<pull>/``. A batch folder is replaced as a
whole when its batch is run again, and Structured Streaming replays an unfinished batch with the
same id and rows after a restart, so a stop never loses or repeats rows.

Each batch also notes the greatest pull name among all its records, standard or not.

The clean panel is then read from the staged rows of the newest pull only: the pull name is a
partition value, so older pulls' files are pruned away (rows of an older pull that arrive late
never reach the result), and the batch steps of the clean panel (exact de-duplication across
batches, currency, complete keys, type repair) run on that pull alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..config import DEFAULT, StudyConfig
from ..plans import study as S
from ..sources.pulls import ok_periods, standard_records


def staged_path(root: str) -> str:
    return f"{root.rstrip('/')}/staged"


def newest_path(root: str) -> str:
    return f"{root.rstrip('/')}/newest"


def stage_batch(batch: DataFrame, batch_id: int, root: str, cfg: StudyConfig = DEFAULT) -> None:
    """Write one micro-batch's distinct standard records under its batch id, by pull, and its
    newest pull."""
    (batch.agg(F.max(cfg.snapshot_col).alias("newest")).write.mode("overwrite")
     .parquet(f"{newest_path(root)}/batch_id={int(batch_id)}"))
    rows = standard_records(batch, cfg).dropDuplicates()
    (rows.write.mode("overwrite").partitionBy(cfg.snapshot_col)
     .parquet(f"{staged_path(root)}/batch_id={int(batch_id)}"))


def start_incremental_clean(records: DataFrame, root: str, checkpoint: str,
                            cfg: StudyConfig = DEFAULT, available_now: bool = False,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the staging stream over a streaming DataFrame of pull records.

    ``checkpoint`` must be a shared folder on a cluster (the query's progress and offsets live
    there). With ``available_now`` the query processes what has arrived and stops."""
    if not records.isStreaming:
        raise ValueError("records must be a streaming DataFrame")
    writer = (records.writeStream
              .foreachBatch(lambda df, bid: stage_batch(df, bid, root, cfg))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def staged_schema(records_schema: StructType, cfg: StudyConfig = DEFAULT) -> StructType:
    """The record schema plus the batch id; the pull name keeps its record type."""
    return StructType(list(records_schema.fields) + [StructField("batch_id", LongType())])


def newest_clean_panel(spark: SparkSession, root: str, records_schema: StructType,
                       pull_log: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The clean panel of the newest pull staged so far (unsorted).

    Raises if the newest pull that arrived has no standard record; an older one never takes its
    place. The newest pull's years are restricted to those its log records as written, exactly as
    loading its snapshot would; the result equals the batch clean panel of the same rows."""
    staged = (spark.read.schema(staged_schema(records_schema, cfg))
              .parquet(staged_path(root)).drop("batch_id"))
    newest = spark.read.parquet(newest_path(root)).agg(F.max("newest")).first()[0]
    if newest is None:
        raise ValueError("no record of a pull has arrived yet")
    years = ok_periods(pull_log, newest, cfg)
    loaded = (staged.where(F.col(cfg.snapshot_col) == newest)
              .where(F.col(cfg.period).isin([float(y) for y in years]))
              .select(*records_schema.fieldNames()))
    if loaded.isEmpty():
        raise ValueError(f"the newest pull {newest} has no standard records in its written years")
    return S.clean_panel(loaded, cfg)
