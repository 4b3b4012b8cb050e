"""Model estimates kept current while pull records arrive as a stream.

Records of any pull may arrive in any order and batching. Each firm-year counts with the records of the
newest pull that has any, so a restated firm-year loses its older records, and one that newer pulls
lack keeps them.

The current records are one table, ``<root>/current/batch_id=<id>/``, that every batch writes anew from
that of the batch before. A batch that is run again after a stop therefore gives the same table: no
record is lost or counted twice. The estimates of the records seen so far follow in
``<root>/estimates/batch_id=<id>/``. Tables that no batch needs any more are removed. Clipping bounds depend on all rows, so the fit reads the whole
current table, but never the records that it has replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT, StudyConfig
from ..operators import regression as R
from ..plans import study as S
from ..session import job, remove_folder
from ..sources.pulls import standard_records

COLUMNS = "term string, position int, estimate double, std_error double, t_stat double, p_value double"


def current_records(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Of each firm-year, the distinct records of the newest pull that has any. Rows without a firm or
    year are left out."""
    key = [cfg.entity, cfg.period]
    records = records.dropna(subset=key)
    newest = records.groupBy(*key).agg(F.max(cfg.snapshot_col).alias("_newest"))
    return records.join(newest, key).where(F.col(cfg.snapshot_col) == F.col("_newest")).select(
        *records.columns).dropDuplicates()


@job
def estimates(spark: SparkSession, records: DataFrame, spec: S.ModelSpec, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per regressor of a model fitted to the analysis sample of ``records``. Results are null where
    the records don't determine the model yet."""
    steps = S.SampleSteps(S.clean_panel(records, cfg), cfg)
    found = [(term, i, None, None, None, None) for i, term in enumerate(spec.regressors, 1)]
    if not steps.core.isEmpty():
        context = S.study_context(steps.sample, cfg)
        if not context.sample.isEmpty():
            try:
                found = S.fit_model(context, spec).rows()
            except R.NotEstimable:
                pass
    return spark.createDataFrame(found, COLUMNS)


def update(batch: DataFrame, batch_id: int, root: str, written: DataFrame, spec: S.ModelSpec,
           cfg: StudyConfig = DEFAULT) -> None:
    """Add a batch of records to the current table and publish the estimates. ``written`` has the pulls and
    periods that count."""
    spark = batch.sparkSession
    counting = written.select(cfg.snapshot_col, F.col(cfg.period).cast("double").alias(cfg.period)).distinct()
    records = standard_records(batch, cfg).join(counting, [cfg.snapshot_col, cfg.period], "left_semi")
    if batch_id:
        records = records.unionByName(
            spark.read.schema(batch.schema).parquet(f"{root}/current/batch_id={batch_id - 1}"))
    path = f"{root}/current/batch_id={batch_id}"
    current_records(records, cfg).write.mode("overwrite").parquet(path)
    estimates(spark, spark.read.schema(batch.schema).parquet(path), spec, cfg).coalesce(1).write.mode(
        "overwrite").parquet(f"{root}/estimates/batch_id={batch_id}")


def start_estimates(records: DataFrame, root: str, written: DataFrame, spec: S.ModelSpec,
                    cfg: StudyConfig = DEFAULT, **trigger) -> StreamingQuery:
    """Start the stream over a streaming DataFrame of pull records. ``root`` must be a shared folder; a later
    start with the same one goes on where the last stopped. ``trigger`` is Spark's; by default, the
    query takes what has arrived and stops."""
    made = set()

    def step(batch: DataFrame, number: int) -> None:
        update(batch, number, root, written, spec, cfg)
        made.add(number)
        if number - 2 in made:  # a batch that runs again needs only the table before it
            remove_folder(batch.sparkSession, f"{root}/current/batch_id={number - 2}")

    return (records.writeStream.foreachBatch(step)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True})).start())


def latest_estimates(spark: SparkSession, root: str) -> DataFrame:
    """The estimates that the last batch published."""
    published = spark.read.schema(f"{COLUMNS}, batch_id long").parquet(f"{root}/estimates")
    last = published.agg(F.max("batch_id")).first()[0]
    return published.where(F.col("batch_id") == last).drop("batch_id")
