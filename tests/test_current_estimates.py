"""Estimates from streamed records equal one fit to each firm-year's newest records, whatever the order."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelforge.plans import jobs
from panelforge.plans import study as S
from panelforge.sources.pulls import standard_records
from panelforge.streaming import estimates as EST


def test_batches_in_any_order_match_one_fit(spark, data_root, tmp_path):
    run = jobs.StudyRun(spark, f"{data_root}/sf0.01")
    source, spec = run.t["fundamentals"], run.specs[2]
    written = run.t["pull_log"].where("status = 'ok'")
    newest = Window.partitionBy("gvkey", "fyear")
    records = (standard_records(source).join(written.select("pull_id", "fyear"), ["pull_id", "fyear"], "left_semi")
               .withColumn("newest", F.max("pull_id").over(newest)).where("pull_id = newest").drop("newest"))
    sample = S.SampleSteps(S.clean_panel(records.select(source.columns))).sample
    exact = S.fit_model(S.study_context(sample), spec)

    landing, root = f"{tmp_path}/landing", f"{tmp_path}/state"
    stream = (spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet)
    part = F.pmod(F.xxhash64("gvkey", "at", "pull_id"), F.lit(2))
    for number in (1, 0):  # a stop lies between the two
        source.where(part == number).coalesce(1).write.parquet(f"{landing}/part={number}")
        EST.start_estimates(stream(landing), root, written, spec).awaitTermination()
    # A batch that runs again changes nothing.
    EST.update(source.where(part == 0), 1, root, written, spec)
    assert len(EST.latest_estimates(spark, root).collect()) == 4
    found = {r.term: (r.estimate, r.std_error) for r in EST.latest_estimates(spark, root).collect()}
    for term, *values in zip(exact.terms, exact.estimate, exact.std_error):
        assert np.allclose(found[term], values, rtol=1e-8)
    assert EST.estimates(spark, source.limit(0), spec).where("estimate IS NULL").count() == 4
