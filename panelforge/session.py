"""Where jobs keep what they write: a run folder under the cluster's shared checkpoint folder.

Jobs never pick a machine-local folder on a cluster. They read ``spark.checkpoint.dir`` from the
caller's session; only a local-mode session without one gets a fresh temporary folder, which is
then also set as the session's checkpoint folder so ``DataFrame.checkpoint`` works the same way.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Folders that `materialize` has written for the job that is running.
_stage_tables: ContextVar[list[str] | None] = ContextVar("stage_tables", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a temporary one only for a local session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: a cluster job needs a shared folder for its outputs")
    root = tempfile.mkdtemp(prefix="panelforge-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run below the checkpoint root."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a stage result as a Parquet table in a new run folder and read it back.

    This cuts the lineage like a reliable checkpoint (the folder lies in the shared
    checkpoint folder, so a lost executor costs a re-read, not a recomputation), takes one job
    instead of a compute and a write pass, and later reads of the table prune columns and push
    filters down to the files."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    made = _stage_tables.get()
    if made is not None:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorator for functions of a session (and more) that return a DataFrame: of the stage tables
    that a call stores with ``materialize``, those that its result doesn't read are removed."""
    @wraps(function)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        made, used = [], ""
        outer, token = _stage_tables.get(), _stage_tables.set(made)
        try:
            result = function(spark, *args, **kwargs)
            used = "\n".join(result.inputFiles()) if made else ""
        finally:
            _stage_tables.reset(token)
            for path in made:
                if f"/{path.rpartition('/')[2]}/" not in used:
                    remove_folder(spark, path)
                elif outer is not None:
                    outer.append(path)
        return result

    return run


def concurrently(tasks: Iterable[Callable[[], T]], parallel: int = 4) -> list[T]:
    """Results of independent small Spark jobs, up to ``parallel`` of them at the same time."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return [future.result() for future in
                [pool.submit(copy_context().run, task) for task in tasks]]
