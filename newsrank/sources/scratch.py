"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from newsrank.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsrank-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/newsrank-{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when its `scratch_scope` ends, or else on application exit."""
    folder = generate_unique_path(spark, "scratch")
    fs, hadoop_path = files.resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    scope = _scope.get()
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Required in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a scratch folder as Parquet and read it back.

    This truncates lineage, avoids recomputation across branches, and gives Spark accurate sizes.
    """
    folder = create_scratch_folder(df.sparkSession)
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
