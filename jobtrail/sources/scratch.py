"""Scratch space in a directory shared by all cluster nodes."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from jobtrail.sources.files import join_path, resolve_hadoop_path

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobtrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return join_path(get_shared_folder(spark), f"jobtrail/{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a new scratch directory and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives the optimizer
    accurate size statistics, so the result is broadcast only if it is known to be small. The directory is
    deleted when the enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if (scope := _scope.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.callback(file_system.delete, hadoop_path, True)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that `materialize` created within this context."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
