"""Scratch directories on shared storage, so intermediate results survive executor loss."""

import posixpath
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_LOCAL_ROOT = f"quotelake-{uuid4().hex}"
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_removals", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends, or else the application.
    """
    root = Folder(spark, _get_scratch_root(spark))
    name = f"{prefix}-{uuid4().hex}"
    path = root.create_temporary(name)
    if stack := _cleanup_stack.get():
        stack.callback(root.remove_temporary, name)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Long-running applications should wrap each unit of work in a scope and write out its results
    before the scope exits.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to Parquet, in a scratch directory by default, and read them back.

    This avoids recomputation, truncates lineage, enables column pruning downstream, and gives
    Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class WorkingTable:
    """An intermediate table that is rewritten iteratively. Only the latest `rows` are retained."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._path: str | None = None

    def advance(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Materialize `transform(rows)`, then delete its scratch data and the previous result."""
        spark = self.rows.sparkSession
        path = create_scratch_folder(spark, "working")
        with scratch_scope():
            self.rows = materialize(transform(self.rows), path)
        if self._path:
            root, name = posixpath.split(self._path)
            Folder(spark, root).remove_temporary(name)
        self._path = path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    # Local mode runs on a single machine, so the system temp directory acts as shared storage.
    temp_dir = Folder(spark, f"file:{tempfile.gettempdir()}")
    with suppress(FileExistsError):
        temp_dir.create_temporary(_LOCAL_ROOT)
    return f"{temp_dir.uri}/{_LOCAL_ROOT}"
