"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from aislerank.session import is_local
from aislerank.sources.files import resolve_hadoop_path, generate_unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_temp_dir(spark)
        )
    return sc.getCheckpointDir()


def _get_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="aislerank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{generate_unique_name()}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class WorkTable:
    """An intermediate result of an iterative job, written as Parquet to a unique path and dropped when superseded.

    Unlike a checkpoint, it gives the optimizer accurate size statistics for choosing join strategies in each iteration.
    ``rows`` is bound to the ``reader`` session, which defaults to the session that wrote the data.
    """

    def __init__(
        self,
        df: DataFrame,
        parent_dir: str | None = None,
        reader: SparkSession | None = None,
    ) -> None:
        self.name = generate_unique_name()
        self._path = f"{parent_dir or get_shared_dir(df.sparkSession)}/{self.name}"
        df.write.mode("errorifexists").parquet(self._path)
        self.rows = (
            (reader or df.sparkSession).read.schema(df.schema).parquet(self._path)
        )

    def drop(self) -> None:
        """Delete this table's directory."""
        fs, hadoop_path = resolve_hadoop_path(self.rows.sparkSession, self._path)
        fs.delete(hadoop_path, True)

    def then(self, df: DataFrame, reader: SparkSession | None = None) -> WorkTable:
        """Write ``df`` as the next work table, then drop this one."""
        next_table = WorkTable(df, reader=reader)
        self.drop()
        return next_table
