"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ticklake.sources.files import Folder, ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the directory shared by all executors. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticklake-"))
        path = sc.getCheckpointDir()
    return Folder(spark, f"{path}/ticklake")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return a job's output path: ``output_dir`` if given, otherwise a new path under the shared directory."""
    return (
        str(output_dir)
        if output_dir
        else get_shared_folder(spark).scratch(job_name).path
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory for the lifetime of the application.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also allows downstream column
    pruning and gives Spark accurate size statistics for planning broadcast joins.
    """
    scratch_dir = get_shared_folder(rows.sparkSession).scratch("intermediate")
    scratch_dir.discard_on_exit()
    return _write_and_reload(scratch_dir, rows)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scoped ``materialize`` for long-running streams. Its files are deleted when the ``with`` block exits.

    Results are read back using ``spark``, regardless of which session the input belongs to.
    """
    scratch_dir = get_shared_folder(spark).scratch("intermediate")
    try:
        yield lambda rows: _write_and_reload(scratch_dir.scratch("rows"), rows)
    finally:
        scratch_dir.discard()


def _write_and_reload(scratch_dir: ScratchFolder, rows: DataFrame) -> DataFrame:
    scratch_dir.write_parquet(rows)
    return scratch_dir.spark.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept, so data can be recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
