"""Intermediate data, written to a shared scratch directory so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from coverbook.session import is_local_mode
from coverbook.storage import files

_checkpoint_dir: ContextVar[str | None] = ContextVar("pin_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return files.join(_shared_folder(spark), f"coverbook-{label}-{uuid.uuid4().hex}")


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame by writing it to the shared scratch directory as Parquet and reading it back.

    This truncates the lineage, keeps order-dependent values stable for downstream readers, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    scoped_dir = _checkpoint_dir.get()
    path = (
        files.join(scoped_dir, uuid.uuid4().hex)
        if scoped_dir
        else new_scratch_path(spark, "pin")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints created by ``pin`` in this block on exit. Results must be written before then."""
    scoped_dir = new_scratch_path(spark, "pins")
    token = _checkpoint_dir.set(scoped_dir)
    try:
        yield
    finally:
        _checkpoint_dir.reset(token)
        files.remove(spark, scoped_dir)


def _shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    sc = spark.sparkContext
    if (
        shared_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all machines of the cluster can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coverbook-"))
    return sc.getCheckpointDir()
