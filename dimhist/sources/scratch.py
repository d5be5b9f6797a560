"""Scratch storage for intermediate results that survive executor loss.

Results are written under the shared directory configured in ``spark.checkpoint.dir``. Lazily evaluated
DataFrames may still read them, so they are deleted only by jobs that know they are no longer needed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from dimhist.errors import DimensionError
from dimhist.sources.files import resolve_hadoop_path

_scratch_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("written")
# Directories owned by this process. The library never deletes any others.
_own_folders: set[str] = set()
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise DimensionError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_dir()


def unique_suffix() -> str:
    """Return a random hex suffix to avoid name collisions between runs."""
    return uuid.uuid4().hex[:12]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused directory path under the shared checkpoint directory."""
    return new_owned_path(f"{shared_folder(spark)}/dimhist-{label}")


def new_owned_path(prefix: str) -> str:
    """Return a unique directory path starting with ``prefix``, registered so this process may delete it."""
    path = f"{prefix}-{unique_suffix()}"
    _own_folders.add(path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a directory only if this process owns it, as determined by ``is_own``."""
    if is_own(path):
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        _own_folders.discard(path)


def is_own(path: str) -> bool:
    """Return whether the path or its immediate parent was registered by ``new_owned_path``."""
    return path in _own_folders or path.rpartition("/")[0] in _own_folders


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it as Parquet to the shared directory, and read it back.

    ``DataFrame.checkpoint`` would inherit the size estimates and constraints of the upstream plan.
    The estimates multiply with every join, and Spark 4.1 fails on the constraints when a plan uses
    the same checkpoint twice. A written table has an accurate size and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    _scratch_folders.get([]).append((df.sparkSession, path))
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _folder_by_df[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _folder_by_df.pop(df, None):
            remove_if_owned(df.sparkSession, path)


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize an iteration's ``next_df``, then discard the ``previous_df`` it was derived from."""
    materialized_df = materialize(next_df)
    discard(previous_df)
    return materialized_df


@contextmanager
def tidying_up() -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created in this block or decorated function.

    Only results persisted elsewhere remain readable afterwards.
    """
    scratch_dirs: list[tuple[SparkSession, str]] = []
    token = _scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for spark, path in scratch_dirs:
            remove_if_owned(spark, path)


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="dimhist-")
