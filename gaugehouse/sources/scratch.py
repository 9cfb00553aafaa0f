"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.session import PARQUET_SETTINGS, is_local_mode, scoped_settings
from gaugehouse.sources.files import Folder, SessionFolder

log = logging.getLogger(__name__)

_FOLDERS: WeakKeyDictionary[DataFrame, SessionFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, purpose: str) -> SessionFolder:
    """Create a folder that is accessible to all executors for the lifetime of the application."""
    return Folder(spark, _shared_root(spark)).session_folder(f"gaugehouse-{purpose}")


def output_folder(spark: SparkSession, path: str | None, purpose: str) -> Folder:
    """Return the folder at ``path``, or an application-scoped scratch folder if no path is given."""
    return Folder(spark, path) if path else scratch_folder(spark, purpose)


def materialize(rows: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    actual size, so joins broadcast the result exactly when it is small enough. In a loop, pass the
    previous result as ``superseding``: if this function created it, its table is deleted after the write.
    """
    folder = scratch_folder(rows.sparkSession, "step")
    materialized_df = save(rows, folder / "rows")
    _FOLDERS[materialized_df] = folder
    if superseding is not None and superseding in _FOLDERS:
        _FOLDERS.pop(superseding).remove_early()
    return materialized_df


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    with scoped_settings(rows.sparkSession, PARQUET_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not is_local_mode(spark) and Folder(spark, root).is_local:
            _warn_of_local_root(root)
        return root
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugehouse-"))
    return sc.getCheckpointDir()


@cache
def _warn_of_local_root(root: str) -> None:
    log.warning(
        "spark.checkpoint.dir is the local path %s; every executor must have it mounted",
        root,
    )
