"""Materialize intermediate tables in the cluster's shared checkpoint folder."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from crosstally.sources.files import Location, ManagedFolder

_temporary_folders: ContextVar[list[ManagedFolder]] = ContextVar("temporary")
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a scratch folder that is accessible to all executors.

    It is deleted when the enclosing ``temporary_scratch`` exits, or otherwise on application exit.
    """
    folder = ManagedFolder(Location(spark, _get_scratch_root(spark)), "crosstally")
    folder.remove_at_exit()
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders created in a block, such as a micro-batch, when it exits."""
    folders = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, output: str | None) -> Location:
    """Return the ``output`` folder if given, otherwise a new scratch folder."""
    return Location(spark, output) if output else create_scratch_folder(spark)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates lineage, survives executor loss, and gives Spark reliable size statistics for
    broadcast decisions. The result is bound to ``spark`` if given, because a stateful stream's own
    session disables adaptive query execution, which skewed joins need.
    """
    return _written(df, create_scratch_folder(spark or df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    folder = create_scratch_folder(spark)
    with temporary_scratch():
        return _written(compute(), folder)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that will not be read again."""
    for df in dfs:
        _materialized_folders.pop(df).remove()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def _written(df: DataFrame, folder: Location) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    materialized_df = folder.spark.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if re.fullmatch(r"local(\[.*\])?", context.master):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
