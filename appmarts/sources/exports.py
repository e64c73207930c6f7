"""Export plain Parquet to fixed paths for dashboards and other engines to read directly.

Each export is written to a staging directory and renamed into place when complete, so the target
contains either the old files or the new ones. The target is missing between the two renames,
which on an object store take as long as a copy.

The library only deletes files it wrote during the current run. Files from an earlier run are
moved to ``_retired`` and left to the owner's retention policy.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from appmarts.scratch import resolve_output_dir
from appmarts.sources.files import (
    delete_if_owned,
    list_files,
    list_names,
    move,
    new_folder_path,
)

logger = logging.getLogger(__name__)

# Files most recently exported by this run, keyed by target directory.
_exported: dict[str, list[str]] = {}


def export(
    df: DataFrame,
    export_dir: str | None,
    name: str,
    partition_by: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite ``export_dir/name`` with ``df`` and read the exported data back.

    ``rebalance`` can be disabled if each task already holds only a few ``partition_by`` values.
    """
    spark = df.sparkSession
    export_dir = resolve_output_dir(spark, export_dir)
    target_dir = f"{export_dir}/{name}"
    staging_dir = new_folder_path(f"{export_dir}/_drafts", f"{name}-")
    if "_commits" in list_names(spark, target_dir):
        raise FileExistsError(
            f"{target_dir} is a stored table; export to another folder"
        )
    try:
        _write(df, staging_dir, partition_by, rebalance)
        files = list_files(spark, staging_dir)
        if name in list_names(spark, export_dir):
            _retire_previous_export(spark, export_dir, name)
        move(spark, staging_dir, target_dir)
        _exported[target_dir] = files
    finally:
        delete_if_owned(spark, staging_dir)
    return spark.read.schema(df.schema).parquet(target_dir).select(*df.columns)


def _write(df: DataFrame, path: str, partition_by: str | None, rebalance: bool) -> None:
    # Use zstd unless a codec is configured. Spark's default, Snappy, compresses hex IDs poorly.
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    if not partition_by:
        df.write.parquet(path, compression=codec)
        return
    output_df = df.hint("rebalance", partition_by) if rebalance else df
    output_df.write.partitionBy(partition_by).parquet(path, compression=codec)
    if not any("=" in name for name in list_names(df.sparkSession, path)):
        # An empty DataFrame writes no partitions, so add an empty file for schema inference.
        df.limit(0).write.mode("append").parquet(path)


def _retire_previous_export(spark: SparkSession, export_dir: str, name: str) -> None:
    target_dir = f"{export_dir}/{name}"
    if list_files(spark, target_dir) == _exported.get(target_dir):
        superseded_dir = new_folder_path(f"{export_dir}/_drafts", f"{name}-")
        move(spark, target_dir, superseded_dir)
        delete_if_owned(spark, superseded_dir)
    else:
        retired_dir = f"{export_dir}/_retired/{name}-{uuid.uuid4().hex}"
        move(spark, target_dir, retired_dir)
        logger.warning(
            "the earlier export of %s is now in %s and can be deleted",
            name,
            retired_dir,
        )
