"""Streaming sources over table files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkfolio.sources import schemas

#: Most files in one micro-batch, so that a backlog is worked off in parts.
FILES_PER_TRIGGER = 1000


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of new Parquet files,
    with its declared schema.

    The table may be one file (``name.parquet``) or a folder of files; new
    files dropped into the folder arrive as new micro-batches.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = (spark.readStream.schema(schemas.struct(schemas.DECLARED[name]))
              .option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER))
    if _is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
