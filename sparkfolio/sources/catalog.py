"""Catalog tables and views.

Tables are written as Parquet under an explicit location and registered in
the session catalog.  Each write goes to a new version folder.  Only once it
is complete is the catalog entry pointed at it, so a write that fails leaves
the earlier table in place, and no earlier files are deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkfolio.session import run_id, unsorted_writes


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_namespace(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a catalog database if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{loc}")


def replace_table(df: DataFrame, name: str, path: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version under ``path``, then make table ``name``
    read it.  Returns the rows of that version, whatever the name is made to
    read later."""
    spark = df.sparkSession
    version = f"{path.rstrip('/')}/v={run_id()}"
    with unsorted_writes(spark):
        df.write.partitionBy(*partition_by).parquet(version)
    fields = [f for f in df.schema if f.name not in partition_by]
    fields += [df.schema[column] for column in partition_by]
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in fields)
    partitions = f"PARTITIONED BY ({', '.join(map(_quote, partition_by))})" if partition_by else ""
    # The table is external (it has an explicit path), so dropping the old
    # entry removes only metadata.
    drop_entry(spark, name)
    spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING parquet {partitions} LOCATION '{version}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.read.schema(df.schema).parquet(version).select(*[F.col(_quote(f.name)) for f in fields])


def append_load(df: DataFrame, name: str, path: str, load: str, id_col: str = "id") -> int:
    """Append ``df`` to table ``name`` as the load named ``load``, with new ids, and
    return how many rows that added.

    A load is a partition of the table.  Its rows are written to a new folder under
    ``path``, and only once they are complete does the catalog get the partition: a
    load that stops leaves the table as it was.  Repeating one that was added adds
    nothing.  The first load makes the table; it has the column ``load`` besides
    those of ``df``.

    Ids go on from the greatest one in the table, in steps that leave every task its
    own range, so a task that is run again gives no id twice.  They have gaps.  Loads
    of one table must follow each other.
    """
    spark = df.sparkSession
    rows = df.drop("load")
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {_quote(name)} ({columns}, load STRING) USING parquet "
                  f"PARTITIONED BY (load) LOCATION '{path}/loads'")
    table = spark.table(name)
    partition = "load = '{}'".format(load.replace("\\", "\\\\").replace("'", "\\'"))
    if spark.sql(f"SHOW PARTITIONS {_quote(name)} PARTITION ({partition})").count():
        return 0
    next_id = table.agg(F.coalesce(F.max(id_col) + 1, F.lit(1))).first()[0]
    version = f"{path}/{run_id()}"
    rows.withColumn(id_col, F.monotonically_increasing_id() + next_id).write.parquet(version)
    added = spark.read.schema(rows.schema).parquet(version).count()
    spark.sql(f"ALTER TABLE {_quote(name)} ADD PARTITION ({partition}) LOCATION '{version}'")
    return added


def point_partitions(spark: SparkSession, name: str, schema: StructType, keys: Sequence[str],
                     folders: Mapping[tuple, str | None], path: str) -> None:
    """Make the partitions of table ``name`` in ``folders``, given by their integer keys,
    read these folders, and take out those without one.  Other partitions stay, and no
    file is changed.  A missing table is made, with ``path`` as its own location."""
    if not spark.catalog.tableExists(name):
        fields = [f for f in schema if f.name not in keys] + [schema[key] for key in keys]
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING parquet "
                  f"PARTITIONED BY ({', '.join(map(_quote, keys))}) LOCATION '{path}'")
    there = {row[0] for row in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()}
    added = []
    for values, folder in folders.items():
        partition = "PARTITION ({})".format(", ".join(f"{_quote(k)} = {v}" for k, v in zip(keys, values)))
        known = "/".join(f"{k}={v}" for k, v in zip(keys, values)) in there
        if folder and known:
            spark.sql(f"ALTER TABLE {_quote(name)} {partition} SET LOCATION '{folder}'")
        elif folder:
            added.append(f"{partition} LOCATION '{folder}'")
        elif known:
            spark.sql(f"ALTER TABLE {_quote(name)} DROP {partition}")
    if added:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD {' '.join(added)}")


def drop_entry(spark: SparkSession, name: str) -> None:
    """Take a table with its own location out of the catalog; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def publish_view(spark: SparkSession, name: str, query: str, temporary: bool = False) -> None:
    """Name a SQL query as a view, replacing an earlier definition."""
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {_quote(name)} AS {query}")
