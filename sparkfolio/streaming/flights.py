"""Streaming flight jobs.

Flight records may arrive in any split and order, late rows included, and
re-delivered copies count as rows, so no watermark is set and nothing is
dropped.  Aggregating jobs keep one small state row per key (a month or a
date) in the checkpoint and write the whole current result on every
micro-batch into that batch's own folder, so a retried batch rewrites only
its own output and readers take the latest batch.  Restarting from the
checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions.dates import date_from_parts
from sparkfolio.functions.numeric import percent_half_up, rate
from sparkfolio.session import source_tag, unsorted_writes, work_dir
from sparkfolio.sources import schemas
from sparkfolio.sources.tables import conform
from sparkfolio.streaming.sources import table_stream


def _snapshot_writer(path: str):
    """Write each micro-batch's full result into its own ``batch=N`` folder.
    Only a retry of the same batch writes that folder again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _latest_snapshot(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The result written by the last committed micro-batch."""
    try:
        snaps = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], ddl)
    return snaps.where(F.col("batch") == snaps.agg(F.max("batch")).scalar()).drop("batch")


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def monthly_delay_counts(stream: DataFrame, exclude_year: int = 2020,
                         threshold: float = 15) -> DataFrame:
    """Streaming counts per month of clean flights and delayed ones."""
    f = conform(stream, schemas.FLIGHT)
    f = f.where((F.col("year") != exclude_year) & (F.col("cancelled") == 0.0))
    late = F.when(F.col("dep_delay_new") > F.lit(float(threshold)), 1).otherwise(0)
    return f.groupBy("month").agg(F.count(F.lit(1)).alias("flights"),
                                  F.sum(late).cast("bigint").alias("delayed"))


def daily_delay_counts(stream: DataFrame, threshold: float = 0) -> DataFrame:
    """Streaming counts per date of non-cancelled flights and delayed ones."""
    f = conform(stream, schemas.FLIGHT).where(F.col("cancelled") == 0.0)
    late = F.when(F.col("dep_delay_new") > F.lit(float(threshold)), 1).otherwise(0)
    dated = f.select(date_from_parts("year", "month", "day_of_month").alias("date"),
                     late.alias("late")).where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(F.count(F.lit(1)).alias("flights"),
                                     F.sum("late").cast("bigint").alias("delayed"))


def maintain_counts(counts: DataFrame, result_path: str, checkpoint: str, name: str):
    """Start a streaming aggregate that rewrites its full result at
    ``result_path`` after every micro-batch; processes what is available and
    stops."""
    return (counts.writeStream.outputMode("complete").queryName(name)
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(_snapshot_writer(result_path))
                  .trigger(availableNow=True).start())


def stream_delay_by_month(spark: SparkSession, folder: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly delay rate of clean flights up to date from the
    flight files of ``folder``; state and result live under ``root``."""
    counts = monthly_delay_counts(table_stream(spark, folder, "flight", max_files_per_trigger))
    _run_to_end(maintain_counts(counts, f"{root}/result", f"{root}/checkpoint",
                                "delay_by_month_" + source_tag(folder)))
    res = _latest_snapshot(spark, f"{root}/result", "month bigint, flights bigint, delayed bigint")
    return res.select("month", "flights", "delayed", rate("delayed", "flights").alias("delay_rate"))


def stream_daily_reliability(spark: SparkSession, folder: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily reliability (percentage of non-cancelled flights that
    left late at all) up to date from the flight files of ``folder``."""
    counts = daily_delay_counts(table_stream(spark, folder, "flight", max_files_per_trigger))
    _run_to_end(maintain_counts(counts, f"{root}/result", f"{root}/checkpoint",
                                "daily_reliability_" + source_tag(folder)))
    res = _latest_snapshot(spark, f"{root}/result", "date date, flights bigint, delayed bigint")
    return res.select("date", percent_half_up("delayed", "flights").alias("reliability"))


def stream_flight_load(spark: SparkSession, folder: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving flight records, conformed, to a Parquet table
    partitioned by year and month.  The file sink commits each batch in its
    log, so a restart neither skips nor repeats rows; readers see only
    committed files.  Returns the stored rows per (year, month)."""
    stream = conform(table_stream(spark, folder, "flight", max_files_per_trigger), schemas.FLIGHT)
    target = f"{root}/flight"
    with unsorted_writes(spark):
        query = (stream.writeStream.format("parquet").outputMode("append")
                       .option("checkpointLocation", f"{root}/checkpoint")
                       .partitionBy("year", "month").trigger(availableNow=True).start(target))
        _run_to_end(query)
    try:
        stored = spark.read.schema(schemas.struct(schemas.FLIGHT)).parquet(target)
    except AnalysisException:
        stored = spark.createDataFrame([], schemas.struct(schemas.FLIGHT))
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows_loaded"))


# The checkpoint and the per-batch results of a stream live under one root
# and must share one layout; the layout name is part of the root.
_SNAPSHOT_LAYOUT = "batch-snapshots"


def run_stream_delay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return stream_delay_by_month(spark, folder, work_dir(
        spark, "streams", "delay_by_month", _SNAPSHOT_LAYOUT, source_tag(folder)))


def run_stream_daily_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return stream_daily_reliability(spark, folder, work_dir(
        spark, "streams", "daily_reliability", _SNAPSHOT_LAYOUT, source_tag(folder)))


def run_stream_flight_load(spark: SparkSession, folder: str) -> DataFrame:
    return stream_flight_load(spark, folder,
                              work_dir(spark, "streams", "flight_load", source_tag(folder)))
