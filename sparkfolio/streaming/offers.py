"""Streaming offer extraction.

Which pages count depends on pages that may arrive later: a later fetch of
the same page supersedes an earlier one, and a page without a listing ends
its search term.  Each micro-batch therefore parses its own pages once and
appends two idempotent per-batch stores: the page index (key, fetch time,
listing flag) and the offers found on each page.  The offers table is the
selection rule applied to the whole page index, joined to the stored offers,
so it is correct whatever order pages arrive in, and no page is parsed twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.plans.offers import (extracted_offers, offers_from_extract, pages_with_offers_from_index,
                                     scan_pages)
from sparkfolio.session import materialize, source_tag, work_dir
from sparkfolio.streaming.sources import table_stream

_INDEX_DDL = ("page_id bigint, crawl_id bigint, job string, page int, "
              "fetched_at timestamp_ntz, has_listing boolean, batch bigint")
_EXTRACT_DDL = ("page_id bigint, crawl_id bigint, job string, page int, run_date date, "
                "position int, name string, company string, technology string, "
                "location string, salary_text string, batch bigint")


def _store_batch(index_path: str, offers_path: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        scanned = materialize(scan_pages(batch))
        index, found = scanned.drop("offers"), extracted_offers(scanned)
        for df, path in ((index, index_path), (found, offers_path)):
            (df.withColumn("batch", F.lit(batch_id).cast("bigint"))
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("batch").parquet(path))
    return store


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], ddl)


def current_offers(spark: SparkSession, index_path: str, offers_path: str) -> DataFrame:
    """The offers table implied by everything stored so far."""
    index = _read(spark, index_path, _INDEX_DDL).drop("batch")
    found = _read(spark, offers_path, _EXTRACT_DDL).drop("batch")
    kept = pages_with_offers_from_index(index).select("page_id")
    return offers_from_extract(found.join(kept, "page_id", "left_semi"))


def stream_offer_extraction(spark: SparkSession, folder: str, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract offers from the saved pages of ``folder`` as they arrive and
    return the offers table as of the last processed batch."""
    pages = table_stream(spark, folder, "offer_pages", max_files_per_trigger)
    index_path, offers_path = f"{root}/page_index", f"{root}/page_offers"
    query = (pages.writeStream.queryName("offer_extraction_" + source_tag(folder))
                  .option("checkpointLocation", f"{root}/checkpoint")
                  .foreachBatch(_store_batch(index_path, offers_path))
                  .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_offers(spark, index_path, offers_path)


def run_stream_offer_extraction(spark: SparkSession, folder: str) -> DataFrame:
    return stream_offer_extraction(spark, folder,
                                   work_dir(spark, "streams", "offer_extraction", source_tag(folder)))
