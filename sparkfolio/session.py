"""Session construction and the shared working folder.

Jobs that write tables, CSV extracts, commit logs or streaming checkpoints put
them under one shared folder.  On a cluster that folder is the one named by
``spark.checkpoint.dir``, which must be reachable from every executor (HDFS,
S3, ABFS, ...).  Only in local mode, and only when the setting is absent, do we
choose a private folder ourselves.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_DROP_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Most files that a task keeps open while it writes a partitioned table.
MAX_OPEN_FILES = 500


def build_session(master: str | None = None, app_name: str = "sparkfolio",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these analyses.

    Adaptive execution is on so that shuffle partitions are coalesced, small
    join sides found at run time are broadcast, and skewed join partitions are
    split.  Timestamps are read and written in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Return a folder under the shared working folder for ``parts``.

    The root is ``spark.checkpoint.dir``.  When that is unset, a local session
    gets a fresh private folder, recorded back into the session so that every
    later call in the same session agrees; a cluster session raises, because a
    machine-local folder would not be visible to the executors.
    """
    root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.conf.get("sparkfolio.work.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="sparkfolio-")
        spark.conf.set("sparkfolio.work.dir", root)
    return "/".join([root.rstrip("/"), "sparkfolio", *parts])


def source_tag(*paths: str) -> str:
    """Short stable tag for a set of input paths.

    Output folders and checkpoints are keyed by it so that runs over different
    inputs never share state, while reruns over the same input resume or
    replace their own outputs.
    """
    digest = hashlib.sha1("\n".join(os.path.abspath(p) if "://" not in p else p
                                    for p in paths).encode()).hexdigest()
    return digest[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder: the one in
    ``spark.checkpoint.dir`` or, in a local session without one, a folder
    under the working folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    sc.setCheckpointDir(configured or work_dir(spark, "checkpoints"))
    return sc.getCheckpointDir()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within this, a task that writes a partitioned table keeps a file open for each
    partition it meets.  Otherwise it sorts all its rows by partition first, which
    takes many times the memory of the stored rows.  Past ``MAX_OPEN_FILES``
    partitions it sorts what is left."""
    before = spark.conf.get(_OPEN_FILES_KEY)
    spark.conf.set(_OPEN_FILES_KEY, str(MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_KEY, before)


def run_id() -> str:
    """A new, sortable identifier for one run's output folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage: the rows are written to the
    reliable checkpoint folder and every later use reads them from there.
    Worth it when an expensive input (such as parsed pages) feeds several
    passes of one job.

    What was shuffled on the way is dropped from the disks at once, as nothing
    reads it again."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(_DROP_SHUFFLES_KEY, "false")
    spark.conf.set(_DROP_SHUFFLES_KEY, "true")
    try:
        # The setting holds for frames made under it.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(_DROP_SHUFFLES_KEY, before)
