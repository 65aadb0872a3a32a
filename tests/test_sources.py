"""Readers and writers: round trips on files the tests write themselves."""

from __future__ import annotations

import json
import os
from sparkfolio.sources.catalog import publish_view, replace_table


def test_replace_table_and_view(spark, scratch):
    path = os.path.join(scratch, "tbl")
    replace_table(spark.range(3), "test_sources_tbl", path)
    replace_table(spark.range(5), "test_sources_tbl", path)
    assert spark.table("test_sources_tbl").count() == 5
    publish_view(spark, "test_sources_view", "SELECT id * 2 AS twice FROM test_sources_tbl", temporary=True)
    assert sorted(r.twice for r in spark.table("test_sources_view").collect()) == [0, 2, 4, 6, 8]
