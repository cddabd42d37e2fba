"""Tests for column profiling with memory usage independent of scan size."""

from __future__ import annotations

import re

from boxledger.operators import catalog_audits
from tests.support.tables import (
    make_catalog,
    make_numbered_catalog,
    physical_plan,
    collect_tuples,
)


def test_shuffle_partitions_scale_with_input_and_scans_do_not_aggregate(spark):
    plan = physical_plan(
        catalog_audits.profile_columns(make_numbered_catalog(spark, 10_000_000))
    )
    num_partitions, scan_plan = re.search(
        r"hashpartitioning\(number[^)]*, (\d+)\)(.*)", plan, re.DOTALL
    ).groups()
    assert int(num_partitions) > 400 and "Aggregate" not in scan_plan


def test_distinct_count_deduplicates_across_batches(spark):
    catalog = make_numbered_catalog(spark, 12_000)
    catalog = catalog._replace(images=catalog.images.coalesce(1))
    profile = {
        row[:2]: row[2:]
        for row in collect_tuples(catalog_audits.profile_columns(catalog))
    }
    assert profile["images", "breed_id"] == (12_000, 0, 10, "0", "9")
    assert profile["images", "file_name"] == (12_000, 0, 12_000, "0.jpg", "9999.jpg")


def test_distinguishes_nulls_empty_strings_and_empty_tables(spark):
    catalog = make_catalog(
        spark,
        breeds=[(1, None, "", None), (2, 0, None, None), (2**62 + 1, None, "", None)],
    )
    profile = {
        row[:2]: row[2:]
        for row in collect_tuples(catalog_audits.profile_columns(catalog))
    }
    assert profile["breeds", "breed_id"] == (3, 0, 3, "1", str(2**62 + 1))
    assert profile["breeds", "class_label"] == (3, 2, 1, "0", "0")
    assert profile["breeds", "synset"] == (3, 1, 1, "", "")
    assert profile["breeds", "breed_name"] == (3, 3, 0, None, None)
    assert len(profile) == 20 and profile["images", "width"] == (0, 0, 0, None, None)
