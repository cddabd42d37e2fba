"""Check that loads keep image-level data out of driver memory."""

from __future__ import annotations
from boxledger.operators.box_updates import backfill_sizes
from boxledger.operators.entries import find_unusable_rows
from boxledger.operators.merge import insert_absent
from tests.support.tables import make_numbered_catalog, physical_plan


def test_image_level_tables_are_not_broadcast_even_when_small(spark):
    existing = make_numbered_catalog(spark, 10)
    incoming = make_numbered_catalog(spark, 20)
    assert "Broadcast" not in physical_plan(
        backfill_sizes(existing.images, incoming.images)
    )
    assert "Broadcast" not in physical_plan(
        insert_absent(existing.splits, incoming.splits, "image_id")
    )
