"""Shuffle cost of upserting into a full catalog. Uses a synthetic catalog and split list."""

from __future__ import annotations

from boxledger.operators.box_updates import backfill_sizes
from boxledger.operators.entries import to_entries
from boxledger.operators.policies import LastWinsMerge
from tests.support.tables import (
    assert_same_rows,
    make_df,
    make_numbered_catalog,
    numbered_path,
)
from tests.support.work import measured_work


def test_size_backfill_after_upsert_avoids_extra_shuffle(spark, tmp_path):
    existing = make_numbered_catalog(spark, 1000)
    incoming_range = range(500, 1500)
    entries_df = make_df(
        spark,
        "list_entries",
        [(1, "test", n, numbered_path(n), n % 10) for n in incoming_range],
    )
    merged_df = LastWinsMerge(existing, to_entries(entries_df)).images()
    sizes_df = existing.images.selectExpr("image_id", "9L AS width", "7L AS height")
    with measured_work(spark, tmp_path) as metrics:
        images = (
            backfill_sizes(merged_df, sizes_df)
            .select("relative_path", "breed_id", "file_name", "width")
            .collect()
        )
    assert_same_rows(
        images,
        [
            (numbered_path(n), n % 10, f"{n}.jpg", 9 if n < 1000 else None)
            for n in range(1500)
        ],
    )
    # Each input is shuffled once: 1,500 images, 1,000 incoming IDs and 1,000 sizes.
    assert metrics.shuffled < 3600
