"""Tests for the balance and stability of the consistent-hashing lookup table, and for shard assignment."""

from __future__ import annotations

import re
from collections import Counter

import pytest
import xxhash

from boxledger.llm import plans
from boxledger.llm.sharding import (
    DEFAULT_TABLE_SIZE,
    assign_shards,
    fill_slots,
    iter_slot_preferences,
    write_shards,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sample_data_dir,
    with_conflicting_columns,
)
from tests.support.tables import physical_plan


def test_fills_slots_round_robin_in_preference_order():
    preferences = {shard: list(iter_slot_preferences(shard, 101)) for shard in range(7)}
    slot_to_shard = {}
    assert all(sorted(order) == list(range(101)) for order in preferences.values())
    for turn in range(101):
        slot_to_shard[
            min(set(range(101)) - set(slot_to_shard), key=preferences[turn % 7].index)
        ] = (turn % 7)
    assert fill_slots(7, 101) == [slot_to_shard[slot] for slot in range(101)]


def test_slots_are_balanced_and_removing_a_shard_remaps_few_other_slots():
    before = fill_slots(64, DEFAULT_TABLE_SIZE)
    after = fill_slots([n for n in range(64) if n != 9], DEFAULT_TABLE_SIZE)
    assert set(Counter(before).values()) == {1024, 1025}
    assert (
        sum(old != new for old, new in zip(before, after) if old != 9)
        < 0.01 * DEFAULT_TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(4, 100), (0, 101), (102, 101), (4, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        fill_slots(shards, size)


def test_assigns_shards_by_slot_without_shuffle_or_python_udfs(spark):
    sharded_df = plans.shard_placement(spark, sample_data_dir())
    slot_to_shard = fill_slots(64, DEFAULT_TABLE_SIZE)
    assert not re.search(
        "hashpartitioning|Python|Arrow|ExistingRDD", physical_plan(sharded_df)
    )
    for doc_id, slot, shard in sharded_df.collect():
        assert (
            slot
            == int.from_bytes(
                xxhash.xxh64_digest(b"%d" % doc_id, 42), "big", signed=True
            )
            % DEFAULT_TABLE_SIZE
        )
        assert shard == slot_to_shard[slot]


def test_assigns_and_writes_all_edge_case_rows(spark, output):
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents_df(spark, edge_case_rows())),
        [3, 5, 8],
        101,
    )
    rows = sharded_df.drop("text").collect()
    assert len(rows) == len(edge_case_rows()) and {row["with.dot"] for row in rows} == {
        "extra"
    }
    assert len({row.shard for row in rows if row.doc_id == 100}) == 1
    assert {
        row.shard: row.n_rows for row in write_shards(sharded_df, output).collect()
    } == Counter(r.shard for r in rows)


def test_empty_input_writes_no_shards(spark, output):
    assert (
        write_shards(assign_shards(make_documents_df(spark, [])), output).count() == 0
    )
