"""Compare streaming results across multiple micro-batches and restarts with a single-batch run on the full input."""

from __future__ import annotations

import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from boxledger.operators.screening import prefilter_by_keys
from boxledger.plans import streams
from boxledger.plans.directory import get_all_plans
from boxledger.sinks.versions import Draft, VersionedTableStore
from boxledger.sources.tables import stream_table
from boxledger.streaming import lists
from boxledger.streaming.runner import MergedTable
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import (
    COLUMN_TYPES,
    make_arrow_table,
    assert_same_rows,
    make_catalog,
    physical_plan,
    collect_tuples,
    write_data_folder,
)

STREAMING_PLANS = {
    name: plan
    for name, plan in get_all_plans().items()
    if plan.__module__ == streams.__name__
}
STREAMED_TABLES = ("list_entries", "annotation_files")
INPUT_TABLES = generate_edge_case_tables(seed=1)


def write_input_batch(data_dir, part_index: int, parts: int) -> None:
    """Append one of `parts` random slices of each streamed table, and write all other tables in full."""
    for name in COLUMN_TYPES:
        rows = INPUT_TABLES[name]
        target = data_dir / f"{name}.parquet"
        if name in STREAMED_TABLES:
            rows = random.Random(0).sample(rows, len(rows))[part_index::parts]
            target = target / f"part-{part_index}.parquet"
        target.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), target)


@pytest.fixture(scope="module")
def interrupted_results(spark, tmp_path_factory):
    """Return each stream's result after three batches, with a failure and restart in the last two.

    The second batch fails just before its commit, and the third just after.
    """
    base_dir = tmp_path_factory.mktemp("streams")
    original_commit = Draft.commit

    def run_all_streams() -> dict:
        with ThreadPoolExecutor() as pool:
            return {
                name: pool.submit(
                    plan, spark, str(base_dir / "data"), str(base_dir / name)
                )
                for name, plan in STREAMING_PLANS.items()
            }

    def fail_before_commit(draft, **metadata):
        raise OSError("stopped before the commit")

    def fail_after_commit(draft, **metadata):
        original_commit(draft, **metadata)
        raise OSError("stopped after the commit")

    for part_index, failing_commit in enumerate(
        [None, fail_before_commit, fail_after_commit]
    ):
        write_input_batch(base_dir / "data", part_index, parts=3)
        if failing_commit:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(Draft, "commit", failing_commit)
                assert all(
                    isinstance(future.exception(), StreamingQueryException)
                    for future in run_all_streams().values()
                )
        results = {name: future.result() for name, future in run_all_streams().items()}
    assert {
        VersionedTableStore(spark, base_dir / name).current().notes["batch_id"]
        for name in STREAMING_PLANS
    } == {2}
    assert not list(base_dir.glob("*/checkpoint/state")), "a stream keeps a state store"
    return results


@pytest.mark.parametrize("name", STREAMING_PLANS)
def test_result_is_independent_of_input_order_batching_and_restarts(
    spark, tmp_path, interrupted_results, name
):
    single_batch_rows = collect_tuples(
        STREAMING_PLANS[name](spark, write_data_folder(tmp_path, **INPUT_TABLES))
    )
    assert single_batch_rows
    assert_same_rows(interrupted_results[name], single_batch_rows)


@pytest.fixture
def added_rows(monkeypatch) -> dict:
    """Capture the DataFrame most recently added to each table by a micro-batch, keyed by table name."""
    original_add, added_by_table = MergedTable.add, {}

    def spy_add(table, draft, rows):
        added_by_table[table.name] = rows
        original_add(table, draft, rows)

    monkeypatch.setattr(MergedTable, "add", spy_add)
    return added_by_table


def unnarrowed_scans(node) -> int:
    """Count the table scans in a physical plan that are not prefiltered by the batch's broadcast bitmap."""
    if node.nodeName() == "BroadcastHashJoin" and "bitmap_word" in node.simpleString(
        100
    ):
        return "Join" in node.left().toString() or "Generate" in node.left().toString()
    children = [node.children().apply(i) for i in range(node.children().size())]
    return node.nodeName().startswith("Scan parquet") + sum(
        map(unnarrowed_scans, children)
    )


def test_micro_batch_does_not_shuffle_full_history(
    spark, tmp_path, output, like_a_cluster, added_rows
):
    for part_index in range(2):
        write_input_batch(tmp_path / "data", part_index, parts=2)
        streams.stream_annotation_lag(spark, str(tmp_path / "data"), output)
    plan = added_rows["timely_matches"]._jdf.queryExecution().sparkPlan()
    assert "bitmap_word" in plan.toString() and unnarrowed_scans(plan) == 0


def test_prefilter_keeps_all_batch_keys_with_few_false_positives(spark):
    history_df = spark.range(200_000)
    batch_df = spark.range(0, 400_000, 100)
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            history_df, F.col("id"), batch_df, F.col("id")
        ).collect()
    }
    assert retained_ids >= set(range(0, 200_000, 100)) and len(retained_ids) < 2050


def test_late_row_adds_only_its_own_and_adjacent_days_to_pushed_filter(
    spark, tmp_path, output, added_rows
):
    source_dir = tmp_path / "list_entries.parquet"
    source_dir.mkdir()
    pq.write_table(
        make_arrow_table("annotation_files", []), tmp_path / "annotation_files.parquet"
    )
    for shard, days in enumerate([range(10, 50), (10, 50)]):
        rows = [
            (
                shard,
                "test",
                day,
                "a/b.jpg",
                1,
                datetime(1970, 1, 1) + timedelta(days=day),
            )
            for day in days
        ]
        pq.write_table(
            make_arrow_table("list_entries", rows), source_dir / f"{shard}.parquet"
        )
        streams.stream_annotation_lag(spark, str(tmp_path), output)
    pushed_days = re.findall(
        r"PushedFilters: .*?In\(day, \[(.*?)\]",
        physical_plan(added_rows["timely_matches"]),
    )
    assert set(pushed_days) == {"10,11,49,50,51,9"}


def test_running_stream_picks_up_new_files(spark, tmp_path, output):
    source_dir = tmp_path / "data [1]" / "list_entries.parquet"
    source_dir.mkdir(parents=True)
    entries_stream = stream_table(spark, str(source_dir.parent), "list_entries")
    query = lists.start_new_images(
        entries_stream, make_catalog(spark), output, every="100 milliseconds"
    )
    try:
        assert lists.read_new_images(spark, output).isEmpty()
        pq.write_table(
            make_arrow_table("list_entries", [(1, "test", 0, "n1-a/b.jpg", 1)] * 2),
            tmp_path / "part.parquet",
        )
        (tmp_path / "part.parquet").rename(source_dir / "part.parquet")
        # Wait twice: the first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(lists.read_new_images(spark, output)) == [
        ("n1-a/b.jpg", "n1", "b.jpg", None)
    ]


def test_stream_rejects_output_location_used_by_another_job(spark, tmp_path, output):
    VersionedTableStore(spark, output).draft().commit()
    with pytest.raises(ValueError, match="location of its own"):
        streams.stream_shard_completeness(spark, write_data_folder(tmp_path), output)


def test_compaction_preserves_all_rows_without_rewriting_older_parts(spark, output):
    store = VersionedTableStore(spark, output)
    table = MergedTable("numbers", fan_in=2)
    first_part_dir = store.publish({table.name: spark.range(1)}).folders(table.name)[0]
    part_counts = []
    for batch in range(1, 9):
        draft = store.draft()
        table.add(draft, spark.range(batch, batch + 1, numPartitions=1))
        part_counts.append(len(draft.commit().folders(table.name)))
    assert part_counts == [2, 2, 3, 2, 3, 3, 4, 2]
    assert store.current().folders(table.name)[0] == first_part_dir
    assert_same_rows(table.read(spark, output), [(i,) for i in range(9)])
