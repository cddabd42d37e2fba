"""Tests for resumable deliveries, summary refreshes, idempotent updates, report batches and ad hoc SQL."""

from __future__ import annotations

import pytest

from boxledger.jobs import deliveries, reporting, staging, summary_refresh
from boxledger.operators import constraints, reports, size_estimates
from boxledger.plans import checks, merges
from boxledger.plans.inputs import DataFolder
from boxledger.plans.reporting import report_batch
from boxledger.sinks.versions import ConcurrentCommitError, Draft, VersionedTableStore
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import (
    assert_same_rows,
    make_catalog,
    make_df,
    collect_tuples,
    write_data_folder,
)


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    return DataFolder(
        spark, write_data_folder(tmp_path / "data", **generate_edge_case_tables())
    )


def test_resumed_deliveries_match_uninterrupted_run(spark, data, tmp_path, monkeypatch):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    entries_df = data.table("list_entries")
    single_run_dir = str(tmp_path / "at_once")
    resumed_dir = str(tmp_path / "in_steps")
    deliveries.initialize_delivery_state(data.catalog, single_run_dir)
    assert deliveries.apply_deliveries(entries_df, single_run_dir) == 1

    deliveries.initialize_delivery_state(data.catalog, resumed_dir)
    assert (
        deliveries.apply_deliveries(entries_df, resumed_dir, commits=4, stop_after=1)
        == 1
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "commit", raise_interrupt)
        deliveries.apply_deliveries(entries_df, resumed_dir)
    deliveries.initialize_delivery_state(data.catalog, resumed_dir)
    assert deliveries.apply_deliveries(entries_df, resumed_dir, commits=2) == 2
    assert deliveries.apply_deliveries(entries_df, resumed_dir) == 0

    single_run, resumed = (
        VersionedTableStore(spark, location).current()
        for location in (single_run_dir, resumed_dir)
    )
    for name in single_run.names:
        assert_same_rows(single_run.read(name), resumed.read(name))


@pytest.mark.parametrize("resend_old_rows", [True, False])
def test_late_arriving_rows_and_shards_are_applied_without_overwriting_newer_data(
    spark, output, resend_old_rows
):
    on_time_rows = [(2, "train", 5, "a/1", 1), (3, "test", 0, "a/2", 1)]
    late_rows = [
        *(
            (2, "train", 0, "a/1", 7),
            (2, "train", 1, "a/2", 7),
            (2, "train", 2, "a/3", 1),
            (3, "test", 1, "a/2", 9),
        ),
        *((1, "test", 0, "a/1", 7), (1, "test", 1, "b/4", 2)),
    ]
    deliveries.initialize_delivery_state(make_catalog(spark), output)
    assert (
        deliveries.apply_deliveries(
            make_df(spark, "list_entries", on_time_rows), output
        )
        == 1
    )
    entries_df = make_df(
        spark, "list_entries", late_rows + on_time_rows * resend_old_rows
    )
    assert [deliveries.apply_deliveries(entries_df, output) for _ in range(2)] == [1, 0]
    assert_same_rows(
        deliveries.get_image_assignments(VersionedTableStore(spark, output).current()),
        [
            ("a/1", 1, "train", 1, 2),
            ("a/2", 2, "test", 9, 3),
            ("b/4", 3, "test", 2, 1),
            ("a/3", 4, "train", 1, 2),
        ],
    )


def test_not_null_check_saves_failing_rows_with_their_violations(spark, data, output):
    checks.check_not_null(spark, data.location, output)
    version = VersionedTableStore(spark, output).current()
    saved_df = version.read(*version.names)
    for table, df in data.staged.tables().items():
        null_columns_per_row = (
            (row, [name for name in table.required if row[name] is None])
            for row in df.collect()
        )
        expected = [
            (*row, null_columns)
            for row, null_columns in null_columns_per_row
            if null_columns
        ]
        assert expected
        violations_df = saved_df.where(saved_df.table_name == table.name)
        assert_same_rows(
            violations_df.select(*table.columns, "faults.column_name"), expected
        )


def test_staged_merge_preserves_existing_rows_and_is_idempotent(spark, data, output):
    staged = data.staged._replace(
        breeds=data.staged.breeds.union(
            make_df(spark, "breeds", [(900, 777, "rival", "x")])
        )
    )
    stored = make_catalog(
        spark,
        [(5, 777, "holder", "x")],
        [(8, 5, "holder/1", "1")],
        [],
        [(3, 8, 0, 0, 1, 1, "manual")],
    )
    first_merge = staging.merge_staged_catalog(stored, staged, output)
    second_merge = staging.merge_staged_catalog(first_merge.catalog(), staged, output)
    assert collect_tuples(
        first_merge.read(staging.QUARANTINE)
        .where("outcome = 'label_taken'")
        .select("synset")
    ) == [("rival",)]
    for stored_df, first_df, second_df in zip(
        stored, first_merge.catalog(), second_merge.catalog()
    ):
        assert set(collect_tuples(stored_df)) < set(collect_tuples(first_df))
        assert_same_rows(first_df, second_df)


def test_summary_refresh_matches_with_and_without_broadcast(
    data, tmp_path, monkeypatch
):
    def run_refresh(dir_name: str):
        saved = summary_refresh.save_summary(data.catalog, str(tmp_path / dir_name))
        return summary_refresh.refresh_summary(saved, data.catalog, data.entries).read(
            summary_refresh.SUMMARY_TABLE
        )

    with_broadcast_df = run_refresh("few")
    monkeypatch.setattr(summary_refresh, "_FEW_PATHS", 0)
    assert_same_rows(run_refresh("many"), with_broadcast_df)


def test_summary_refresh_rejects_stale_base_version(data, output):
    saved = summary_refresh.save_summary(data.catalog, output)
    unchanged = summary_refresh.refresh_summary(
        saved, data.catalog, data.entries.limit(0)
    )
    assert_same_rows(
        unchanged.read(summary_refresh.SUMMARY_TABLE),
        saved.read(summary_refresh.SUMMARY_TABLE),
    )
    with pytest.raises(ConcurrentCommitError):
        summary_refresh.refresh_summary(saved, data.catalog, data.entries)


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (merges.backfill_sizes, "images"),
        (merges.replace_boxes, "bounding_boxes"),
        (merges.upsert_breeds, "breeds"),
    ],
)
def test_updates_are_idempotent(spark, data, plan, table):
    snapshots = [data.table(table)]
    for _ in range(2):
        plan(spark, data.location, output=data.location)
        snapshots.append(data.table(table))
    before, after_first, after_second = (
        sorted(collect_tuples(df.drop("bbox_id")), key=repr) for df in snapshots
    )
    assert before != after_first == after_second


def test_upsert_with_duplicate_class_labels_is_reported_but_not_committed(
    spark, tmp_path, output
):
    data_dir = write_data_folder(
        tmp_path, breeds=[(5, 1, "a", "x")], list_entries=[(1, "test", 0, "b-y/z", 1)]
    )
    merged_df = merges.upsert_breeds(spark, data_dir, output)
    assert_same_rows(
        merged_df,
        [("a", 5, 1, "x", "unchanged", True), ("b", 6, 1, "y", "inserted", True)],
    )
    assert VersionedTableStore(spark, output).latest() is None


def test_published_catalog_satisfies_constraints_and_row_counts_reconcile(data, output):
    version = staging.publish_staged_catalog(data.staged, output)
    assert constraints.find_violating_rows(version.catalog()).isEmpty()
    assert not version.catalog().boxes.isEmpty()
    outcome_total = sum(
        count for *_, count in collect_tuples(staging.count_outcomes(version))
    )
    assert outcome_total == sum(df.count() for df in data.staged)


def test_missing_tables_produce_empty_saved_reports(spark, tmp_path, output):
    assert report_batch(spark, str(tmp_path), output).isEmpty()
    saved = VersionedTableStore(spark, output).current()
    assert len(saved.names) == 7
    assert saved.read("breed_summary_top").columns == [
        *spark.table(reports.SUMMARY_VIEW).columns,
        "row_no",
    ]


def test_summary_counts_images_once_per_box_unless_distinct_images_is_set(spark):
    boxes = [(i, 1, 0, 0, i, 1, "manual") for i in (1, 2, 4)]
    catalog = make_catalog(
        spark,
        [(1, 1, "a", "x")],
        [(1, 1), (2, 1), (3, 1)],
        [(1, "train"), (2, "test")],
        boxes,
    )
    assert collect_tuples(reports.summarize_breeds(catalog))[0][4:] == (
        3,
        3,
        1,
        3,
        2.33,
    )
    assert collect_tuples(reports.summarize_breeds(catalog, distinct_images=True))[0][
        4:
    ] == (3, 1, 1, 3, 2.33)


def test_summary_view_is_replaced_unless_replace_is_false(spark):
    single_class_catalog = make_catalog(spark, [(1, 1, "a", "x")])
    empty_catalog = make_catalog(spark)
    assert reports.define_summary_view(single_class_catalog).count() == 1
    assert reports.define_summary_view(empty_catalog, replace=False).count() == 1
    assert reports.define_summary_view(empty_catalog).count() == 0


def test_split_imbalance_threshold_is_exclusive(spark):
    images = [(image_id, 1 if image_id < 25 else 2) for image_id in range(51)]
    splits = [(image_id, "train") for image_id in range(51)]
    catalog = make_catalog(
        spark, [(1, 1, "a", "same"), (2, 2, "b", "same")], images, splits
    )
    assert collect_tuples(reports.split_imbalance(catalog)) == [(2, "same", 26, 0, 26)]


@pytest.mark.parametrize(
    "reaches", [[(2, 3), (5, 4)], [(7, 9)] * 4, [(2, 6), (5, 15), (11, 33), (70, 210)]]
)
def test_size_estimates_are_null_when_regression_is_underdetermined(spark, reaches):
    images = [(i, 1, "p", "f", 10 + i, 20) for i in range(len(reaches))] + [
        (len(reaches), 1)
    ]
    boxes = [
        (i, i, 0, 0, *extent, "manual") for i, extent in enumerate([*reaches, (3, 3)])
    ]
    estimates_df = size_estimates.estimate_missing_sizes(
        make_catalog(spark, images=images, boxes=boxes)
    )
    assert collect_tuples(estimates_df) == [(len(reaches), None, None, len(reaches))]


def test_ad_hoc_queries_can_read_tables_and_summary_view(data, output):
    queries = {
        "from_view": f"-- a comment\nSELECT sum(total_images) FROM {reports.SUMMARY_VIEW};",
        "from_table": "WITH named AS (SELECT '; DROP' AS text FROM images) SELECT count(*) FROM named",
    }
    results = reporting.run_queries(data.catalog, queries, output)
    assert (
        collect_tuples(results.read("from_view"))
        == collect_tuples(results.read("from_table"))
        == [(data.catalog.images.count(),)]
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("drop", "DROP VIEW images"),
        (
            "insert",
            "WITH one AS (SELECT * FROM breeds) INSERT INTO breeds SELECT * FROM one",
        ),
        ("insert", "FROM breeds INSERT INTO breeds SELECT *"),
        ("two", "SELECT 1; DROP VIEW images"),
        ("setting", "SET spark.sql.ansi.enabled=false"),
        ("../escape", "SELECT 1"),
    ],
)
def test_rejects_non_query_statements_and_unsafe_names(
    spark, data, output, name, statement
):
    with pytest.raises(ValueError):
        reporting.run_queries(
            data.catalog, {"fine": "SELECT 1", name: statement}, output
        )
    assert VersionedTableStore(spark, output).latest() is None
