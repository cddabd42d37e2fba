"""Tests for publishing named tables with a persistent view, and for exporting the SQL insert script."""

from __future__ import annotations

import json
import sqlite3
import uuid
from contextlib import closing
from pathlib import Path

import pytest

from boxledger.__main__ import main
from boxledger.filesystem import HadoopDirectory
from boxledger.jobs.incremental import incremental_load
from boxledger.jobs.publishing import publish_and_reload, publish_with_view, read_view
from boxledger.operators.reports import SUMMARY_VIEW, summarize_breeds
from boxledger.schema import TABLES
from boxledger.sinks.database import Database, in_process_database
from boxledger.sinks.insert_script import (
    read_latest_manifest,
    read_statements,
    write_insert_script,
)
from boxledger.sources.tables import read_catalog
from tests.support.inputs import make_annotation_xml
from tests.support.tables import (
    assert_same_rows,
    make_catalog,
    make_df,
    physical_plan,
    collect_tuples,
    write_data_folder,
)

# Synthetic strings that resemble statement terminators, escape sequences or NULL.
TEXTS = [
    "it's",
    "'');\nINSERT INTO breeds (x) VALUES (1);--",
    "a\\b\\",
    "",
    "NULL",
    "\r\n é \N{DOG} ",
    "'" * 5001,
]
BREEDS = [(i - 1, i or None, f"n{i}", text) for i, text in enumerate(TEXTS)]
IMAGES = [(i, i % 3, f"n{i % 3 + 1}/{i}.jpg", "f", None, -(2**63)) for i in range(9)]
SPLITS = [(0, "train", None), (1, "test", 3), (3, "train", 1), (4, "train", 1)]
# Mean areas of 1.005, -0.125 and 2^40, which require exact arithmetic to round correctly.
BOXES = [(i, 0, 0, 0, 1, 2 if i == 0 else 1, "manual") for i in range(200)]
BOXES += [(200 + i, 1, 0, 0, 1, -(i == 0), "manual") for i in range(8)]
BOXES += [(300, 2, 0, 0, 2**20, 2**20, "annotation")]
CATALOG_ROWS = (BREEDS, IMAGES, SPLITS, BOXES)


@pytest.fixture
def catalog(spark):
    return make_catalog(spark, BREEDS[:-1], *CATALOG_ROWS[1:])


@pytest.fixture
def files(spark):
    xml_by_path = {
        "n1/3": make_annotation_xml(("bad", 1), (0, 0, 5, 5), (0, 0, 5, 5)),
        "n2/4.xml": "<broken",
    }
    return make_df(
        spark,
        "annotation_files",
        [(f"annotation/{path}", None, xml) for path, xml in xml_by_path.items()],
    )


@pytest.fixture
def name() -> str:
    return f"photos_{uuid.uuid4().hex}"


def test_published_tables_and_view_reflect_latest_load_across_sessions(
    spark, tmp_path, catalog, files, name
):
    output = str(tmp_path / "it's 100% here")
    reader_session = spark.newSession()
    publish_with_view(catalog, output, name)
    assert_same_rows(
        reader_session.sql(f"SELECT * FROM {name}.{SUMMARY_VIEW}"),
        summarize_breeds(catalog),
    )
    view = reader_session.catalog.getTable(f"{name}.{SUMMARY_VIEW}")
    assert (
        view.tableType,
        reader_session.catalog.getTable(f"{name}.images_files").tableType,
    ) == ("VIEW", "EXTERNAL")

    entries_df = make_df(
        spark,
        "list_entries",
        [(1, "test", 0, "n1/3.jpg", 1), (1, "test", 1, "new/a", 77)],
    )
    incremental_load(entries_df, files, output)
    for session in (reader_session, spark.newSession()):
        for table, expected_df in read_catalog(spark, output).tables().items():
            assert_same_rows(session.table(f"{name}.{table.name}"), expected_df)
        assert_same_rows(
            read_view(session, name), summarize_breeds(read_catalog(spark, output))
        )
    assert "Join" not in physical_plan(reader_session.table(f"{name}.images"))


def test_existing_view_is_preserved_unless_replace_view_is_set(
    spark, tmp_path, output, name
):
    spark.sql(f"CREATE DATABASE {name}")
    spark.sql(f"CREATE VIEW {name}.{SUMMARY_VIEW} AS SELECT 'mine' AS owner")
    command = [
        "publish",
        write_data_folder(tmp_path / "data", breeds=BREEDS),
        output,
        name,
    ]
    assert main(command) == 0 and collect_tuples(
        read_view(spark.newSession(), name)
    ) == [("mine",)]
    assert main([*command, "--replace-view"]) == 0 and read_view(
        spark.newSession(), name
    ).count() == len(BREEDS)


def test_rejects_conflicting_or_unsafe_names(spark, output, catalog, name):
    spark.sql(f"CREATE DATABASE {name}")
    spark.sql(f"CREATE VIEW {name}.images AS SELECT 1 AS mine")
    for invalid_name in (name, "a`; DROP DATABASE b"):
        with pytest.raises(ValueError):
            publish_with_view(catalog, output, invalid_name)


def test_publishes_tables_and_view_to_sql_database(spark, output, catalog, files):
    with in_process_database(spark) as embedded_db:
        database = Database(
            embedded_db.url,
            embedded_db.properties,
            column_names={"xmin": "x_min", "split": "part"},
        )
        database.define_view(
            spark, SUMMARY_VIEW, "SELECT 1 AS mine FROM sysibm.sysdummy1"
        )
        database.define_view(
            spark, SUMMARY_VIEW, "SELECT 2 AS mine FROM sysibm.sysdummy1"
        )
        assert collect_tuples(database.read_view(spark, SUMMARY_VIEW)) == [(1,)]
        stage_summaries = publish_and_reload(
            catalog, files, output, database, replace_view=True
        )
    snapshots = {"published": catalog, "reloaded": read_catalog(spark, output)}
    assert_same_rows(
        stage_summaries,
        [
            (stage, *row)
            for stage, snapshot in snapshots.items()
            for row in collect_tuples(summarize_breeds(snapshot))
        ],
    )
    assert snapshots["reloaded"].boxes.count() == len(BOXES) + 2


def test_insert_script_reproduces_catalog_with_foreign_keys_enforced(spark, output):
    manifest = write_insert_script(
        make_catalog(spark, *CATALOG_ROWS), output, statements_per_part=7
    )
    (export_dir,) = Path(output).glob("export-*")
    expected_counts = {"train_rows": 3, "test_rows": 1, "total_rows": 4}
    assert json.loads((export_dir / "manifest.json").read_text()) == {
        **expected_counts,
        "sql_file": f"file:{export_dir}/inserts",
    }

    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("PRAGMA foreign_keys = ON")
        connection.executescript(
            ";".join(
                sql for table in TABLES for sql in Database("").table_definition(table)
            )
        )
        for part_file in sorted(export_dir.glob("inserts/*/part-*")):
            connection.executescript(part_file.read_bytes().decode())
        for table, rows in zip(TABLES, CATALOG_ROWS):
            assert_same_rows(
                connection.execute(f"SELECT * FROM {table.name}").fetchall(), rows
            )
    expected_keys = [
        (table.name, row[0])
        for table, rows in zip(TABLES, CATALOG_ROWS)
        for row in rows
    ]
    assert_same_rows(read_statements(spark, manifest).drop("statement"), expected_keys)


def test_failed_export_preserves_last_successful_export(
    spark, monkeypatch, output, catalog
):
    first_manifest = write_insert_script(catalog, output)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopDirectory, "create_text", lambda *_: 1 / 0)
        write_insert_script(make_catalog(spark), output)
    assert (
        read_latest_manifest(spark, output) == first_manifest
        and len(list(Path(output).glob("export-*"))) == 1
    )
    assert (
        write_insert_script(make_catalog(spark), output)
        == read_latest_manifest(spark, output)
        != first_manifest
    )
