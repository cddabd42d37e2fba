"""Tests for change scripts, run against a database that enforces unique and foreign keys after every statement."""

from __future__ import annotations

import random
import sqlite3
from contextlib import closing
from pathlib import Path

from boxledger.__main__ import main
from boxledger.jobs.history import Revision
from boxledger.schema import TABLES
from boxledger.sinks.change_script import PLACEHOLDER, read_change_script
from boxledger.sinks.database import Database
from boxledger.sinks.versions import VersionedTableStore
from tests.support.tables import assert_same_rows, make_catalog

# Synthetic strings that exercise SQL quoting.
TEXTS = ["plain", "it's", "two\nlines", "';DELETE FROM images;--", "back\\slash", "é🐕"]


def generate_random_tables(seed: int) -> list[list[tuple]]:
    """Generate a valid catalog, drawing ids and natural keys from small pools so two catalogs conflict in every way."""
    rng = random.Random(seed)

    def sample_keys(count: int) -> list[int]:
        return rng.sample(range(count + count // 2), count)

    breeds = [
        (*keys[:1], keys[1] or None, f"n{keys[2]}", rng.choice(TEXTS))
        for keys in zip(sample_keys(8), sample_keys(8), sample_keys(8))
    ]
    images = [
        (
            image_id,
            rng.choice(breeds)[0],
            f"{TEXTS[path_key % 6]}/{path_key}",
            rng.choice(TEXTS),
            rng.choice([None, 4]),
            3,
        )
        for image_id, path_key in zip(sample_keys(40), sample_keys(40))
    ]
    splits = [
        (image[0], rng.choice(["train", "test"]), rng.choice([None, 1]))
        for image in rng.sample(images, 30)
    ]
    boxes = [
        (bbox_id, rng.choice(images)[0], -1, 0, rng.choice([1, 2]), 2, "annotation")
        for bbox_id in sample_keys(60)
    ]
    return [breeds, images, splits, boxes]


def test_change_scripts_round_trip_between_versions(spark, tmp_path, output):
    location = str(tmp_path / "catalog")
    snapshots = [generate_random_tables(seed) for seed in (1, 2)]
    first, second = (
        VersionedTableStore(spark, location).publish(make_catalog(spark, *rows).named())
        for rows in snapshots
    )
    assert main(["changes", location, "1", "--script", output]) == 0
    scripts = Revision(first, second).export(output), Revision(second, first).export(
        output
    )
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "changes-1-2",
        "changes-2-1",
    ]

    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("PRAGMA foreign_keys = ON")
        connection.executescript(
            ";".join(
                sql for table in TABLES for sql in Database("").table_definition(table)
            )
        )
        for table, rows in zip(TABLES, snapshots[0]):
            connection.executemany(
                f"INSERT INTO {table.name} VALUES ({', '.join('?' * len(table.columns))})",
                rows,
            )
        for script, expected in zip(scripts, reversed(snapshots)):
            script_sql = b"".join(
                part.read_bytes() for part in sorted(Path(script).glob("*/part-*"))
            ).decode()
            assert PLACEHOLDER in script_sql
            connection.executescript(script_sql)
            for table, rows in zip(TABLES, expected):
                assert_same_rows(
                    connection.execute(f"SELECT * FROM {table.name}").fetchall(), rows
                )


def test_updates_only_changed_columns_and_clears_only_reassigned_unique_keys(
    spark, tmp_path, output
):
    before = [(1, 1, "n1", "a"), (2, 2, "n2", "b"), (3, 3, "n3", "same")]
    after = [(1, 2, "n1", "a"), (2, 9, "n9", "it's;\nnew"), (3, 3, "n3", "same")]
    store = VersionedTableStore(spark, str(tmp_path / "catalog"))
    revision = Revision(
        *(store.publish(make_catalog(spark, rows).named()) for rows in (before, after))
    )
    expected = [
        (1, "UPDATE breeds SET class_label = NULL WHERE breed_id = 2;"),
        (2, "UPDATE breeds SET class_label = 2 WHERE breed_id = 1;"),
        (
            2,
            "UPDATE breeds SET class_label = 9, synset = 'n9', breed_name = 'it''s;\nnew' WHERE breed_id = 2;",
        ),
    ]
    assert_same_rows(read_change_script(spark, revision.export(output)), expected)
