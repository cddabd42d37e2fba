"""Command-line interface. Run `python -m boxledger <command>`, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from boxledger.jobs import (
    annotation_refresh,
    corrections,
    history,
    incremental,
    load,
    publishing,
    reporting,
)
from boxledger.jobs.maintained_summary import get_current_summary
from boxledger.operators.reports import PREVIEW_ROWS, get_largest_breeds
from boxledger.plans.directory import get_all_plans
from boxledger.session import SHORT_LOCAL_RUN_SETTINGS, build_session
from boxledger.sinks.database import Database
from boxledger.sinks.versions import VersionedTableStore, save_table
from boxledger.sources.annotations import AnnotationFolder
from boxledger.sources.tables import read_catalog, read_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if the load is rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.command(options)
    except load.LoadRefused as error:
        print(f"Nothing was loaded. {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_ingest(options: argparse.Namespace) -> None:
    """Atomically load a lists folder and a dataset folder."""
    spark = _create_local_session(options)
    database = Database.from_settings(spark)
    use_stored_catalog = options.keep_stored and not database
    result = load.ingest_folders(
        spark,
        options.lists_folder,
        options.dataset_folder,
        options.catalog,
        load.POLICIES[options.policy],
        stored=(
            read_catalog(spark, options.catalog, missing_as_empty=True)
            if use_stored_catalog
            else None
        ),
        replace_boxes=options.replace_boxes,
        database=database,
        load_id=options.load_id,
    )
    _print_counts(result)


def _cmd_merge(options: argparse.Namespace) -> None:
    """Merge a data folder's list_entries and annotation_files into a catalog, quarantining invalid records."""
    spark = _create_local_session(options)
    result = load.merge_load(
        read_table(spark, options.data_dir, "list_entries"),
        read_table(spark, options.data_dir, "annotation_files"),
        options.catalog,
        load.POLICIES[options.policy],
        replace_boxes=options.replace_boxes,
        database=Database.from_settings(spark),
        load_id=options.load_id,
    )
    _print_counts(result)


def _cmd_update(options: argparse.Namespace) -> None:
    """Incrementally load a data folder's list_entries into a catalog, reading and rewriting only the affected data."""
    spark = _create_local_session(options)
    if options.dataset_folder:
        files = AnnotationFolder(spark, options.dataset_folder)
    else:
        files = read_table(spark, options.data_dir, "annotation_files")
    list_entries_df = read_table(spark, options.data_dir, "list_entries")
    result = incremental.incremental_load(
        list_entries_df, files, options.catalog, policy=load.POLICIES[options.policy]
    )
    _print_counts(result)
    print("Its changes are listed in", *result.version.folders(incremental.CHANGE_LOG))


def _cmd_refresh(options: argparse.Namespace) -> None:
    """Apply added, edited or deleted annotation files, listed in a text file by path relative to the dataset folder."""
    spark = _create_local_session(options)
    changed_df = spark.read.text(options.paths).toDF("file_path")
    files = AnnotationFolder(spark, options.dataset_folder)
    _print_changes(
        annotation_refresh.refresh_annotations(changed_df, files, options.catalog)
    )


def _cmd_remove(options: argparse.Namespace) -> None:
    """Remove the images listed in a text file, one path per line."""
    paths_df = (
        _create_local_session(options).read.text(options.paths).toDF("relative_path")
    )
    _print_changes(
        corrections.remove_images(paths_df, options.catalog, cascade=options.cascade)
    )


def _cmd_move(options: argparse.Namespace) -> None:
    """Update image paths from a CSV file with the header relative_path,new_path."""
    moves_df = _create_local_session(options).read.csv(
        options.moves, header=True, escape='"'
    )
    _print_changes(corrections.move_images(moves_df, options.catalog))


def _cmd_changes(options: argparse.Namespace) -> None:
    """Count the rows inserted, updated and deleted since a given version."""
    store = VersionedTableStore(_create_local_session(options), options.catalog)
    revision = history.Revision(store.version(options.since), store.current())
    _print_changes(revision)
    if options.script:
        print("The SQL that makes these changes is in", revision.export(options.script))


def _cmd_summary(options: argparse.Namespace) -> None:
    """Incrementally refresh a catalog's saved summary and print its largest classes."""
    summary_df = get_current_summary(
        _create_local_session(options), options.catalog, options.output
    )
    get_largest_breeds(summary_df).show(PREVIEW_ROWS, truncate=False)


def _publish(options: argparse.Namespace) -> None:
    """Publish a data folder's catalog as Spark database tables, with a summary view that reflects later loads."""
    catalog = read_catalog(_create_local_session(options), options.data_dir)
    publishing.publish_with_view(
        catalog, options.catalog, options.database, options.replace_view
    )


def _cmd_run(options: argparse.Namespace) -> None:
    """Run a plan on a data folder or catalog."""
    spark = _create_local_session(options)
    plan = get_all_plans()[options.plan]
    if "output" in inspect.signature(plan).parameters:
        result_df = plan(spark, options.data_dir, output=options.output)
    elif options.output:
        result_df = save_table(
            plan(spark, options.data_dir), options.output, options.plan
        )
    else:
        result_df = plan(spark, options.data_dir)
    result_df.show(options.rows, truncate=False)


def _cmd_sql(options: argparse.Namespace) -> None:
    """Run each SQL file against a catalog and save its result under the file's name."""
    queries = {path.stem: path.read_text("utf-8") for path in options.files}
    results = reporting.run_queries(
        read_catalog(_create_local_session(options), options.catalog),
        queries,
        options.output,
    )
    for name in queries:
        print(name, *results.folders(name))


def _cmd_plans(options: argparse.Namespace) -> None:
    """List the available plans."""
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(plan).splitlines()[0]}"
            for name, plan in get_all_plans().items()
        )
    )


def _create_local_session(options: argparse.Namespace) -> SparkSession:
    if not options.small:
        return build_session()
    return build_session(
        "local[*]",
        {
            **SHORT_LOCAL_RUN_SETTINGS,
            "spark.sql.shuffle.partitions": str(os.cpu_count()),
        },
    )


def _print_counts(result: load.LoadResult) -> None:
    breed_count, image_count, box_count = result.counts
    print(
        f"Published version {result.version.number}: {breed_count} classes, {image_count} images, {box_count} boxes."
    )


def _print_changes(revision: history.Revision) -> None:
    print(f"From version {revision.before.number} to {revision.after.number}:")
    for table_name, action, count in sorted(
        revision.feed().groupBy("table_name", "action").count().collect()
    ):
        print(f"{table_name}: {count} {action}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boxledger")
    parser.add_argument(
        "--small",
        action="store_true",
        help="run on this machine, with settings for small data",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    ingest_parser = add_command(
        "ingest", _cmd_ingest, "lists_folder", "dataset_folder", "catalog"
    )
    ingest_parser.add_argument(
        "--keep-stored",
        action="store_true",
        help="load on top of what the catalog holds",
    )
    merge_parser = add_command("merge", _cmd_merge, "data_dir", "catalog")
    for load_parser in (ingest_parser, merge_parser):
        load_parser.add_argument(
            "--load-id",
            help="a name for the load; one that the catalog has seen is skipped",
        )
        load_parser.add_argument(
            "--policy", choices=load.POLICIES, default=load.LAST_WINS.name
        )
        load_parser.add_argument(
            "--replace-boxes",
            action="store_true",
            help="replace boxes that earlier loads read",
        )

    update_parser = add_command("update", _cmd_update, "data_dir", "catalog")
    update_parser.add_argument(
        "--policy", choices=load.POLICIES, default=load.LAST_WINS.name
    )
    update_parser.add_argument(
        "--dataset-folder",
        help="read annotations from this folder, not from annotation_files",
    )
    add_command("refresh", _cmd_refresh, "paths", "dataset_folder", "catalog")
    remove_parser = add_command("remove", _cmd_remove, "paths", "catalog")
    remove_parser.add_argument(
        "--cascade",
        action="store_true",
        help="remove the images' split rows and boxes too",
    )
    add_command("move", _cmd_move, "moves", "catalog")
    changes_parser = add_command("changes", _cmd_changes, "catalog")
    changes_parser.add_argument("since", type=int)
    changes_parser.add_argument(
        "--script", help="also write the changes as a SQL script into this folder"
    )
    add_command("summary", _cmd_summary, "catalog", "output")
    publish_parser = add_command("publish", _publish, "data_dir", "catalog", "database")
    publish_parser.add_argument(
        "--replace-view", action="store_true", help="replace a summary view that exists"
    )

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument("plan", choices=get_all_plans(), metavar="plan")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--output", help="where to save what the plan produces")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )

    add_command("sql", _cmd_sql, "catalog", "output").add_argument(
        "files", nargs="+", type=Path
    )
    add_command("plans", _cmd_plans)
    return parser


if __name__ == "__main__":
    sys.exit(main())
