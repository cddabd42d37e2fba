"""Read folder trees as the `annotation_files` and `list_files` tables.

Spark's `binaryFile` source skips empty files and names that start with a dot or underscore, all of which matter to a
load, and it holds the whole listing in one process. Here, tasks list the tree breadth-first, and the paths are then
repartitioned evenly for reading, so large folders don't cause skew. Locations are local paths or URIs supported by
`pyarrow.fs`.

Listings on a mounted file system are paginated, so task memory doesn't grow with folder size. For other file systems,
`pyarrow.fs` can only return a folder's full listing.
"""

from __future__ import annotations

import codecs
import errno
import os
import re
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.frames import get_shuffle_partitions, union_all
from boxledger.functions.paths import annotation_candidates, extract_file_name
from boxledger.operators.annotation_files import ROOT_FOLDERS
from boxledger.operators.ordering import number_rows
from boxledger.session import register_pickle_by_value
from boxledger.workspace import materialize_with_count, materialize_with_metrics

register_pickle_by_value(__name__)

LISTING_PAGE_SIZE = 10_000

_FOLDERS_PER_TASK = 16
_LISTS_PER_TASK = 16
_DOCUMENTS_PER_TASK = 2000
_XML_ENCODING_PATTERN = re.compile(rb"""<\?xml[^>]*\sencoding\s*=\s*["']([\w.-]+)""")


def read_annotation_tree(
    spark: SparkSession, dataset_folder: str, root_folders: Sequence[str] = ROOT_FOLDERS
) -> DataFrame:
    """Read every file under a dataset's `root_folders` as (file_path, class_folder, xml_text, modified_at).

    Other top-level folders, such as the image folder, are not listed. A file is opened only if `xml_text` is used.
    """
    base_path = _to_absolute_path(dataset_folder)
    files_df, file_count = _list_files_recursively(spark, base_path, root_folders)
    return _repartition_paths(files_df, file_count, _DOCUMENTS_PER_TASK).select(
        "file_path",
        F.nullif(
            F.regexp_extract("file_path", r"\A[^/]*/([^/]*)/", 1), F.lit("")
        ).alias("class_folder"),
        _xml_text_column(base_path, "file_path"),
        _modified_at_column(base_path),
    )


def resolve_annotation_paths(paths_df: DataFrame, root_folder: str) -> DataFrame:
    """Add the first candidate `annotation_path` that is a file under `root_folder`, dropping rows that have none.

    Candidates are derived from `relative_path` and are not normalized: a path with an empty, `.` or `..` segment
    never matches.
    """
    base_path = _to_absolute_path(root_folder)

    def resolve_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(base_path)

        def is_file(path: str) -> bool:
            if "\0" in path or {"", ".", ".."} & set(path.split("/")):
                return False
            try:
                return filesystem.get_file_info(f"{root}/{path}").is_file
            except OSError as error:
                if error.errno != errno.ENAMETOOLONG:
                    raise
                return False

        for batch in batches:
            resolved_paths = pa.array(
                (
                    next(filter(is_file, candidates), None)
                    for candidates in batch["names"].to_pylist()
                ),
                pa.string(),
            )
            yield batch.drop_columns("names").append_column(
                "annotation_path", resolved_paths
            ).filter(resolved_paths.is_valid())

    repartitioned_df = _repartition_paths(
        *materialize_with_count(paths_df), _DOCUMENTS_PER_TASK, "relative_path"
    )
    candidates_df = repartitioned_df.select(
        *paths_df.columns, annotation_candidates("relative_path").alias("names")
    )
    return candidates_df.mapInArrow(
        resolve_candidates,
        candidates_df.selectExpr(
            "* EXCEPT (names)", "string(NULL) AS annotation_path"
        ).schema,
    )


def read_documents(paths_df: DataFrame, path_count: int, root_folder: str) -> DataFrame:
    """Read each distinct file under `root_folder` in `paths_df` as (annotation_path, xml_text).

    `path_count` determines the number of tasks.
    """
    repartitioned_df = _repartition_paths(
        paths_df.distinct(), path_count, _DOCUMENTS_PER_TASK, "annotation_path"
    )
    return repartitioned_df.select(
        "annotation_path",
        _xml_text_column(_to_absolute_path(root_folder), "annotation_path"),
    )


def contains_any_file(folder: str) -> bool:
    """Return whether a folder or any of its subfolders contains a file, stopping at the first match."""
    filesystem, root = fs.FileSystem.from_uri(_to_absolute_path(folder))

    def has_file(path: str) -> bool:
        return any(
            is_file or has_file(f"{path}/{name}")
            for name, is_file in _iter_folder_entries(filesystem, path)
        )

    return has_file(root)


def iter_listing_pages(
    base_path: str, folder: str, page_rows: int = LISTING_PAGE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield pages of (file_path, is_file) for the direct children of `folder`, with paths relative to `base_path`."""
    filesystem, root = fs.FileSystem.from_uri(base_path)
    prefix = f"{folder}/" if folder else ""
    for page in batched(
        _iter_folder_entries(filesystem, f"{root}/{folder}"), page_rows
    ):
        names, is_file_flags = zip(*page)
        yield pa.record_batch(
            {"file_path": [prefix + name for name in names], "is_file": is_file_flags}
        )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(_to_absolute_path(location))
    return filesystem.open_input_file(path)


def read_list_folder(
    spark: SparkSession, lists_folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Recursively read every file in a lists folder as (volume_id, file_name, content).

    Each folder that contains files is a volume. Volumes are numbered from 1 in natural sort order of folder name,
    so `part9` comes before `part10`. If `max_bytes` is set, larger files are not read and have null content; the
    extra columns `location` and `modified_at` identify them instead.
    """
    base_path = _to_absolute_path(lists_folder)

    def read_contents_per_row(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, content in enumerate(
                _read_file_contents(base_path, batch["file_path"], max_bytes)
            ):
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([content], pa.binary())
                )

    files_df, file_count = _list_files_recursively(spark, base_path, [""])
    files_df = files_df.withColumn(
        "folder", F.regexp_replace("file_path", r"/?[^/]*+\z", "")
    )
    natural_sort_key = F.regexp_replace(
        F.regexp_replace("folder", r"\d+", "0" * 20 + "$0"), r"0*(\d{20,})", "$1"
    )
    volumes_df = number_rows(
        files_df.select("folder").distinct(), [natural_sort_key, "folder"], "volume_id"
    )
    repartitioned_df = _repartition_paths(
        files_df.join(volumes_df, "folder").select("volume_id", "file_path"),
        file_count,
        _LISTS_PER_TASK,
    )
    contents_df = repartitioned_df.mapInArrow(
        read_contents_per_row, "volume_id BIGINT, file_path STRING, content BINARY"
    )
    # URL-encode the path in a URI, where a literal percent sign would start an escape sequence.
    path_col = (
        F.col("file_path")
        if os.path.isabs(base_path)
        else F.replace(F.url_encode("file_path"), F.lit("+"), F.lit("%20"))
    )
    extra_cols = (
        ()
        if max_bytes is None
        else (
            F.concat(F.lit(f"{base_path}/"), path_col).alias("location"),
            _modified_at_column(base_path),
        )
    )
    return contents_df.select(
        "volume_id",
        extract_file_name("file_path").alias("file_name"),
        "content",
        *extra_cols,
    )


def _list_files_recursively(
    spark: SparkSession, base_path: str, start_folders: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the `file_path` of every file under `start_folders`, relative to `base_path`, and the file count."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            value.as_py() for batch in batches for value in batch["file_path"]
        ):
            yield from iter_listing_pages(base_path, folder)

    folders_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(start_folders))).alias("file_path")
    )
    folder_count = len(start_folders)
    file_count = 0
    level_dfs = []
    while folder_count:
        repartitioned_df = _repartition_paths(
            folders_df, folder_count, _FOLDERS_PER_TASK
        )
        children_df, metrics = materialize_with_metrics(
            repartitioned_df.mapInArrow(
                list_children, "file_path STRING, is_file BOOLEAN"
            ),
            folders=F.count_if(~F.col("is_file")),
            files=F.count_if("is_file"),
        )
        level_dfs.append(children_df.where("is_file").drop("is_file"))
        folders_df = children_df.where("NOT is_file").select("file_path")
        folder_count = metrics["folders"]
        file_count = file_count + metrics["files"]
    return union_all(level_dfs), file_count


def _iter_folder_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield (name, is_file) for each file and subfolder of `folder`, or nothing if it does not exist."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        file_infos = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        supported_types = (fs.FileType.File, fs.FileType.Directory)
        yield from (
            (info.base_name, info.is_file)
            for info in file_infos
            if info.type in supported_types
        )
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            yield from (
                (entry.name, entry.is_file())
                for entry in entries
                if entry.is_file() or entry.is_dir()
            )


def _repartition_paths(
    paths_df: DataFrame,
    path_count: int,
    paths_per_task: int,
    partition_key: str = "file_path",
) -> DataFrame:
    """Repartition to about `paths_per_task` paths per task.

    The task count is capped at the shuffle partition count, then raised to the default parallelism if there are
    enough paths.
    """
    spark = paths_df.sparkSession
    num_tasks = max(
        min(path_count // paths_per_task, get_shuffle_partitions(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return paths_df.repartition(max(min(num_tasks, path_count), 1), partition_key)


def _xml_text_column(base_path: str, path_col: str) -> Column:
    read_text_udf = F.arrow_udf(
        lambda paths: pa.array(
            map(_decode_xml, _read_file_contents(base_path, paths)), pa.string()
        ),
        "string",
    )
    return read_text_udf(path_col).alias("xml_text")


def _modified_at_column(base_path: str) -> Column:
    """Build the `modified_at` column. Times are fetched after repartitioning, not by the task that lists the folder."""

    def get_modification_times(paths: pa.Array) -> pa.Array:
        filesystem, root = fs.FileSystem.from_uri(base_path)
        file_infos = filesystem.get_file_info(
            [f"{root}/{path}" for path in paths.to_pylist()]
        )
        return pa.array(
            [(info.mtime_ns or 0) // 1000 for info in file_infos], pa.timestamp("us")
        )

    return F.arrow_udf(get_modification_times, "timestamp_ntz")("file_path").alias(
        "modified_at"
    )


def _read_file_contents(
    base_path: str, paths: pa.Array, max_bytes: int | None = None
) -> Iterator[bytes | None]:
    filesystem, root = fs.FileSystem.from_uri(base_path)
    for path in paths.to_pylist():
        with filesystem.open_input_file(f"{root}/{path}") as file:
            yield file.read() if max_bytes is None or file.size() <= max_bytes else None


def _decode_xml(content: bytes) -> str:
    """Decode XML using its byte-order mark or declared encoding, defaulting to UTF-8.

    Undecodable bytes are replaced with NUL, which XML forbids, so the document is reported as malformed.
    """
    encoding_match = _XML_ENCODING_PATTERN.match(content)
    is_utf16 = content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    try:
        return content.decode(
            "utf-16"
            if is_utf16
            else encoding_match[1].decode() if encoding_match else "utf-8"
        )
    except (UnicodeError, LookupError):
        return content.decode("ascii", "replace").replace(
            "\N{REPLACEMENT CHARACTER}", "\0"
        )


def _to_absolute_path(location: str) -> str:
    location = str(location)
    return (
        location.rstrip("/")
        if re.match(r"\w\w+:/", location)
        else os.path.abspath(location)
    )
