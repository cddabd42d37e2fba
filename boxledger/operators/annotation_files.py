"""Locate and parse annotation files, and match them to images.

Documents are parsed in the tasks that scan them, so only the extracted values are shuffled, not the raw XML.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import lru_cache, reduce
from operator import or_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxledger.frames import (
    has_rows,
    disable_broadcast,
    ensure_min_partitions,
    union_all,
)
from boxledger.functions.documents import extract_raw_boxes, extract_annotation
from boxledger.functions.geometry import box_area, corner_columns, is_valid_box
from boxledger.functions.paths import (
    annotation_candidates,
    strip_suffix,
    strip_annotation_suffixes,
)
from boxledger.schema import SIZE_COLUMNS
from boxledger.workspace import transfer_materialized, materialize_with_metrics

_log = logging.getLogger(__name__)

# Accepted names of the annotation root folder, in the lookup order used by each load type.
ROOT_FOLDERS = ("annotation", "annotations", "Annotation", "Annotations")
CAPITAL_FIRST_ROOT_FOLDERS = ("Annotation", "annotation", "Annotations", "annotations")

MALFORMED_XML = "malformed_xml"
BAD_COORDINATE = "bad_coordinate"
BAD_SIZE = "bad_size"

# These problems make the entire file unusable.
FATAL_PROBLEMS = (MALFORMED_XML, BAD_COORDINATE)


def has_problem(problems: Sequence[str] = FATAL_PROBLEMS) -> Column:
    """Return whether the row's `problem` is one of `problems`. The result is never null."""
    return F.coalesce(F.col("problem").isin(*problems), F.lit(False))


def find_root(
    annotation_files: DataFrame, root_folders: Sequence[str] = ROOT_FOLDERS
) -> str | None:
    """Return the first of `root_folders` that is any file's top-level folder. Scans only paths, until one matches."""
    for folder in root_folders:
        if has_rows(filter_files_under_root(annotation_files, folder)):
            return folder
    _log.warning(
        "There is no annotation folder; expected one of %s.", ", ".join(root_folders)
    )
    return None


def filter_files_under_root(annotation_files: DataFrame, root: str | None) -> DataFrame:
    """Return files under `root` (none if it is None), replacing `file_path` with a root-relative `annotation_path`."""
    prefix = f"{root}/"
    root_files = annotation_files.where(
        F.col("file_path").startswith(prefix) if root else F.lit(False)
    )
    return root_files.withColumn(
        "annotation_path", F.substr("file_path", F.lit(len(prefix) + 1))
    ).drop("file_path")


def select_annotation_root_files(
    annotation_files: DataFrame, root_folders: Sequence[str] = ROOT_FOLDERS
) -> DataFrame:
    """Detect the annotation root and return the files under it, with the root's name in `root_folder`."""
    root = find_root(annotation_files, root_folders)
    return filter_files_under_root(annotation_files, root).withColumn(
        "root_folder", F.lit(root).cast("string")
    )


def read_annotations(files: DataFrame) -> DataFrame:
    """Parse each file's `xml_text` and replace it with the columns needed for loading.

    `problem` is null or the first that applies of `malformed_xml`, `bad_coordinate` and `bad_size`. `width` and
    `height` are set if the file has a size and no problem. `boxes` holds the valid boxes in document order, and is
    empty if the file has a fatal problem.
    """
    return parse_without_repartition(ensure_min_partitions(files))


def parse_without_repartition(files: DataFrame) -> DataFrame:
    """Parse like `read_annotations`, but keep the existing partitions, however few there are."""
    passthrough_columns = (name for name in files.columns if name != "xml_text")
    return files.select(
        *passthrough_columns, _get_annotation_columns(files.sparkSession.sparkContext)
    )


def box_texts(files: DataFrame) -> DataFrame:
    """Return the raw, trimmed corner strings of every object in every well-formed file."""
    documents = ensure_min_partitions(files.select("annotation_path", "xml_text"))
    return documents.select(
        "annotation_path", F.inline(extract_raw_boxes(F.col("xml_text")))
    )


def extract_valid_boxes(files: DataFrame) -> DataFrame:
    """Return one row per valid box, with its `area`, skipping files with fatal problems."""
    parsed = read_annotations(files.select("annotation_path", "xml_text"))
    return parsed.select("annotation_path", F.inline("boxes")).withColumn(
        "area", box_area()
    )


def sizes(files: DataFrame) -> DataFrame:
    """Return each well-formed file's size and its `status` (`ok`, `absent` or `bad`), regardless of box validity."""

    def validate_size(annotation: Column) -> Column:
        size = annotation["size"]
        is_invalid = _is_bad_size(annotation["size"])
        status = F.when(size.isNull(), "absent").when(is_invalid, "bad").otherwise("ok")
        dimensions = (F.when(~is_invalid, size[dim]).alias(dim) for dim in SIZE_COLUMNS)
        return F.struct(
            F.when(annotation.isNotNull(), status).alias("status"), *dimensions
        )

    documents = ensure_min_partitions(files.select("annotation_path", "xml_text"))
    return documents.select(
        "annotation_path", _extract_xml_fields(validate_size)
    ).where("status IS NOT NULL")


def generate_candidate_paths(images: DataFrame) -> DataFrame:
    """Explode each image into its four candidate `annotation_path` values, ranked by the 1-based `candidate_no`."""
    candidates = F.posexplode(annotation_candidates("relative_path")).alias(
        "candidate_no", "annotation_path"
    )
    return images.select("*", candidates).withColumn(
        "candidate_no", F.col("candidate_no") + 1
    )


def match_files(
    images: DataFrame, files: DataFrame, key_columns: Sequence[str] = ("image_id",)
) -> DataFrame:
    """Join each image to its first candidate path that exists in `files`, regardless of the file's contents.

    The result has `key_columns`, `candidate_no` and all columns of `files`. Images without a file are dropped.
    """
    matches = (
        generate_candidate_paths(images)
        .select(*key_columns, "candidate_no", "annotation_path")
        .join(files, "annotation_path")
    )
    rank = F.row_number().over(Window.partitionBy(*key_columns).orderBy("candidate_no"))
    return (
        matches.withColumn("rank", rank)
        .where("rank = 1")
        .select(*key_columns, "candidate_no", *files.columns)
    )


def resolve_annotation_files(
    images: DataFrame, files: DataFrame
) -> tuple[DataFrame, int]:
    """Match each distinct relative_path like `match_files`, and return the materialized matches and their count.

    The result has all columns of both inputs. Images are shuffled once, to join with files named after their stem.
    Only unmatched images are shuffled again, to join with files named after their full path.
    """
    path = F.col("relative_path")
    file_name = strip_annotation_suffixes("annotation_path")
    match_count = F.count("candidate_no")
    by_stem, stem_metrics = materialize_with_metrics(
        _join_best_candidate(images.where(path.isNotNull()), strip_suffix(path), files),
        found=match_count,
    )
    materialized = [by_stem]
    count = stem_metrics["found"]
    unmatched = by_stem.where("candidate_no IS NULL").select(images.columns)
    if has_rows(unmatched):
        files_with_suffix = files.where(strip_suffix(file_name) != file_name)
        by_path, path_metrics = materialize_with_metrics(
            _join_best_candidate(unmatched, path, files_with_suffix), found=match_count
        )
        materialized = [by_stem, by_path]
        count = count + path_metrics["found"]
    annotation_path = F.get(annotation_candidates(path), F.col("candidate_no") - 1)
    matches = (
        union_all(materialized)
        .where("candidate_no IS NOT NULL")
        .withColumn("annotation_path", annotation_path)
    )
    return transfer_materialized(matches, *materialized), count


def _join_best_candidate(
    images: DataFrame, name: Column, files: DataFrame
) -> DataFrame:
    """Left join each path to its best file called `name`, with or without `.xml`; `candidate_no` is null if unmatched.

    The name hash only co-locates rows. Matches are confirmed on the paths and ranked within the same partition.
    """
    name_hash = F.xxhash64(strip_annotation_suffixes(name))
    candidate_no = F.array_position(
        annotation_candidates("relative_path"), F.col("annotation_path")
    ).cast("int")
    hash_matches = name_hash == F.xxhash64(strip_annotation_suffixes("annotation_path"))
    # Hashes don't compress, so add the column only after the shuffle.
    joined = images.join(
        disable_broadcast(files), hash_matches & (candidate_no > 0), "left"
    ).withColumn("name_hash", name_hash)
    rank = F.row_number().over(
        Window.partitionBy("name_hash", "relative_path").orderBy("candidate_no")
    )
    ranked = joined.withColumn("candidate_no", candidate_no).withColumn("rank", rank)
    return ranked.where("rank = 1").drop("name_hash", "annotation_path", "rank")


@lru_cache(maxsize=1)
def _get_annotation_columns(context: SparkContext) -> Column:
    """Return the parsing expression, cached per context as it is slow to build and its parser is context-bound."""

    def validate_annotation(annotation: Column) -> Column:
        has_bad_corner = F.exists(
            annotation["boxes"],
            lambda box: reduce(or_, map(F.isnull, corner_columns(box))),
        )
        fatal_problem = F.when(annotation.isNull(), MALFORMED_XML).when(
            has_bad_corner, BAD_COORDINATE
        )
        problem = fatal_problem.when(_is_bad_size(annotation["size"]), BAD_SIZE)
        return F.struct(
            problem.alias("problem"),
            *(
                F.when(problem.isNull(), annotation["size"][dim]).alias(dim)
                for dim in SIZE_COLUMNS
            ),
            F.when(fatal_problem.isNull(), F.filter(annotation["boxes"], is_valid_box))
            .otherwise(F.array())
            .alias("boxes"),
        )

    return _extract_xml_fields(validate_annotation)


def _extract_xml_fields(build_fields: Callable[[Column], Column]) -> Column:
    """Parse each row's XML once and return the fields that `build_fields` derives from it.

    A single-row generator is used because the optimizer would copy an ordinary column expression into every filter
    that references it.
    """
    return F.inline(
        F.transform(F.array(extract_annotation(F.col("xml_text"))), build_fields)
    )


def _is_bad_size(size: Column) -> Column:
    return size.isNotNull() & (size["width"].isNull() | size["height"].isNull())
