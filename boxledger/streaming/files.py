"""Streaming jobs over annotation files.

A stream cannot know in advance which spellings of the annotation folder name will appear, so `root_folder` specifies
one. As in `streaming.lists`, each `start_*` function has a `read_*` counterpart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxledger.functions.geometry import box_area
from boxledger.operators.annotation_files import (
    ROOT_FOLDERS,
    generate_candidate_paths,
    filter_files_under_root,
    has_problem,
    read_annotations,
)
from boxledger.operators.merge import keep_max_per_key, sum_per_key
from boxledger.sinks.path_index import PathIndex
from boxledger.sinks.versions import Draft
from boxledger.streaming.runner import (
    MergedTable,
    cached,
    start_stream,
    get_or_build_path_index,
)

_IMAGE_ANNOTATIONS_TABLE = MergedTable(
    "image_annotations", keep_max_per_key(["image_id"], by="-candidate_no")
)
_ARRIVALS_TABLE = MergedTable(
    "annotation_arrivals", sum_per_key(["modified_date", "class_folder"])
)


def start_annotation_load(
    annotation_files_df: DataFrame,
    images_df: DataFrame,
    output_path: str,
    root_folder: str = ROOT_FOLDERS[0],
    trigger_interval: str | None = None,
    index: PathIndex | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each image's size and boxes.

    A file with a higher-priority candidate path replaces an earlier match, even if the new file is broken. Each
    micro-batch looks up candidate images in `index`, the path index of `images_df` (see `get_or_build_path_index`).
    """
    index = index or get_or_build_path_index(images_df, output_path)

    def join_candidate_images(
        annotations_df: DataFrame, candidate_images_df: DataFrame
    ) -> DataFrame:
        candidate_paths_df = generate_candidate_paths(candidate_images_df).select(
            "image_id", "candidate_no", "annotation_path"
        )
        return annotations_df.join(candidate_paths_df, "annotation_path")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        with cached(read_annotations(batch_df)) as annotations_df:
            _IMAGE_ANNOTATIONS_TABLE.add(
                draft,
                join_candidate_images(annotations_df, index.near_files(annotations_df)),
            )

    files_df = filter_files_under_root(annotation_files_df, root_folder).select(
        "annotation_path", "xml_text"
    )
    return start_stream(
        files_df,
        output_path,
        process_batch,
        {
            _IMAGE_ANNOTATIONS_TABLE.name: join_candidate_images(
                read_annotations(files_df), images_df
            )
        },
        every=trigger_interval,
    )


def read_image_annotations(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the size, valid `boxes`, box count and total box area of each image that has an annotation file."""
    return _IMAGE_ANNOTATIONS_TABLE.read(spark, output_path).select(
        "image_id",
        "annotation_path",
        has_problem().alias("is_broken"),
        "width",
        "height",
        F.size("boxes").cast("long").alias("box_count"),
        F.aggregate("boxes", F.expr("0L"), lambda acc, box: acc + box_area(box)).alias(
            "box_area_sum"
        ),
        "boxes",
    )


def start_annotation_arrivals(
    annotation_files_df: DataFrame,
    output_path: str,
    root_folder: str = ROOT_FOLDERS[0],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that counts files, broken files and valid boxes per day and class folder.

    Late-arriving files are counted under their modification date.
    """

    def compute_file_metrics(files_df: DataFrame) -> DataFrame:
        return read_annotations(files_df).select(
            F.col("modified_at").cast("date").alias("modified_date"),
            F.coalesce("class_folder", F.lit("")).alias("class_folder"),
            F.lit(1).cast("long").alias("file_count"),
            has_problem().cast("long").alias("broken_count"),
            F.size("boxes").cast("long").alias("box_count"),
        )

    files_df = filter_files_under_root(annotation_files_df, root_folder).select(
        "modified_at", "class_folder", "xml_text"
    )
    return _ARRIVALS_TABLE.start(
        files_df, output_path, compute_file_metrics, every=trigger_interval
    )


def read_annotation_arrivals(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the current counts per day and class folder."""
    return _ARRIVALS_TABLE.read(spark, output_path)
