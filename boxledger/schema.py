"""Schemas and constraints for the four catalog tables, and schemas for the raw inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

# Split label used in reports for images with no split row.
NO_SPLIT = "none"

# The `source` value for boxes parsed from annotation files.
ANNOTATION_SOURCE = "annotation"

SIZE_COLUMNS = ("width", "height")
CORNER_COLUMNS = ("xmin", "ymin", "xmax", "ymax")

_NUMBER = LongType()
_TEXT = StringType()


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and constraints of a catalog table.

    Parquet does not enforce constraints, so checks, loads and exports all derive them from this definition.

    Attributes:
        columns: column names and types; the first column is the primary key.
        optional: nullable columns.
        natural_keys: columns other than the primary key whose non-null values must be unique.
        parent: the table referenced by this table's foreign key, which has the same name as the parent's primary key.
        domains: allowed values per column.
        max_chars: maximum length in code points of each length-limited database column.
        lookups: columns other than the primary key that are commonly used for lookups.
    """

    name: str
    columns: Mapping[str, DataType]
    optional: tuple[str, ...] = ()
    natural_keys: tuple[str, ...] = ()
    parent: Table | None = None
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    max_chars: Mapping[str, int] = field(default_factory=dict)
    lookups: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def unique(self) -> tuple[str, ...]:
        return (self.key, *self.natural_keys)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.optional)

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, dtype, name in self.optional)
                for name, dtype in self.columns.items()
            ]
        )

    def is_text(self, column: str) -> bool:
        return self.columns[column] == _TEXT


BREEDS = Table(
    "breeds",
    {"breed_id": _NUMBER, "class_label": _NUMBER, "synset": _TEXT, "breed_name": _TEXT},
    optional=("class_label",),
    natural_keys=("class_label", "synset"),
    max_chars={"synset": 64, "breed_name": 255},
)

IMAGES = Table(
    "images",
    {
        "image_id": _NUMBER,
        "breed_id": _NUMBER,
        "relative_path": _TEXT,
        "file_name": _TEXT,
        "width": _NUMBER,
        "height": _NUMBER,
    },
    optional=("width", "height"),
    natural_keys=("relative_path",),
    parent=BREEDS,
    max_chars={"relative_path": 512, "file_name": 255},
    lookups=("breed_id",),
)

DATASET_SPLIT = Table(
    "dataset_split",
    {"image_id": _NUMBER, "split": _TEXT, "list_label": _NUMBER},
    optional=("list_label",),
    parent=IMAGES,
    domains={"split": SPLITS},
    lookups=("split",),
)

BOUNDING_BOXES = Table(
    "bounding_boxes",
    {
        "bbox_id": _NUMBER,
        "image_id": _NUMBER,
        **dict.fromkeys(CORNER_COLUMNS, _NUMBER),
        "source": _TEXT,
    },
    parent=IMAGES,
    max_chars={"source": 64},
    lookups=("image_id",),
)

# In dependency order: parent tables before child tables.
TABLES = (BREEDS, IMAGES, DATASET_SPLIT, BOUNDING_BOXES)

# Table names used in an unvalidated export from another site.
STAGED_NAMES = {
    BREEDS.name: "staged_breeds",
    IMAGES.name: "staged_images",
    DATASET_SPLIT.name: "staged_splits",
    BOUNDING_BOXES.name: "staged_boxes",
}

INPUT_SCHEMAS = {
    "annotation_files": "file_path STRING, class_folder STRING, xml_text STRING, modified_at TIMESTAMP_NTZ",
    "list_files": "volume_id BIGINT, file_name STRING, content BINARY",
    "list_entries": "shard_id BIGINT, split STRING, pos BIGINT, raw_path STRING, label BIGINT, listed_at TIMESTAMP_NTZ",
    "load_manifests": "shard_id BIGINT, manifest_json STRING",
}
