"""Column expressions for parsing XML annotation documents.

    <annotation>
      <size><width>100</width><height>80</height></size>
      <object>
        <name>toy_terrier</name>
        <bndbox><xmin>0</xmin><ymin>0</ymin><xmax>9</xmax><ymax>9</ymax></bndbox>
      </object>
    </annotation>

The root element may have any name. Only direct children are read, and only the first of any repeated element, except
that every `object` is read. Each public function returns null unless the input is exactly one well-formed document.

Typical documents take a regex fast path in the JVM (see `plain_documents`). All others are sent in Arrow batches to a
conforming XML parser. Spark's `from_xml` does not conform: it ignores content after the root element, rejects internal
entities, and doesn't distinguish escaped markup from child elements. External entities are never fetched.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from boxledger.functions.numbers import parse_truncated_long
from boxledger.functions.plain_documents import (
    is_plain_document,
    plain_box_texts,
    plain_content,
    plain_object_names,
)
from boxledger.schema import CORNER_COLUMNS, SIZE_COLUMNS
from boxledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_RAW_BOX_TYPE = pa.struct(
    {"object_no": pa.int32(), **dict.fromkeys(CORNER_COLUMNS, pa.string())}
)
_RAW_ANNOTATION_TYPE = pa.struct(
    {
        "is_whole": pa.bool_(),
        **dict.fromkeys(SIZE_COLUMNS, pa.string()),
        "names": pa.list_(pa.string()),
        "boxes": pa.list_(_RAW_BOX_TYPE),
    }
)


def extract_annotation(xml: Column) -> Column:
    """Extract a document's numeric values as a struct of `size` and `boxes`.

    `size` has `width` and `height`, and is null if either is missing or empty. `boxes` has `object_no` and the corners
    of every object with a box, in document order. Missing corners default to 0, and non-numeric values become null.
    """
    return _extract_with_fallback(xml, plain_content, _cast_annotation)


def extract_annotation_with_parser(xml: Column) -> Column:
    """Return the same result as `extract_annotation`, bypassing the fast path for plain documents."""
    return _cast_annotation(_parse_xml_column(xml))


def extract_raw_boxes(xml: Column) -> Column:
    """Extract `object_no` and each trimmed `<corner>_text` for every object with a box. Missing corners are null."""
    to_trimmed_boxes = partial(
        _convert_boxes, read_corner=lambda text, name: _trim(text).alias(f"{name}_text")
    )
    return _extract_with_fallback(xml, plain_box_texts, to_trimmed_boxes)


def extract_object_names(xml: Column) -> Column:
    """Extract each object's trimmed name, or an empty string if it has none."""
    return _extract_with_fallback(
        xml, plain_object_names, lambda texts: F.transform(texts["names"], _trim)
    )


def _extract_with_fallback(
    xml: Column,
    fast_path: Callable[[Column], Column],
    fallback: Callable[[Column], Column],
) -> Column:
    """Apply `fast_path` to plain documents, and `fallback` to the XML parser's output for all others."""
    parsed = _parse_xml_column(F.when(~is_plain_document(xml), xml))
    return F.when(parsed.isNotNull(), fallback(parsed)).when(
        xml.isNotNull(), fast_path(xml)
    )


def _cast_annotation(texts: Column) -> Column:
    size = F.struct(
        *(
            parse_truncated_long(texts[dimension]).alias(dimension)
            for dimension in SIZE_COLUMNS
        )
    )
    has_size = (texts["width"] != "") & (texts["height"] != "")
    boxes = _convert_boxes(
        texts,
        lambda text, name: parse_truncated_long(F.coalesce(text, F.lit("0"))).alias(
            name
        ),
    )
    return F.when(
        texts["is_whole"],
        F.struct(F.when(has_size, size).alias("size"), boxes.alias("boxes")),
    )


def _convert_boxes(
    texts: Column, read_corner: Callable[[Column, str], Column]
) -> Column:
    def convert_box(box: Column) -> Column:
        return F.struct(
            box["object_no"].alias("object_no"),
            *(read_corner(box[name], name) for name in CORNER_COLUMNS),
        )

    return F.transform(texts["boxes"], convert_box)


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def _parse_xml_column(xml: Column) -> Column:
    """Parse `xml` into a `_RAW_ANNOTATION_TYPE` struct of raw element text. Null input returns null."""
    return F.arrow_udf(_parse_batch, from_arrow_type(_RAW_ANNOTATION_TYPE))(
        xml.cast("binary")
    )


def _parse_batch(documents: pa.Array) -> pa.Array:
    return pa.array(
        [
            None if document is None else _parse_document(document)
            for document in documents.to_pylist()
        ],
        _RAW_ANNOTATION_TYPE,
    )


def _parse_document(document: bytes) -> tuple:
    try:
        root = ElementTree.fromstring(document.decode())
    except (ElementTree.ParseError, UnicodeDecodeError):
        return False, None, None, None, None
    size = root.find("size")
    objects = root.findall("object")
    boxes = (
        (object_no, *map(box.findtext, CORNER_COLUMNS))
        for object_no, obj in enumerate(objects, start=1)
        if (box := obj.find("bndbox")) is not None
    )
    dimensions = (
        None if size is None else size.findtext(dimension) for dimension in SIZE_COLUMNS
    )
    return True, *dimensions, [obj.findtext("name", "") for obj in objects], list(boxes)
