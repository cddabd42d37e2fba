"""Regex fast path for plain documents, the standard output of annotation tools: a size followed by objects.

XML parsing dominates load time, and regex matching is several times faster. The pattern accepts only well-formed
documents in which every `width`, `height` and corner element is one the parser would read, so their values can be
extracted by tag name. All other documents, well-formed or not, fall back to the XML parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxledger.schema import CORNER_COLUMNS, SIZE_COLUMNS

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
# Printable characters other than `<`, `>` and `&`. Explicit ranges are three times faster than a negated class.
_TEXT_PATTERN = r"[?-~'-; -%=\xA0-\x{D7FF}]*"
_NUMBER_PATTERN = (
    rf"{_WHITESPACE_PATTERN}[+-]?\d{{1,18}}(?:\.\d*)?{_WHITESPACE_PATTERN}"
)
_EXTRACTED_TAGS_PATTERN = "|".join(
    ("size", "object", "bndbox", *SIZE_COLUMNS, *CORNER_COLUMNS)
)


def _element(name: str, *content: str) -> str:
    return (
        f"<{name}>{_WHITESPACE_PATTERN}{''.join(content)}</{name}>{_WHITESPACE_PATTERN}"
    )


def _numeric_elements_pattern(names: tuple[str, ...]) -> str:
    return "".join(
        f"<{name}>{_NUMBER_PATTERN}</{name}>{_WHITESPACE_PATTERN}" for name in names
    )


def _ignored_elements_pattern(group: str, depth: int) -> str:
    """Build a regex for any number of ignored elements, nested up to `depth` levels, capturing the tag as `group`."""
    content = (
        f"(?>{_TEXT_PATTERN}(?=</)|{_WHITESPACE_PATTERN}{_ignored_elements_pattern(group + 'Child', depth - 1)})"
        if depth > 1
        else _TEXT_PATTERN
    )
    return rf"(?:<(?!(?:{_EXTRACTED_TAGS_PATTERN})>)(?<{group}>[a-z_]+)>{content}</\k<{group}>>{_WHITESPACE_PATTERN})*+"


_PLAIN_DOCUMENT_PATTERN = (
    rf'\A(?:<\?xml version="1\.0"(?: encoding="(?i:utf-8)")? ?\?>)?+{_WHITESPACE_PATTERN}'
    + _element(
        "annotation",
        _ignored_elements_pattern("beforeSize", 2),
        f"(?:{_element('size', _numeric_elements_pattern(SIZE_COLUMNS), _ignored_elements_pattern('inSize', 1))})?+",
        _ignored_elements_pattern("afterSize", 2),
        f"(?:{_element('object', _ignored_elements_pattern('inObject', 1), _element('bndbox', _numeric_elements_pattern(CORNER_COLUMNS)))})*+",
    )
    + r"\z"
)


def is_plain_document(xml: Column) -> Column:
    return xml.rlike(_PLAIN_DOCUMENT_PATTERN)


def plain_content(xml: Column) -> Column:
    """Fast path for `documents.extract_annotation`. The input must satisfy `is_plain_document`."""

    def extract_numbers(name: str) -> Column:
        return (
            F.regexp_extract_all(xml, F.lit(rf"<{name}>\s*+([+-]?\d++)"))
            .cast("array<bigint>")
            .alias(name)
        )

    size = F.get(F.arrays_zip(*map(extract_numbers, SIZE_COLUMNS)), 0)
    return F.struct(
        size.alias("size"),
        _zip_corners_into_boxes(
            {name: extract_numbers(name) for name in CORNER_COLUMNS}
        ).alias("boxes"),
    )


def plain_box_texts(xml: Column) -> Column:
    """Fast path for `documents.extract_raw_boxes`. The input must satisfy `is_plain_document`."""
    patterns = {f"{name}_text": rf"<{name}>\s*+([^<\s]++)" for name in CORNER_COLUMNS}
    return _zip_corners_into_boxes(
        {
            name: F.regexp_extract_all(xml, F.lit(pattern))
            for name, pattern in patterns.items()
        }
    )


def plain_object_names(xml: Column) -> Column:
    """Fast path for `documents.extract_object_names`. Requires `is_plain_document`, so each name precedes its box."""
    names = F.regexp_extract_all(
        xml, F.lit(r"(?s)<object>.*?(?:<name>([^<]*+)|<bndbox>)")
    )
    return F.transform(names, lambda name: F.trim(name))


def _zip_corners_into_boxes(corners: dict[str, Column]) -> Column:
    def add_object_no(box: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("object_no"), *(box[name].alias(name) for name in corners)
        )

    return F.transform(
        F.arrays_zip(*(values.alias(name) for name, values in corners.items())),
        add_object_no,
    )
