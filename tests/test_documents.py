"""Tests that compare annotation parsing with the standard library's XML parser. The corrupt documents are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from boxledger.functions.documents import (
    extract_annotation,
    extract_object_names,
    extract_annotation_with_parser,
)
from boxledger.functions.plain_documents import is_plain_document
from boxledger.operators.annotation_files import box_texts, read_annotations, sizes
from tests.support.awkward import EDGE_CASE_DOCUMENTS, EDGE_CASE_NUMBERS
from tests.support.inputs import make_annotation_xml
from tests.support.models import XML_WHITESPACE, ReferenceDocument
from tests.support.tables import assert_same_rows, make_df

BASE_DOCUMENT = make_annotation_xml(
    (100, 80), (0, 0, 10, 10), (5.9, 5, 25.2, 15)
).replace("<size>", "<a>b</a><c>\n<d>e</d></c><size>")

MARKUP_AS_TEXT = [
    "9&lt;/x",
    "<![CDATA[9</x>]]>",
    "<![CDATA[<i>pug</i>]]>",
    "9&#60;b/>",
    "<b/>9",
    "9<b>&lt;/</b>",
]
ENTITY_DECLARATIONS = [
    *(
        '<!ENTITY n "9">',
        '<!ENTITY m "1"><!ENTITY n "&m;&#50;">',
        '<!ENTITY n "7<b/>">',
        '<!ENTITY other "9">',
    ),
    *('<!ENTITY n "&n;">', '<!ENTITY n SYSTEM "file:///proc/self/oom_score">'),
]

UNUSUAL_DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *(make_annotation_xml((text, 5), (0, 0, 9, 9)) for text in EDGE_CASE_NUMBERS),
    *(
        make_annotation_xml((0, 0), None, (text, 0, 90, 9), (1.2, 0, 1.9, 9))
        for text in EDGE_CASE_NUMBERS
    ),
    *(
        prefix + BASE_DOCUMENT
        for prefix in (
            "\N{BOM}",
            '<?xml version="1.0"?>',
            ' <?xml version="1.0"?>',
            "<!DOCTYPE a>",
            "x",
        )
    ),
    *(
        BASE_DOCUMENT + suffix
        for suffix in (
            "x",
            "<a/>",
            "<!-- </b> -->",
            "<!-- cut",
            "<?done?>",
            "</annotation>",
            "\0",
            "<?xml ?>",
        )
    ),
    *(
        "<a/><a/>",
        "<a/>x",
        "<?xml version='1.0'?><!-- c --><a b='c'/> ",
        "<a>text</a>",
        "<a b='1' b='2'/>",
    ),
    "<a><size/><size><width>1</width><height>1</height></size></a>",
    "<a><size><height>2</height><width>1</width><width>x</width></size></a>",
    "<object><object>text<bndbox> </bndbox></object><object><object><bndbox/></object></object></object>",
    "<a><object><bndbox><xmax>1<!-- c -->2</xmax><ymax>&#51;<b>4</b>5</ymax><xmax>x</xmax></bndbox></object></a>",
    *(
        make_annotation_xml((text, 5), (0, 0, text, 9), name=text)
        for text in MARKUP_AS_TEXT
    ),
    *(make_annotation_xml((5, 5), (0, 0, text, 9)) for text in MARKUP_AS_TEXT),
    *(make_annotation_xml((text, 5), (0, 0, 9, 9)) for text in MARKUP_AS_TEXT),
    *(
        f"<!DOCTYPE a [{entities}]>"
        + make_annotation_xml(("&n;", 5), (0, 0, "&n;", 9), name="&n;")
        for entities in ENTITY_DECLARATIONS
    ),
    *(
        "<a><end_of_annotation_document/></a>junk",
        "<a><end_of_annotation_document/></a><a></a>",
        "<x:a/>",
    ),
    BASE_DOCUMENT.replace("<name>", "<xmin>3</xmin><name>"),
    BASE_DOCUMENT.replace("<d>e</d>", "<width>7</width>"),
    BASE_DOCUMENT.replace("<a>b</a>", f"<a>{'long remark ' * 20_000}</a>"),
    make_annotation_xml((1, 1), *[(0, 0, 2, 2)] * 5000),
]


def generate_mutated_documents(count: int) -> list[str]:
    """Generate variants of `BASE_DOCUMENT` with a span deleted, duplicated or replaced by an XML-significant token."""
    rng = random.Random(1)
    tokens = [
        *"<>&/ \n1.-+e]\x01",
        "",
        "]]>",
        "&amp;",
        "<b/>",
        "<b></b>",
        "<!-- -->",
        "<size></size>",
        "<object/>",
    ]
    tag_offsets = [
        index for index, character in enumerate(BASE_DOCUMENT) if character == "<"
    ]
    documents = []
    for _ in range(count):
        start, end = sorted(rng.choices(tag_offsets, k=2))
        offset = rng.randrange(len(BASE_DOCUMENT))
        replaced = (
            BASE_DOCUMENT[:offset]
            + rng.choice(tokens)
            + BASE_DOCUMENT[offset + rng.randrange(3) :]
        )
        documents += [
            BASE_DOCUMENT[:start] + BASE_DOCUMENT[end:],
            BASE_DOCUMENT[:end] + BASE_DOCUMENT[start:],
            replaced,
        ]
    return documents


XML_BY_NAME = {
    str(index): text
    for index, text in enumerate(
        [BASE_DOCUMENT, *UNUSUAL_DOCUMENTS, *generate_mutated_documents(1500)]
    )
}
EXPECTED_DOCUMENTS = {
    name: ReferenceDocument(text) for name, text in XML_BY_NAME.items()
}


def files(spark):
    df = make_df(
        spark,
        "annotation_files",
        [(name, None, text) for name, text in XML_BY_NAME.items()],
    )
    return df.selectExpr("file_path AS annotation_path", "xml_text")


def test_errors_sizes_and_valid_boxes_match_reference_parser(spark):
    for row in read_annotations(files(spark)).collect():
        expected = EXPECTED_DOCUMENTS[row.annotation_path]
        actual = (
            row.problem,
            (row.width, row.height),
            {box[0]: box[1:] for box in row.boxes},
        )
        assert actual == (
            expected.problem,
            expected.size or (None, None),
            expected.boxes,
        ), XML_BY_NAME[row.annotation_path]


def test_size_status_is_independent_of_boxes(spark):
    expected = [
        (name, document.size_status)
        for name, document in EXPECTED_DOCUMENTS.items()
        if document.is_well_formed
    ]
    assert_same_rows(sizes(files(spark)).select("annotation_path", "status"), expected)


def test_raw_coordinates_and_object_names_are_only_trimmed(spark):
    expected_coordinates = [
        (
            name,
            object_index,
            *(text and text.strip(XML_WHITESPACE) for text in raw_coordinates),
        )
        for name, document in EXPECTED_DOCUMENTS.items()
        for object_index, raw_coordinates in document.box_texts.items()
    ]
    assert_same_rows(box_texts(files(spark)), expected_coordinates)
    expected_names = [
        (name, text.strip(XML_WHITESPACE))
        for name, document in EXPECTED_DOCUMENTS.items()
        for text in document.names
    ]
    assert_same_rows(
        files(spark).select(
            "annotation_path", F.explode(extract_object_names(F.col("xml_text")))
        ),
        expected_names,
    )


def test_plain_document_fast_path_matches_full_parser(spark):
    xml_col = F.col("xml_text")
    plain_df = (
        files(spark)
        .where(is_plain_document(xml_col))
        .select(
            extract_annotation(xml_col).alias("short"),
            extract_annotation_with_parser(xml_col).alias("long"),
        )
    )
    rows = plain_df.collect()
    assert len(rows) > 100
    assert all(row.short == row.long for row in rows)
