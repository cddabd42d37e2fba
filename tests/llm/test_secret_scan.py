"""Tests for the trigram-indexed secret scan, checked against a full scan. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from boxledger.llm import plans, trigrams
from boxledger.llm.secret_scan import DEFAULT_RULES, SecretRule, find_secrets
from boxledger.llm.statements import SECRET_COUNTS_SQL
from tests.llm import corpus
from tests.llm.corpus import make_documents_df
from tests.support.tables import assert_same_rows, physical_plan

FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "TOKEN",
        "api_key",
        "ApiKey",
        "toKen",
        "=",
        ": ",
        " = ",
        "'",
        '"',
        " ",
        "\n",
    ),
    *(
        "abcdefg",
        "h",
        "0123456789abcdef",
        "AKIA",
        "MADEUP",
        "é🐕İ",
        "ghp_" + "z" * 36,
        "xoxb-made-up-token",
    ),
    *(
        "-----BEGIN MADE UP PRIVATE KEY-----",
        " eyJmade_up_1.eyJmade_up_2.made_up_3",
        "Bearer ",
    ),
]


def reference_scan(text: str | None, rules=DEFAULT_RULES) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def matches_term(text: str, term) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        matches_term(text, subterm) for subterm in term.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in DEFAULT_RULES if rule.kind != "hex"),
        *(r"ab(cd|ef)+ghi", r"(abc)*def?", r"x(abc)+|a[bB]{2,3}c\d"),
        *(r"\bkey[^a]s(?:é|ab)end$", r"(a|b|c)(d|e|f)(g|h)ijk"),
    ],
)
@given(data=st.data())
def test_every_regex_match_satisfies_derived_trigram_query(pattern, data):
    query = trigrams.derive_query(pattern)
    assert (query is None) == (pattern == r"(abc)*def?")
    assert query is None or matches_term(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))), query
    )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "ab", "abc|d", "(abc)?", r"\p{L}abc", "[a[b]c]de", "[a-c&&b]xyz"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigrams.derive_query(pattern) is None


def test_spans_match_full_scan(spark, like_a_cluster):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=30))) for doc_id in range(-300, 300)
    ]
    rows += [
        (1000 + offset, "." * (4090 + offset) + "AKIAMADEUPMADEUP")
        for offset in range(8)
    ]
    rows += [
        (None, "token=token: abcdefgh secret=12345678"),
        (0, "é token=made-up-value " * 5000),
        *corpus.edge_case_rows(),
    ]
    results = find_secrets(
        corpus.with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert len(results) == len(rows) and {row.names for row in results} == {"extra"}
    assert {span.kind for row in results for span in row.secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert all(
        [tuple(span) for span in row.secrets] == reference_scan(row.text)
        for row in results
    )


def test_shuffles_text_only_for_candidate_documents(spark, like_a_cluster):
    docs = make_documents_df(spark, [(1, "token=made-up-value"), (2, "plain")])
    assert corpus.text_shuffle_prefilter_flags(find_secrets(docs)) == [True]


def test_persisted_index_returns_only_documents_with_all_required_trigrams(
    spark, output
):
    docs = make_documents_df(
        spark, [(1, "a needle"), (2, "need"), (65, "NEED a candle, medley"), (-1, None)]
    )
    trigrams.build_index(docs).write.parquet(output)
    index = spark.read.parquet(output)
    assert {
        row.id
        for row in trigrams.search(
            index, {"found": trigrams.derive_query("needle")}
        ).collect()
    } == {1, 65}
    results = find_secrets(docs, [SecretRule("found", "needle")], index).collect()
    assert [(row.doc_id, *span) for row in results for span in row.secrets] == [
        (1, "found", 2, 8)
    ]


def test_plan_uses_no_python_udfs_and_matches_reference_sql_and_full_scan(spark):
    report = plans.secret_report(spark, corpus.sample_data_dir())
    assert not re.search("Python|Arrow|ExistingRDD", physical_plan(report))
    rows = report.collect()
    texts = dict(corpus.sample_rows("documents", "doc_id", "text"))
    assert_same_rows(
        [row[:4] for row in rows],
        corpus.run_reference_sql(SECRET_COUNTS_SQL, "documents"),
    )
    for row in rows:
        scans = (
            reference_scan(texts[row.doc_id], rules)
            for rules in (DEFAULT_RULES[:3], DEFAULT_RULES)
        )
        base_spans, all_spans = (
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            for spans in scans
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(base_spans.encode()).hexdigest(),
            all_spans,
        )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).count() == 0
