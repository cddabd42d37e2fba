"""Tests for token counting, checked against the encoding length from the `tokenizers` library."""

from __future__ import annotations

import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boxledger.llm import plans
from boxledger.llm.token_counts import (
    TokenCounter,
    count_merges,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sample_data_dir,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows

END_OF_WORD_TOKENIZER_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE
)
BYTE_LEVEL_TOKENIZER_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
)
FRAGMENTS = [
    *" \n\t\v\x1c Σİß́",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "</w>",
    "the",
]
load_reference_tokenizer = cache(Tokenizer.from_file)


@cache
def counter(path: str) -> TokenCounter:
    return TokenCounter(**read_vocabulary(path), memory=({}, {}))


def reference_token_count(path: str, text: str | None) -> int:
    return len(
        load_reference_tokenizer(path).encode(text or "", add_special_tokens=False)
    )


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


@pytest.mark.parametrize(
    "path", [END_OF_WORD_TOKENIZER_PATH, BYTE_LEVEL_TOKENIZER_PATH]
)
@settings(max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference_tokenizer_for_arbitrary_text(path, texts):
    counts = counter(path).count_texts(pa.array(texts).cast(pa.binary()))
    assert counts.to_pylist() == [reference_token_count(path, text) for text in texts]


def test_counts_edge_case_rows_and_very_long_word_without_truncation(spark):
    rows = [*edge_case_rows(), (7, "thequickbrownfox" * 10_000)]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)),
        END_OF_WORD_TOKENIZER_PATH,
    ).select("doc_id", "n_tokens")
    assert_same_rows(
        counts_df,
        [
            (row[0], reference_token_count(END_OF_WORD_TOKENIZER_PATH, row[1]))
            for row in rows
        ],
    )
    assert (
        count_tokens(make_documents_df(spark, []), END_OF_WORD_TOKENIZER_PATH).collect()
        == []
    )


def test_plan_counts_tokens_for_all_documents(spark):
    expected = [
        (
            doc_id,
            len(text.encode()),
            (n_tokens := reference_token_count(END_OF_WORD_TOKENIZER_PATH, text)),
            n_tokens > 2048,
        )
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    assert_same_rows(plans.token_counts(spark, sample_data_dir()), expected)
