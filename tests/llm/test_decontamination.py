"""Tests that check window fingerprints, the Hamming multi-index and the end-to-end search against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from boxledger.llm import hamming, plans
from boxledger.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    choose_shingle_width,
)
from boxledger.llm.hamming import HammingIndex, window_fingerprints
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_documents_df,
    edge_case_rows,
    random_text,
    sample_data_dir,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, physical_plan


def matches(spark, docs, items, **options) -> dict:
    rows = find_benchmark_items(
        make_documents_df(spark, docs),
        make_documents_df(spark, items, BENCHMARK_SCHEMA),
        **options,
    ).collect()
    return {
        row.doc_id: [tuple(match) for match in row.matches]
        for row in rows
        if row.matches
    }


@pytest.mark.parametrize("lengths", [range(1, 70), (7, 64, 65, 257, 300, 301)])
def test_window_fingerprint_is_bitwise_majority_of_hashes(lengths):
    hashes = np.random.default_rng(1).integers(0, 2**64, 300, np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    fingerprints_by_length = dict(window_fingerprints(hashes, lengths))
    assert list(fingerprints_by_length) == [
        length for length in lengths if length <= 300
    ]
    for length, fingerprints in fingerprints_by_length.items():
        majority_bits = [
            2 * bits[start : start + length].sum(axis=0) > length
            for start in range(301 - length)
        ]
        assert np.array_equal(fingerprints, np.packbits(majority_bits).view(np.uint64))


def test_windows_cover_last_hash_for_any_input_size_and_window_length():
    rng = np.random.default_rng(2)
    for size in list(range(20)) * 5:
        hashes = rng.integers(0, 2**64, size, np.uint64)
        lengths = {*rng.integers(1, 20, 4).tolist(), max(size, 1)}
        for length, fingerprints in window_fingerprints(hashes, lengths):
            starts = np.arange(size - length + 1)
            expected = hamming.span_fingerprints(
                hashes, starts, np.full(len(starts), length)
            )
            assert np.array_equal(fingerprints, expected)


def test_adjacent_windows_reuse_bit_counts(monkeypatch):
    original_add, call_sizes = hamming._add, []

    def counting_add(heads, tails, length):
        call_sizes.append(len(tails[0]))
        return original_add(heads, tails, length)

    monkeypatch.setattr(hamming, "_add", counting_add)
    hashes = np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64)
    window_count = sum(
        len(fingerprints)
        for _, fingerprints in window_fingerprints(hashes, range(15, 60))
    )
    assert sum(call_sizes) < window_count / 3


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 13, 15])
def test_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(150)] * 2, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(6000)
    ]
    queries = np.tile(fingerprints, 20) ^ np.array(flip_masks, np.uint64)
    expected_pairs = np.argwhere(
        np.bitwise_count(queries[:, None] ^ fingerprints) <= radius
    )
    index = HammingIndex(fingerprints, radius)
    assert index.search(queries) == set(map(tuple, expected_pairs.tolist()))
    assert set(index.in_reach(queries).tolist()) >= set(expected_pairs[:, 0].tolist())


@pytest.mark.parametrize("items_per_pass", [2, 10_000])
def test_finds_copies_at_any_offset_ignoring_case_and_punctuation(
    spark, items_per_pass
):
    item = random_text(100, 30)
    long_item = random_text(101, 400)
    words = random_text(100, 30).split()
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (3, "Tiny item"),
        (4, None),
        (5, "?!"),
        (None, random_text(102, 9)),
    ]
    docs = [
        *(
            (1, item),
            (
                2,
                f"{random_text(1, 23_990)} «{item.upper().replace(' ', ',\n')}» {item}",
            ),
        ),
        *(
            (3, f"{random_text(2, 100_000)} {long_item} tiny-ITEM"),
            (4, " ".join(words[:15])),
            (5, " ".join(words[15:])),
        ),
        *((6, " ".join(reversed(words))), (7, None), (8, random_text(102, 9))),
    ]
    assert matches(spark, docs, items, items_per_pass=items_per_pass) == {
        1: [(1, 1.0, 0, 30)],
        2: [(1, 1.0, 23_990, 24_020)],
        3: [(2, 1.0, 100_000, 100_400), (3, 1.0, 100_400, 100_402)],
        8: [(None, 1.0, 0, 9)],
    }


@pytest.mark.parametrize(("words", "recall"), [(48, 0.0), (49, 0.95), (99, 0.995)])
def test_matches_edited_copies_by_exact_similarity(spark, words, recall):
    items = [(item_id, random_text(item_id, words)) for item_id in range(400)]
    docs = [
        (item_id, " ".join([*text.split()[:20], "edited", *text.split()[21:]]))
        for item_id, text in items
    ]
    actual = matches(spark, docs, items, edits=0)
    assert all(
        hits == [(doc_id, (words - 9) / (words + 1), 0, words)]
        for doc_id, hits in actual.items()
    )
    assert len(actual) >= recall * len(docs) if recall else not actual


def edit_middle_words(text: str, num_removed: int, num_added: int) -> str:
    """Replace `num_removed` words in the middle of `text` with `num_added` placeholder words."""
    words = text.split()
    return " ".join(
        [
            *words[: len(words) // 2],
            *["edited"] * num_added,
            *words[len(words) // 2 + num_removed :],
        ]
    )


@pytest.mark.parametrize(("removed", "added"), [(1, 1), (0, 1), (1, 0)])
def test_finds_sample_items_after_single_word_edit(spark, removed, added):
    items = sample_rows("benchmark", "item_id", "text")
    docs = [
        (
            item_id,
            f"{random_text(1, 40)} {edit_middle_words(text, removed, added)} {random_text(2, 40)}",
        )
        for item_id, text in items
    ]
    actual = matches(spark, docs, items)
    assert all([hit[0] for hit in hits] == [doc_id] for doc_id, hits in actual.items())
    assert len(actual) >= 0.95 * len(items)


def test_search_matches_brute_force_weighted_jaccard(spark):
    def best_similarity(words: list[str], item: list[str]) -> float:
        def count_shingles(tokens: list[str]) -> Counter:
            return Counter(
                zip(
                    *(
                        tokens[offset:]
                        for offset in range(choose_shingle_width(len(item), 5, 0.8, 1))
                    )
                )
            )

        item_shingles = count_shingles(item)
        windows = (
            words[start : start + len(item)]
            for start in range(len(words) - len(item) + 1)
        )
        return max(
            (item_shingles & window_shingles).total()
            / (item_shingles | window_shingles).total()
            for window_shingles in map(count_shingles, windows)
        )

    items = [
        (length, random_text(length, length)) for length in (12, 19, 25, 33, 44, 60)
    ]
    copies = [
        edit_middle_words(text, removed, added)
        for _, text in items
        for removed in range(3)
        for added in range(3)
    ]
    docs = [
        (doc_id, f"{random_text(1, 30)} {text} {random_text(2, 30)}")
        for doc_id, text in enumerate(copies)
    ]
    similarities = {
        (doc_id, item_id): best_similarity(text.split(), item_text.split())
        for doc_id, text in docs
        for item_id, item_text in items
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }

    def run_search(**options) -> dict:
        return {
            (doc_id, hit[0]): hit[1]
            for doc_id, hits in matches(spark, docs, items, **options).items()
            for hit in hits
        }

    assert run_search(radius=27) == expected and len(items) < len(expected) < len(docs)
    default_matches = run_search()
    assert default_matches.keys() <= expected.keys() and len(
        default_matches
    ) >= 0.9 * len(expected)


def test_finds_copy_in_cjk_text_without_spaces(spark):
    item = "今天天气很好我们一起去公园散步然后回家吃饭"
    assert matches(spark, [(1, f"他说{item}了"), (2, item[::-1])], [(7, item)]) == {
        1: [(7, 1.0, 2, 23)]
    }


def test_short_item_matches_equal_brute_force(spark):
    def weighted_jaccard(window: list, item: list) -> float:
        window_shingles, item_shingles = (
            Counter(zip(*(words[offset:] for offset in range(min(len(item), 5)))))
            for words in (window, item)
        )
        return (window_shingles & item_shingles).total() / (
            window_shingles | item_shingles
        ).total()

    rng = random.Random(1)
    docs, items = (
        [rng.choices("ab", k=rng.randint(*length_range)) for _ in range(30)]
        for length_range in ((9, 40), (3, 8))
    )
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(docs)
        for item_id, item in enumerate(items)
        if any(
            weighted_jaccard(words[start : start + len(item)], item) >= 0.8
            for start in range(len(words) - len(item) + 1)
        )
    }
    actual = matches(
        spark, *(list(enumerate(map(" ".join, texts))) for texts in (docs, items))
    )
    assert {
        (doc_id, hit[0]) for doc_id, hits in actual.items() for hit in hits
    } == expected


def test_matches_document_that_is_slightly_truncated_item(spark):
    docs = [(num_words, random_text(1, num_words)) for num_words in (4, 83, 100, 103)]
    assert matches(spark, docs, [(1, random_text(1, 104))]) == {
        100: [(1, 0.96, 0, 100)],
        103: [(1, 0.99, 0, 103)],
    }


def test_drop_contaminated_preserves_edge_case_rows_and_columns_without_shuffle(spark):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    clean_docs = drop_contaminated(
        docs, make_documents_df(spark, [(1, random_text(2, 40))], BENCHMARK_SCHEMA)
    )
    assert clean_docs.columns == docs.columns and "Exchange" not in physical_plan(
        clean_docs
    )
    expected = [
        (row[0], "extra") for row in edge_case_rows() if row[1] != random_text(2, 80)
    ]
    assert_same_rows(clean_docs.select("doc_id", "matches"), expected)


def test_empty_documents_or_benchmark_produce_no_matches(spark):
    assert (
        matches(spark, [], [(1, "a b c")]) == matches(spark, [(1, "a b c")], []) == {}
    )


def test_plan_flags_documents_containing_benchmark_items(spark):
    def normalize(rows) -> list[tuple]:
        return [
            (row_id, f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} ")
            for row_id, text in rows
        ]

    items = normalize(sample_rows("benchmark", "item_id", "text"))
    docs = normalize(sample_rows("documents", "doc_id", "text"))
    expected = {
        doc_id: [str(item_id) for item_id, item in items if item in text]
        for doc_id, text in docs
    }
    actual = plans.benchmark_leaks(spark, sample_data_dir()).select(
        "doc_id", "contaminated", "items"
    )
    assert any(expected.values())
    assert_same_rows(
        actual,
        [
            (doc_id, bool(item_ids), ",".join(item_ids))
            for doc_id, item_ids in expected.items()
        ],
    )
