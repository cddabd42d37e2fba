"""A trigram inverted index and translation of regular expressions into Boolean trigram queries (after Cox, 2012).

The index has one row per trigram and block of 64 document ids, with a `members` bitmap that marks the documents
containing the trigram. A posting list is therefore never collected in one place, however frequent its trigram, and
intersections and unions are computed block by block with bitwise operations. Trigrams are three bytes of the
lowercased text, hex-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Subpatterns that can match more strings than this are treated as wildcards, which only makes the query less selective.
_MAX_EXPANSIONS = 12
_CHUNK_BYTES = 4096
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Syntax that Python and Java parse differently: nested and intersected character classes, and two escapes.
_DIALECT_MISMATCH_PATTERN = re.compile(
    r"&&|\\[v0]|(?<!\\)(?:\\\\)*\[\^?\]?(?:\\.|[^\]\\])*\["
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of `terms` if `needs_all`, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


def derive_query(pattern: str) -> TrigramQuery | None:
    """Return a trigram query that every matching text satisfies, or None if no required trigram can be derived."""
    if _DIALECT_MISMATCH_PATTERN.search(pattern):
        return None
    try:
        return _derive_sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def posting_id() -> Column:
    """Return the id under which a row is indexed. Rows with the same id share postings, which only adds candidates."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def build_index(docs: DataFrame) -> DataFrame:
    """Build the (trigram, block, members) index over all trigrams of all texts.

    Write the index out to reuse it across searches. If it is searched directly, Spark pushes the trigram filter below
    the aggregation, so only the postings for the queried trigrams are shuffled.
    """
    texts = docs.select(
        posting_id().alias("id"), F.lower("text").cast("binary").alias("bytes")
    )
    chunk_starts = texts.withColumn(
        "start", F.explode(F.expr(f"sequence(0, length(bytes), {_CHUNK_BYTES})"))
    )
    chunks = chunk_starts.select(
        "id", F.expr(f"substring(bytes, start + 1, {_CHUNK_BYTES + 2})").alias("piece")
    )
    positions = chunks.selectExpr(
        "*",
        "explode(if(length(piece) > 2, sequence(1, length(piece) - 2), null)) AS place",
    )
    keys = F.expr("hex(substring(piece, place, 3))").alias("trigram"), F.shiftright(
        "id", 6
    ).alias("block")
    return positions.groupBy(*keys).agg(
        F.expr("bit_or(shiftleft(1L, int(id & 63)))").alias("members")
    )


def search(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return (id, names) for each document that satisfies any query, where `names` lists the queries it satisfies."""
    query_trigrams = sorted(
        _encode_trigram(trigram)
        for trigram in set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members"))).alias(
        "postings"
    )
    blocks = (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
    )

    bitmaps = (
        F.struct(F.lit(name).alias("name"), _build_match_bitmap(query).alias("members"))
        for name, query in queries.items()
    )
    matched_blocks = blocks.select("block", F.inline(F.array(*bitmaps))).where(
        "members <> 0"
    )
    set_bits = matched_blocks.withColumn(
        "bit", F.explode(F.expr("filter(sequence(0, 63), k -> getbit(members, k) = 1)"))
    )
    return set_bits.groupBy(F.expr("shiftleft(block, 6) + bit").alias("id")).agg(
        F.collect_list("name").alias("names")
    )


def _build_match_bitmap(term: TrigramQuery | str) -> Column:
    if isinstance(term, str):
        return F.coalesce(
            F.try_element_at("postings", F.lit(_encode_trigram(term))), F.lit(0)
        )
    bitmaps = map(_build_match_bitmap, term.terms)
    return reduce(
        lambda acc, bitmap: (
            acc.bitwiseAND(bitmap) if term.needs_all else acc.bitwiseOR(bitmap)
        ),
        bitmaps,
    )


def _encode_trigram(trigram: str) -> str:
    return trigram.encode().hex().upper()


def _all_of(terms: Iterable[TrigramQuery | str | None]) -> TrigramQuery | None:
    required_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return TrigramQuery(True, required_terms) if required_terms else None


def _any_of(terms: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    alternatives = tuple(dict.fromkeys(terms))
    return None if None in alternatives else TrigramQuery(False, alternatives)


def _derive_sequence_query(nodes: Iterable[tuple]) -> TrigramQuery | None:
    """Expand runs of nodes into literals, up to `_MAX_EXPANSIONS`, and require the trigrams of one literal per run."""
    runs, inner_queries = [{""}], []
    for node in nodes:
        expansions = _expand_node(*node)
        if extended := _concat_expansions(runs[-1], expansions):
            runs[-1] = extended
        else:
            runs.append(expansions or {""})
            inner_queries.append(None if expansions else _derive_inner_query(*node))
    run_queries = (
        _any_of(
            _all_of(text[start : start + 3] for start in range(len(text) - 2))
            for text in sorted(run)
        )
        for run in runs
    )
    return _all_of([*run_queries, *inner_queries])


def _derive_inner_query(opcode, value) -> TrigramQuery | None:
    if opcode is syntax.BRANCH:
        return _any_of(map(_derive_sequence_query, value[1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and value[0] > 0):
        return _derive_sequence_query(value[-1])
    return None


def _expand_node(opcode, value) -> set[str] | None:
    """Return all strings that a node can match, lowercased, or None if there are too many or any is non-ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.RANGE and value[1] < 128:
        return _union_expansions(
            {chr(code).lower()} for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(_expand_node(*member) for member in value)
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, value[1]))
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode in _REPEAT_OPCODES and value[1] <= _MAX_EXPANSIONS:
        return _union_expansions(
            _expand_sequence([*value[2]] * repeats)
            for repeats in range(value[0], value[1] + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_node(*node) for node in nodes), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    return (
        _union_expansions([{head + tail for head in heads for tail in tails}])
        if heads and tails
        else None
    )


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    merged = set().union(*alternatives)
    return merged if len(merged) <= _MAX_EXPANSIONS else None
