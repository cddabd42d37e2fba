"""Detect credentials in text using only built-in Spark functions.

Each rule's regex runs only on the candidate documents returned by a trigram index. Rules with no required trigram,
such as a run of hexadecimal digits, run on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.llm import trigrams
from boxledger.llm.columns import join_lookup, let, prefix_sums, unused_column_name
from boxledger.operators.screening import split_by_prefilter
from boxledger.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. `pattern` is a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. A match is reported only if capture group `group` has at least
    `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password and key assignments, cloud access key IDs, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Well-known formats: PEM private keys, GitHub and Slack tokens, JSON Web Tokens and HTTP bearer credentials.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES
_SPANS_TYPE = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end) spans with zero-based code point offsets and an exclusive end.

    Spans are sorted by start, then by rule order; spans of different kinds may overlap. `index` is an optional
    precomputed result of `trigrams.build_index` for the same documents. Null or empty texts have no spans, and long
    texts are scanned in full. Each row is verified against its own text, so null IDs, duplicate IDs and duplicate rows
    do not affect the result. Empty input returns an empty result, and an existing `secrets` column is overwritten.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each a kind of its own.")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := trigrams.derive_query(rule.pattern))
    }
    candidate_kinds_col = unused_column_name(docs)
    if queries:
        candidates = materialize(
            trigrams.search(
                trigrams.build_index(docs) if index is None else index, queries
            )
        )
        # Prefilter before the join so that only the text of likely candidates can be shuffled.
        likely_docs, other_docs = split_by_prefilter(
            docs, trigrams.posting_id(), candidates, F.col("id")
        )
        likely_docs = join_lookup(
            likely_docs,
            candidates.withColumnRenamed("names", candidate_kinds_col),
            {"id": trigrams.posting_id()},
        )
        docs = likely_docs.union(
            other_docs.withColumn(candidate_kinds_col, F.lit(None))
        )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains(candidate_kinds_col, rule.kind).eqNullSafe(True)
            if rule.kind in queries
            else True
        )
        has_match = F.lit(is_candidate) & F.col("text").rlike(rule.pattern)
        return F.when(has_match, _find_match_spans(rule_index, rule)).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    sorted_spans = F.sort_array(
        F.concat(
            *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
        )
    )
    fields = ("kind", "start", "end")
    secrets = F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )
    return docs.withColumn("secrets", secrets).drop(candidate_kinds_col)


def _find_match_spans(rule_index: int, rule: SecretRule) -> Column:
    """Return the spans of a rule's matches.

    Spark returns only the matched strings, so offsets are computed as a running sum of gap and match lengths.
    """

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split("text", rule.pattern)), 1, F.size(match_lengths)
        )
        ends = prefix_sums(
            F.zip_with(
                gap_lengths,
                match_lengths,
                lambda gap_len, match_len: gap_len + match_len,
            )
        )
        return F.zip_with(
            ends,
            match_lengths,
            lambda end, match_len: F.struct(
                end - match_len, F.lit(rule_index), end, F.lit(rule.kind)
            ),
        )

    spans = let(
        get_lengths(F.regexp_extract_all("text", F.lit(rule.pattern), 0)), build_spans
    ).cast(_SPANS_TYPE)
    group_lengths = get_lengths(
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
    )
    return F.array_compact(
        F.zip_with(
            spans,
            group_lengths,
            lambda span, length: F.when(length >= rule.min_length, span),
        )
    )
