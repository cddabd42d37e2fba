"""Quality rules with adaptive thresholds for each language and source.

Every text is reduced to a few counts. Ratios of those counts are summarized in quantile sketches per language and
source, and a document is kept if none of its ratios is an outlier within its group. Long compound words or symbols are
therefore accepted where they are common, and a clean source doesn't lose its top 1%, as it would with a fixed
percentile cutoff. No ratio rule has a hardcoded cutoff or floor: every threshold is derived from the sketches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.llm import sketches
from boxledger.llm.columns import join_lookup, unused_column_name, with_struct_fields
from boxledger.llm.texts import WHITESPACE, compute_text_metrics
from boxledger.workspace import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))
_GROUP_COLUMNS = ("lang", "source")
_PERCENTILES = [(index + 0.5) / 100 for index in range(100)]


@dataclass(frozen=True)
class QualityRule:
    """A ratio of two counts that must not be unusually high or, if `two_sided`, unusually low."""

    name: str
    count: str
    per: str
    two_sided: bool = False

    def ratio(self) -> Column:
        return F.try_divide(F.col(self.count), F.col(self.per))


DEFAULT_RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines"),
    QualityRule("repeated_words", "n_repeat_words", "n_words"),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    max_deviations: float = 4.0,
    prior_weight: float = 20,
) -> DataFrame:
    """Return doc_id, lang, source, the `COUNT_COLUMNS`, base_failed, kept and failed_rules for each input row.

    Texts are read once, in full. A null or empty text has all counts 0 and fails the base rule. A null language or
    source forms its own group. Duplicate rows are each counted and get the same result, ids may be null, other
    input columns are ignored, and empty input gives an empty result.
    """
    counts_df = materialize(
        with_counts(docs.select("doc_id", *_GROUP_COLUMNS, "text")).drop("text")
    )
    return apply_thresholds(
        counts_df,
        compute_thresholds(
            sketch_ratios(counts_df, rules), rules, max_deviations, prior_weight
        ),
        rules,
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`: words split on ASCII whitespace, their code points, `SYMBOLS`, non-blank lines that
    duplicate an earlier line, words covered by a trigram that occurs more than once, and non-blank lines.
    """

    def compute_counts(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        struct_type = pa.struct([(name, pa.int64()) for name in COUNT_COLUMNS])
        return (
            pa.array(
                [_compute_text_counts(text) for text in texts.to_pylist()], struct_type
            )
            for texts in chunks
        )

    return with_struct_fields(
        docs,
        compute_text_metrics(
            compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        ),
    )


def sketch_ratios(
    counts_df: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Build a quantile sketch per lang, source and rule, over all documents with at least one word."""
    ratios = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), rule.ratio().alias("ratio"))
            for rule in rules
        )
    )
    return sketches.build_quantile_sketch(
        counts_df.select(*_GROUP_COLUMNS, F.inline(ratios)),
        [*_GROUP_COLUMNS, "rule"],
        "ratio",
    )


def compute_thresholds(
    sketches_df: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    max_deviations: float = 4.0,
    prior_weight: float = 20,
) -> DataFrame:
    """Return (lang, source, rule, low, high), with bounds `max_deviations` deviations around each group's centre.

    The centre is the interquartile mean, and the deviation is the power mean (p = 1/2) of all 100 percentiles' distances
    from it. Unlike the interquartile range, this is nonzero for a ratio that is 0 in most texts, and unlike with an
    arithmetic mean, extreme outliers don't mask milder ones. Each group's estimates are shrunk towards its language's,
    which are weighted as `prior_weight` documents; each language is shrunk towards the corpus in the same way.
    `sketches_df` may be the union of sketches from several loads.
    """
    sketches_df = materialize(sketches_df)

    def array_mean(values: Column) -> Column:
        return F.aggregate(
            values, F.lit(0.0), lambda total, value: total + value
        ) / F.size(values)

    def compute_stats(keys: Sequence[str], parent_stats: DataFrame | None) -> DataFrame:
        quantiles_df = sketches.quantiles(
            sketches.merge(sketches_df, keys), keys, _PERCENTILES
        )
        with_centre = quantiles_df.withColumn(
            "centre", array_mean(F.slice("quantiles", 26, 50))
        )
        sqrt_distances = F.transform(
            "quantiles", lambda value: F.sqrt(F.abs(value - F.col("centre")))
        )
        stats = with_centre.withColumn("deviation", array_mean(sqrt_distances) ** 2)
        if parent_stats is not None:
            joined = join_lookup(
                stats,
                parent_stats.select(
                    *keys[:-1], F.struct("centre", "deviation").alias("wider")
                ),
                keys[:-1],
            )
            weight = F.col("count") / (F.col("count") + prior_weight)
            stats = joined.withColumns(
                {
                    name: weight * F.col(name) + (1 - weight) * F.col("wider")[name]
                    for name in ("centre", "deviation")
                }
            )
        return materialize(stats.select(*keys, "centre", "deviation"))

    group_stats = compute_stats(
        ["rule", *_GROUP_COLUMNS],
        compute_stats(["rule", "lang"], compute_stats(["rule"], None)),
    )
    centre = F.col("centre")
    margin = max_deviations * F.col("deviation")
    low = F.when(
        F.col("rule").isin([rule.name for rule in rules if rule.two_sided]),
        centre - margin,
    ).otherwise(0.0)
    return group_stats.select(
        *_GROUP_COLUMNS, "rule", low.alias("low"), (centre + margin).alias("high")
    )


def apply_thresholds(
    counts_df: DataFrame,
    thresholds_df: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    min_words: int = 50,
    max_repeat_pct: int = 50,
    max_std_errors: float = 3.0,
) -> DataFrame:
    """Join the counts to their group's thresholds and add `base_failed`, `failed_rules` and `kept`.

    The base rule rejects very short and mostly repeated texts in any group. A ratio over n words or lines is an
    estimate with a standard error of up to 0.5 / sqrt(n), so it fails only when it is more than `max_std_errors`
    standard errors beyond a threshold. A single symbol therefore doesn't fail a text, even if no other text has any.
    A group without thresholds passes the ratio rules. The thresholds are materialized first, so that Spark broadcasts
    them only if they are small, and otherwise splits skewed groups.
    """
    temp_column = unused_column_name(counts_df)
    bounds_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    joined = join_lookup(
        counts_df,
        materialize(
            thresholds_df.groupBy(*_GROUP_COLUMNS).agg(
                bounds_by_rule.alias(temp_column)
            )
        ),
        _GROUP_COLUMNS,
    )

    def name_if_failed(rule: QualityRule) -> Column:
        bounds = F.try_element_at(F.col(temp_column), F.lit(rule.name))
        tolerance = F.try_divide(F.lit(max_std_errors / 2), F.sqrt(rule.per))
        return F.when(
            ~rule.ratio().between(
                bounds["low"] - tolerance, bounds["high"] + tolerance
            ),
            rule.name,
        )

    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")
    )
    failed_rules = F.array_compact(F.array(*map(name_if_failed, rules)))
    results = joined.withColumns(
        {"base_failed": base_failed, "failed_rules": failed_rules}
    ).drop(temp_column)
    return results.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated_trigrams = {
        trigram
        for trigram, count in Counter(zip(words, words[1:], words[2:])).items()
        if count > 1
    }
    repeat_mask = bytearray(len(words))
    if repeated_trigrams:
        for start, trigram in enumerate(zip(words, words[1:], words[2:])):
            if trigram in repeated_trigrams:
                repeat_mask[start : start + 3] = b"\1\1\1"
    word_chars = len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        repeat_mask.count(1),
        len(lines),
    )
