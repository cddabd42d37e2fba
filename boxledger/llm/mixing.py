"""Sample a corpus to target mixture weights using iterative proportional fitting (Deming and Stephan, 1940).

Tokens are summed per cell, a combination of source, language and topic. Each cell has a sampling probability, and the
margins are rescaled in turn until the expected token count of every value meets its target. Documents are then sampled
with their cell's probability. The fit shuffles only cell aggregates, so a skewed source costs no more than any other.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.llm import topics
from boxledger.llm.columns import join_lookup, deterministic_uniform, with_struct_fields
from boxledger.llm.texts import TokenizedTexts, compute_text_metrics
from boxledger.workspace import materialize, materialize_with_metrics, release

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperatureTarget:
    """Weights each value by its token count raised to `exponent`: 1 keeps the corpus proportions, 0 is uniform.

    Each value's allocation is capped at its available tokens, and the excess is redistributed among the other values.

    If `within` names another margin, weights are normalized within each value of that margin. Use this for correlated
    margins, such as learned topics and languages, where independent targets would conflict.
    """

    exponent: float
    within: str | None = None


Target = Mapping[str | int | None, float] | TemperatureTarget
DEFAULT_TARGETS: Mapping[str, Target] = {
    "topic": TemperatureTarget(0.7, within="lang"),
    "lang": TemperatureTarget(0.7),
    "source": TemperatureTarget(0.5),
}
# Maximum number of cells to fit on the driver. Larger fits run the same sweeps as Spark jobs.
MAX_CELLS_IN_MEMORY = 200_000


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add `probability` and `sampled` so that the sampled rows contain `token_share` of all tokens in the target mix.

    `docs` must have `doc_id`, `n_tokens` and a column for each target (see `with_tokens_and_topic`). A target is either
    a `TemperatureTarget` or a mapping from value to weight; unlisted values get weight 0 and are never sampled.

    A null source, language or topic is treated as a regular value. Null token counts are treated as 0, and documents
    without tokens use their cell's probability. The random draw depends only on `seed` and `doc_id`, so it is stable
    across retries and identical for rows with the same id, including null. The text column is never read. Every row
    also gets the fit's `target_miss` (see `calibrate_probabilities`). Existing columns with these three names are
    overwritten. Empty input returns an empty result.
    """
    probabilities = calibrate_probabilities(docs, targets, token_share).select(
        *targets, "probability", "target_miss"
    )
    draw = deterministic_uniform(f"mix {seed}")
    return join_lookup(docs, probabilities, list(targets)).withColumn(
        "sampled", draw < F.col("probability")
    )


def calibrate_probabilities(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    token_share: float = 0.5,
    tolerance: float = 1e-6,
    max_sweeps: int | None = None,
    cells_in_memory: int = MAX_CELLS_IN_MEMORY,
) -> DataFrame:
    """Return one row per cell with its `n_tokens`, its sampling `probability` and the fit's `target_miss`.

    `target_miss` is the maximum absolute error between any value and its target, as a fraction of the token budget.
    Sweeps continue until the error is within `tolerance` or stops decreasing, with no limit unless `max_sweeps` is set.
    Documents are never oversampled, so probabilities are capped at 1. If the targets are infeasible, the last one is
    matched most closely.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Give at least one target, and a token_share above 0 and at most 1."
        )
    nested_targets = {
        name: target
        for name, target in targets.items()
        if isinstance(target, TemperatureTarget) and target.within
    }
    if (
        not {target.within for target in nested_targets.values()}
        <= targets.keys() - nested_targets.keys()
    ):
        raise ValueError("`within` must name a margin that has a target of its own.")
    aliases = {name: f"value_{index}" for index, name in enumerate(targets)}
    token_sum = F.sum(F.greatest(F.col("n_tokens").cast("long"), F.lit(0))).alias(
        "n_tokens"
    )
    group_keys = [F.col(name).alias(column) for name, column in aliases.items()]
    cells, metrics = materialize_with_metrics(
        docs.groupBy(*group_keys).agg(token_sum),
        cells=F.count("*"),
        tokens=F.sum("n_tokens"),
    )

    budget = token_share * (metrics["tokens"] or 0)
    cells, max_error = cells.withColumn("probability", F.lit(float(token_share))), 0.0
    if budget:
        allocations = {
            aliases[name]: _allocate_token_budget(cells, aliases[name], target, budget)
            for name, target in targets.items()
            if name not in nested_targets
        }
        rake = (
            _rake_in_memory if metrics["cells"] <= cells_in_memory else _rake_in_spark
        )
        for name, target in nested_targets.items():
            scaled_cells = _apply_temperature(cells, aliases[name], target.exponent)
            parent_margin = aliases[target.within]
            fitted_cells, _ = rake(
                scaled_cells,
                {parent_margin: allocations[parent_margin]},
                tolerance * budget / 100,
                max_sweeps,
            )
            allocations[aliases[name]] = fitted_cells.groupBy(aliases[name]).agg(
                _expected_tokens().alias("wanted")
            )
        allocations = {column: allocations[column] for column in aliases.values()}
        cells, max_error = rake(cells, allocations, tolerance * budget, max_sweeps)
        if max_error > tolerance * budget:
            _log.warning(
                "The targets cannot all be met: one is missed by %.3g of the token budget.",
                max_error / budget,
            )
    margins = [F.col(column).alias(name) for name, column in aliases.items()]
    return cells.select(
        *margins,
        "n_tokens",
        "probability",
        F.lit(max_error / (budget or 1)).alias("target_miss"),
    )


def with_tokens_and_topic(
    docs: DataFrame, model: topics.TopicModel | None = None
) -> DataFrame:
    """Add `n_tokens` (the count of whitespace-separated words) and `topic` to a corpus that lacks them.

    If `model` is omitted, one is fitted on `docs` (see `topics.fit`). Null and empty texts get 0 tokens and topic 0.
    Long texts are not truncated. Existing columns with these two names are overwritten.
    """
    model = model or topics.fit(docs)

    def compute_tokens_and_topic(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (chunk.to_pylist() for chunk in chunks):
            yield pa.StructArray.from_arrays(
                [TokenizedTexts(texts).counts(), model.assign(texts)],
                ["n_tokens", "topic"],
            )

    return with_struct_fields(
        docs, compute_text_metrics(compute_tokens_and_topic, "n_tokens long, topic int")
    )


def _expected_tokens() -> Column:
    return F.sum(F.col("n_tokens") * F.col("probability"))


def _apply_temperature(cells: DataFrame, margin: str, exponent: float) -> DataFrame:
    """Set cell probabilities so that each margin value's expected tokens equal its token count raised to `exponent`."""
    probability = F.pow(F.greatest(F.sum("n_tokens"), F.lit(1)), exponent - 1)
    return join_lookup(
        cells, cells.groupBy(margin).agg(probability.alias("probability")), [margin]
    )


def _allocate_token_budget(
    cells: DataFrame, margin: str, target: Target, budget: float
) -> DataFrame:
    """Split the budget by weight among the margin values that have tokens, returning (margin, wanted)."""
    available = F.col("n_tokens")
    weight = F.col("weight")
    values_df = cells.groupBy(margin).agg(F.sum(available).alias("n_tokens"))
    values_df = values_df.withColumn(
        "weight",
        F.coalesce(
            F.when(available > 0, _target_weight(F.col(margin), target)), F.lit(0.0)
        ),
    )
    values_df, metrics = materialize_with_metrics(
        values_df, total=F.sum(weight), tightest=F.max(F.try_divide(weight, available))
    )
    scale = budget / (metrics["total"] or 1)
    if not isinstance(target, TemperatureTarget) or scale * metrics["tightest"] <= 1:
        return values_df.select(margin, (weight * scale).alias("wanted"))

    prev_capped_count = 0
    while True:
        is_capped = weight * scale >= available
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, available)),
            F.sum(F.when(~is_capped, weight)),
        )
        capped_count, capped_tokens, uncapped_weight = values_df.agg(
            *aggregates
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return values_df.select(
                margin, F.least(weight * scale, available).alias("wanted")
            )
        prev_capped_count = capped_count
        scale = (budget - capped_tokens) / uncapped_weight


def _target_weight(value: Column, target: Target) -> Column:
    if isinstance(target, TemperatureTarget):
        return F.pow("n_tokens", target.exponent)
    if any(share < 0 for share in target.values()):
        raise ValueError("Target weights cannot be negative.")
    map_args = [
        F.lit(item)
        for name, share in target.items()
        if name is not None
        for item in (name, float(share))
    ]
    weight = F.when(value.isNull(), float(target.get(None, 0)))
    return (
        weight.otherwise(F.try_element_at(F.create_map(*map_args), value))
        if map_args
        else weight
    )


def _has_converged(
    errors: list[float], allowed_miss: float, max_sweeps: int | None
) -> bool:
    """Return whether the last sweep met the targets, the error has stalled, or `max_sweeps` is reached.

    The error has stalled if, over the second half of the sweeps, it changed by less than 1%, or by less than a
    thousandth of `allowed_miss` per sweep. It can rise temporarily before falling further, so an error that fluctuates
    without improving only stops the fit after hundreds of sweeps.
    """
    half, has_stalled = len(errors) // 2, False
    if half >= 8:
        baseline = max(errors[half:]) if half < 256 else min(errors[:half])
        has_stalled = baseline - min(errors[half:]) < max(
            0.01 * baseline, half * allowed_miss / 1000
        )
    return bool(errors) and (
        errors[-1] <= allowed_miss or has_stalled or len(errors) == max_sweeps
    )


def _rake_in_memory(
    cells: DataFrame,
    wanted: Mapping[str, DataFrame],
    allowed_miss: float,
    max_sweeps: int | None,
) -> tuple[DataFrame, float]:
    table = cells.toArrow().sort_by([(margin, "ascending") for margin in wanted])
    tokens = table["n_tokens"].to_numpy()
    probability = table["probability"].to_numpy()
    margins = []
    for margin, targets_df in wanted.items():
        targets = dict(targets_df.collect())
        value_to_index = {value: index for index, value in enumerate(targets)}
        margins.append(
            (
                np.array(
                    [value_to_index[value] for value in table[margin].to_pylist()]
                ),
                np.array([*targets.values()]),
            )
        )

    errors = []
    while not _has_converged(errors, allowed_miss, max_sweeps):
        max_error = 0.0
        for value_indices, targets in margins:
            expected = np.bincount(value_indices, tokens * probability)
            max_error = max(max_error, np.abs(expected - targets).max())
            factors = np.divide(
                targets, expected, out=np.ones_like(targets), where=expected > 0
            )
            probability = np.minimum(probability * factors[value_indices], 1.0)
        errors.append(max_error)
    fitted = table.drop_columns("probability").append_column(
        "probability", pa.array(probability)
    )
    return materialize(cells.sparkSession.createDataFrame(fitted).coalesce(1)), float(
        max_error
    )


def _rake_in_spark(
    cells: DataFrame,
    wanted: Mapping[str, DataFrame],
    allowed_miss: float,
    max_sweeps: int | None,
) -> tuple[DataFrame, float]:
    errors = []
    while not _has_converged(errors, allowed_miss, max_sweeps):
        max_error = 0.0
        for margin, targets_df in wanted.items():
            expected_df = cells.groupBy(margin).agg(
                _expected_tokens().alias("expected")
            )
            comparison_df = join_lookup(expected_df, targets_df, [margin])
            comparison_df, metrics = materialize_with_metrics(
                comparison_df, miss=F.expr("max(abs(expected - wanted))")
            )
            max_error = max(max_error, metrics["miss"])
            scaled_probability = F.expr(
                "least(probability * coalesce(try_divide(wanted, expected), 1), 1)"
            )
            prev_cells = cells
            raked_cells = join_lookup(cells, comparison_df, [margin]).withColumn(
                "probability", scaled_probability
            )
            cells = materialize(raked_cells.select(cells.columns))
            release(prev_cells, comparison_df)
        errors.append(max_error)
    return cells, max_error
