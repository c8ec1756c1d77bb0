"""Resample a corpus to match target token shares by source, language and topic.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), scales the token count of each
cell (a combination of dimension values) until all marginal totals match their targets. A cell's
sampling rate is its raked weight divided by its token count. Rates are capped (Deville and Sarndal,
1992): a value with too few tokens is sampled at the cap, and other values cover the shortfall.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tickerloom.functions.columns import nested_literal, evaluate_once
from tickerloom.llm.frames import repeat_rows, row_key, text_or_empty, row_as_struct
from tickerloom.llm.text_topics import fit_topics, text_profile
from tickerloom.operators.rows import lookup_join, union_batches
from tickerloom.runtime import materialize, repartition_if_small

TargetWeights = Mapping[str, Mapping[str, float] | None]

LANGUAGE, TOPIC = "lang", "topic"
# Fallback category for nulls and values not listed in the targets.
OTHER = "(other)"
BALANCED_TARGETS: TargetWeights = {"source": None, LANGUAGE: None, TOPIC: None}

# Tables with more cells than this are raked in Spark instead of on the driver, with the same result.
LOCAL_CELLS = 1 << 19
PLAIN_SWEEPS, MAX_SWEEPS = 20, 1000
# A target counts as unmet if its share of the sample is off by more than this.
SHARE_TOLERANCE = 1e-4

log = logging.getLogger(__name__)


class MixConfig(NamedTuple):
    """Target distribution and sampling settings for a corpus mix.

    `targets` maps each dimension to the relative weights of its values. Unlisted values fall under
    `OTHER`, whose weight defaults to 0. Weights of values with no tokens are redistributed
    proportionally. None uses the observed corpus shares raised to the power `exponent`, which
    upweights rare values.

    The `topic` dimension is read from `topic_column` if set; otherwise `n_topics` topics are learnt
    from the texts. Learnt topics are word-based and so correlate with language. If `lang` precedes
    `topic`, their observed shares are therefore reweighted within each language's token target.

    The expected sample size is `token_budget` words if set; otherwise it is the fraction `keep` of
    the eligible words. `max_rate` caps the expected number of copies of a document. Raking stops
    when an iteration changes less than the fraction `tolerance` of the sample.
    """

    targets: TargetWeights = BALANCED_TARGETS
    exponent: float = 0.7
    token_budget: int | None = None
    keep: float = 0.6
    max_rate: float = 1.0
    topic_column: str | None = None
    n_topics: int = 8
    tolerance: float = 1e-10
    seed: int = 0

    @property
    def columns(self) -> list[str | None]:
        """The input column for each dimension, or None for learnt topics."""
        return [self.topic_column if name == TOPIC else name for name in self.targets]


class Mix(NamedTuple):
    """The sampling plan (`rows`), and the `target` and actual `share` per `dimension` and `value`."""

    rows: DataFrame
    shares: DataFrame


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> Mix:
    """Build a sampling plan with one row per input row.

    Each row has `doc_id`, the dimensions, `n_tokens`, the calibrated `rate`, `copies` and `kept`.

    Sampling uses a hash of the ID, text and seed, so it is deterministic across retries and
    partitionings, and duplicate rows get the same result. IDs may be null. Null and blank texts have
    no tokens and are sampled at their cell's rate, which is 0 if the cell has no tokens. Long texts
    are counted and sampled without truncation. Unmet targets are logged; if targets conflict, the
    first dimension takes precedence. Other columns are ignored. Empty input produces empty output.
    """
    plan, shares = _sample_mix(docs, struct("doc_id").alias("row"), recipe)
    dimensions = [col("values")[i].alias(name) for i, name in enumerate(recipe.targets)]
    is_sampled = (col("copies") > 0).alias("kept")
    return Mix(
        plan.select(
            "row.doc_id", *dimensions, "n_tokens", "rate", "copies", is_sampled
        ),
        shares,
    )


def mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return the sample described by `plan_mix`, keeping all columns of `docs` regardless of name.

    Each text is profiled once, and the copy counts are then joined back to the input rows.
    """
    join_key = row_key(*filter(None, recipe.columns))
    sampled = _sample_mix(docs, join_key.alias("row"), recipe).rows.filter("copies > 0")
    copy_counts = materialize(
        sampled.selectExpr("row AS key", "copies").distinct(), "chosen"
    )
    rows = lookup_join(docs.select(row_as_struct(), join_key), copy_counts, ["key"])
    return repeat_rows(rows.drop("key"), "copies").select("row.*")


def _sample_mix(docs: DataFrame, row: Column, recipe: MixConfig) -> Mix:
    targets = list(recipe.targets.values())
    if any(weight < 0 for weights in targets for weight in (weights or {}).values()):
        raise ValueError("target weights must not be negative")
    if not (
        recipe.keep > 0 and 0 < recipe.max_rate < np.inf and recipe.token_budget != 0
    ):
        raise ValueError("the sample's size and max_rate must be positive and finite")
    cell = array(
        *(_category(col("values")[i], weights) for i, weights in enumerate(targets))
    )
    rows = _add_sampling_columns(repartition_if_small(docs), row, recipe).withColumn(
        "cell", cell.cast("array<string>")
    )
    totals = (
        rows.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0")
    )
    cells, budget = _with_token_targets(materialize(totals, "totals"), recipe)
    cells = _rake(cells, range(len(targets))[::-1], budget, recipe)
    rates = cells.select("cell", "rate")
    joined = lookup_join(
        rows, broadcast(rates) if _fits_on_driver(cells) else rates, ["cell"], "left"
    )

    shares = _compute_shares(cells, budget, recipe)
    share_error = F.abs(col("share") - col("target"))
    if (
        worst_mismatch := shares.filter(share_error > SHARE_TOLERANCE)
        .orderBy(share_error.desc())
        .first()
    ):
        log.warning(
            "the corpus can't meet all targets: %s %r wants %.3g and has %.3g",
            *worst_mismatch,
        )
    rate = coalesce(F.round("rate", 12), lit(0.0))
    copies = ceil(rate - col("draw")).cast("int")
    return Mix(joined.withColumns({"rate": rate, "copies": copies}), shares)


def _add_sampling_columns(docs: DataFrame, row: Column, recipe: MixConfig) -> DataFrame:
    """Return each `row` with `n_tokens`, a hash-based uniform `draw` and its dimension `values`."""
    column_names = recipe.columns
    input_values = array(
        *((col(name) if name else lit(None)).cast("string") for name in column_names)
    )
    hash_bits = shiftrightunsigned(xxhash64(lit(recipe.seed), "doc_id", "text"), 11)
    profiled = docs.select(
        row,
        input_values.alias("values"),
        (hash_bits / float(1 << 53)).alias("draw"),
        text_profile(text_or_empty()).alias("profile"),
    ).select("row", "values", "draw", "profile.*")
    if all(column_names):
        return materialize(profiled.drop("terms"), "strata")
    rows = materialize(profiled, "strata")
    topic = fit_topics(rows, recipe.n_topics).assign("terms").cast("string")
    values = (
        col("values")[i] if name else topic for i, name in enumerate(column_names)
    )
    return rows.withColumn("values", evaluate_once(array(*values)))


def _category(value: Column, target_weights: Mapping[str, float] | None) -> Column:
    if target_weights is not None:
        value = when(
            array_contains(
                nested_literal(list(target_weights), "array<string>"), value
            ),
            value,
        )
    return coalesce(value, lit(OTHER))


def _with_token_targets(
    totals: DataFrame, recipe: MixConfig
) -> tuple[DataFrame, float]:
    """Return the cells with a positive weight in every dimension, and the token budget.

    For each dimension n, adds the cell's `value<n>` and that value's target share (`target<n>`) and
    token target (`goal<n>`). A cell is `full` if any of its values must be sampled at the maximum
    rate. `log_rate` is the initial log sampling rate for raking.
    """
    cells = totals.withColumn("full", lit(False))
    dimension_names = list(recipe.targets)
    explicit_weights = {}
    for i, target_weights in enumerate(recipe.targets.values()):
        cells = cells.withColumn(f"value{i}", col("cell")[i])
        if target_weights is not None:
            weight_map = nested_literal(
                {v: float(w) for v, w in target_weights.items()}, "map<string, double>"
            )
            explicit_weights[i] = try_element_at(weight_map, col(f"value{i}"))
            cells = cells.filter(explicit_weights[i] > 0)
    n_tokens = cells.agg(F.sum("tokens")).first()[0] or 1
    budget = min(
        recipe.token_budget or recipe.keep * n_tokens, recipe.max_rate * n_tokens
    )

    cells = cells.withColumn("log_rate", F.log(lit(budget / n_tokens)))
    for i, name in enumerate(dimension_names):
        key = f"value{i}"
        token_count = F.sum("tokens").alias("size")
        values = cells.groupBy(key).agg(token_count)
        values = values.withColumn(
            "weight", explicit_weights.get(i, col("size") ** recipe.exponent)
        )
        if (
            name == TOPIC
            and not recipe.topic_column
            and i not in explicit_weights
            and LANGUAGE in dimension_names[:i]
        ):
            topic_log_rate = expr("ln(weight / size)")
            reweighted = lookup_join(cells, values, [key]).withColumn(
                "log_rate", topic_log_rate
            )[cells.columns]
            cells = _rake(reweighted, [dimension_names.index(LANGUAGE)], budget, recipe)
            values = cells.groupBy(key).agg(
                token_count, F.sum(expr("tokens * rate")).alias("weight")
            )
        allocations = _allocate_budget(
            materialize(values, "values"), budget, recipe.max_rate
        )
        cells = lookup_join(
            cells, allocations.toDF(key, f"target{i}", f"goal{i}", "is_full"), [key]
        )
        cells = cells.withColumn("full", expr("full OR is_full")).drop("is_full")
        cells = materialize(cells, "cells")
    return cells, budget


def _allocate_budget(values: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """Return each value with its target share, its token target and whether it is at capacity.

    Uses water-filling: tokens are allocated in proportion to the weights, and the scale factor
    increases until the uncapped values cover the shortfall of the capped ones.
    """
    weight = col("weight")
    capacity = col("size") * max_rate
    total_weight = values.agg(F.sum(weight)).first()[0] or 1.0
    scale, prev_n_capped = budget / total_weight, 0
    while True:
        is_capped = weight * scale >= capacity
        sums = F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        n_capped, capped_tokens, uncapped_weight = values.agg(
            count_if(is_capped), *sums
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            token_target = least(weight * scale, capacity)
            return values.select(
                values.columns[0], weight / total_weight, token_target, is_capped
            )
        scale = (budget - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped


def _fits_on_driver(cells: DataFrame) -> bool:
    return cells.count() <= LOCAL_CELLS


def _rake(
    cells: DataFrame, order: Sequence[int], budget: float, recipe: MixConfig
) -> DataFrame:
    """Rake the dimensions in `order`. Each `rate` is a capped product of one factor per value."""
    rake_fn = _rake_in_memory if _fits_on_driver(cells) else _rake_distributed
    return rake_fn(cells.drop("rate"), order, budget, recipe)


def _momentum(iteration: int) -> float:
    """Return the momentum coefficient for an iteration (Nesterov, 1983).

    Raking converges slowly when dimensions are nearly nested, so later iterations are accelerated.
    """
    accelerated_steps = max(iteration - PLAIN_SWEEPS, 0)
    return accelerated_steps / (accelerated_steps + 3)


def _rake_in_memory(
    cells: DataFrame, dimensions: Sequence[int], budget: float, recipe: MixConfig
) -> DataFrame:
    table = cells.toArrow()
    tokens, is_capped = (table[name].to_numpy() for name in ("tokens", "full"))
    value_codes = [
        np.unique(table[f"value{i}"], return_inverse=True)[1] for i in dimensions
    ]
    token_targets = [table[f"goal{i}"].to_numpy() for i in dimensions]

    def to_capped_rates(log_rates: np.ndarray) -> np.ndarray:
        return np.where(
            is_capped,
            recipe.max_rate,
            np.exp(log_rates.clip(max=np.log(recipe.max_rate))),
        )

    log_rates = prev_log_rates = table["log_rate"].to_numpy()
    for iteration in range(MAX_SWEEPS):
        log_rates, prev_log_rates = (
            log_rates + _momentum(iteration) * (log_rates - prev_log_rates),
            log_rates,
        )
        start_rates = to_capped_rates(log_rates)
        for codes, token_target in zip(value_codes, token_targets):
            marginals = np.bincount(codes, tokens * to_capped_rates(log_rates))[codes]
            log_rates += np.log(token_target / marginals)
        if (
            tokens @ np.abs(to_capped_rates(log_rates) - start_rates)
            < recipe.tolerance * budget
        ):
            break
    raked_table = table.drop_columns("log_rate").append_column("log_rate", [log_rates])
    return cells.sparkSession.createDataFrame(
        raked_table.append_column("rate", [to_capped_rates(log_rates)])
    )


def _rake_distributed(
    cells: DataFrame, dimensions: Sequence[int], budget: float, recipe: MixConfig
) -> DataFrame:
    """Rake using Spark aggregations and joins, collecting only scalars to the driver."""
    clipped_rate = exp(least("log_rate", F.log(lit(recipe.max_rate))))
    rate = when(col("full"), recipe.max_rate).otherwise(clipped_rate)
    tokens = col("tokens")
    cells = cells.withColumn("earlier", log_rate := col("log_rate"))
    for iteration in range(MAX_SWEEPS):
        lookahead_log_rate = log_rate + _momentum(iteration) * (
            log_rate - col("earlier")
        )
        cells = cells.withColumns({"log_rate": lookahead_log_rate, "earlier": log_rate})
        cells = cells.withColumn("before", rate)
        for i in dimensions:
            marginals = cells.groupBy(f"value{i}").agg(
                F.sum(tokens * rate).alias("margin")
            )
            updated_log_rate = expr(f"log_rate + ln(goal{i} / margin)")
            cells = lookup_join(cells, marginals, [f"value{i}"]).withColumn(
                "log_rate", updated_log_rate
            )
            cells = materialize(cells.drop("margin"), "raked")
        (token_delta,) = cells.agg(F.sum(tokens * F.abs(rate - col("before")))).first()
        if token_delta < recipe.tolerance * budget:
            break
    return cells.withColumn("rate", rate)


def _compute_shares(cells: DataFrame, budget: float, recipe: MixConfig) -> DataFrame:
    cell_shares = union_batches(
        cells.select(
            lit(name).alias("dimension"),
            col(f"value{i}").alias("value"),
            col(f"target{i}").alias("target"),
            (expr("tokens * rate") / budget).alias("share"),
        )
        for i, name in enumerate(recipe.targets)
    )
    return cell_shares.groupBy("dimension", "value", "target").agg(
        F.sum("share").alias("share")
    )
