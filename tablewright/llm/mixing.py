"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), in pure Spark SQL.

If a source's target is 2.3 times its word count, every document is included twice. The remaining 0.3 is
sampled without replacement: each document has an inclusion probability ``p`` and a uniform random draw
``u``, documents are ranked by ``(u / (1 - u)) / (p / (1 - p))``, and the ranking is cut off where the sample
reaches its required size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import uniform
from tablewright.functions.sql import to_column_map, double, lookup, aliased_columns
from tablewright.llm.columns import WORD_COUNT, unique_column_name
from tablewright.operators.joins import join_group_stats
from tablewright.operators.ordering import with_global_row_number
from tablewright.workspace import Store, materialize, scratch_tables

# Equi-joins never match null, so use a null-safe join key that treats null as a source of its own.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    Attributes:
        share: the output word count, as a multiple of the total word count of all sources.
        max_repeats: the cap on a source's target as a multiple of its size, and on the copies of a document.
        priority: a SQL expression over a document's columns and its ``size`` in words. Within a source,
            inclusion probabilities are proportional to it. The default slightly favours longer documents.
        fixed: whether each sample's size is fixed in ``words``, which meets the target to within half a
            document, or in ``documents``, which meets it on average.
        seed: the random seed for sampling.
    """

    share: float = 1.0
    max_repeats: int = 3
    priority: str = "log2(1 + size)"
    fixed: Literal["words", "documents"] = "words"
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    numbered = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    return numbered.selectExpr(
        "source",
        f"{lookup(cycle, f'int((place - 1) % {len(cycle)})', 'double')} AS weight",
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    Targets are proportional to the ``weight`` of each ``source``. Any excess over ``max_repeats`` times a
    source's size is redistributed to the other sources by weight. Random draws are hashes of id and text,
    so the result is deterministic.

    A null source is treated as a separate source, and a source without a positive weight has target 0. A
    null or empty text has size 0 and gets only its source's guaranteed copies; long texts are never
    truncated. A row with a null id is still sampled by its text. Duplicate rows tie in the ranking and are
    sampled together or not at all. Other columns are passed through, and empty input gives empty output.
    """
    if settings.fixed not in ("words", "documents"):
        raise ValueError(
            f"a sample is fixed in words or in documents, not in {settings.fixed!r}"
        )
    sized_docs = docs.withColumn("size", F.expr(WORD_COUNT))
    priority = f"greatest(nanvl(double({settings.priority}), 0), 0)"
    draw = uniform(f"{settings.seed}L", "doc_id", "text")
    with scratch_tables(docs.sparkSession) as store:
        doc_stats = store(
            sized_docs.select(
                *aliased_columns(
                    key=_SOURCE_KEY, size="size", priority=priority, draw=draw
                )
            )
        )
        source_targets = store(
            _with_targets(store(_source_totals(doc_stats, weights)), settings)
        )
        cutoffs = _compute_rank_cutoffs(
            join_group_stats(doc_stats, source_targets, ["key"]), settings.fixed, store
        )
        source_plans = materialize(source_targets.join(cutoffs, "key", "left"))
    key_col = unique_column_name(sized_docs, "_key")
    plan_col = unique_column_name(sized_docs, "_plan")
    docs_with_plan = join_group_stats(
        sized_docs.selectExpr("*", f"{_SOURCE_KEY} AS {key_col}"),
        source_plans.selectExpr(
            f"key AS {key_col}",
            f"struct(source_size, target, whole, scale, cut) AS {plan_col}",
        ),
        [key_col],
    )
    rank = _pareto_rank(draw, _inclusion_probability(priority, f"{plan_col}.scale"))
    new_columns = {
        "source_size": f"{plan_col}.source_size",
        "target": f"{plan_col}.target",
        "copies": f"{plan_col}.whole + if(size > 0 AND {rank} <= {plan_col}.cut, 1, 0)",
    }
    return docs_with_plan.withColumns(to_column_map(new_columns)).drop(
        key_col, plan_col
    )


def mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the mixed corpus: each input row, unchanged, repeated by the ``copies`` that ``plan_mix`` assigns."""
    row_col = unique_column_name(docs, "_row")
    docs_with_plan = plan_mix(
        docs.selectExpr("*", f"struct(*) AS {row_col}"), weights, settings
    )
    return docs_with_plan.selectExpr(f"inline(array_repeat({row_col}, copies))")


def _inclusion_probability(priority: str, scale: str) -> str:
    return f"least({priority} * {scale}, 1D)"


def _pareto_rank(draw: str, probability: str) -> str:
    """Return SQL for the draw's odds divided by the inclusion odds: 0 at probability 1, infinity at probability 0."""
    return f"coalesce(try_divide({draw} * (1 - {probability}), (1 - {draw}) * {probability}), double('inf'))"


def _source_totals(doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
    totals = doc_stats.groupBy("key").agg(
        *aliased_columns(
            source_size="sum(size)", mass="sum(priority * size)", num_docs="count(*)"
        )
    )
    positive_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    source_weights = positive_weights.groupBy(*aliased_columns(key=_SOURCE_KEY)).agg(
        *aliased_columns(weight="double(sum(weight))")
    )
    return totals.join(source_weights, "key", "left").fillna({"weight": 0.0})


def _with_targets(totals: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's sampling parameters.

    These are the ``target`` word count, the guaranteed copies (``whole``), the words left to sample
    (``rest``), and the factor that converts priority to inclusion probability (``scale``).
    """
    cap = f"double({settings.max_repeats} * source_size)"
    words_per_weight = _solve_words_per_weight(totals, cap, settings.share)
    return (
        totals.selectExpr(
            "*",
            f"if(weight > 0, least(weight * {double(words_per_weight)}, {cap}), 0D) AS target",
        )
        .selectExpr(
            "*", "int(floor(coalesce(try_divide(target, source_size), 0))) AS whole"
        )
        .selectExpr("*", "target - whole * source_size AS rest")
        .selectExpr("*", "coalesce(try_divide(rest, mass), 0D) AS scale")
    )


def _solve_words_per_weight(totals: DataFrame, cap: str, share: float) -> float:
    """Find the words per unit weight by water-filling: redistribute capped sources' excess until no more hit the cap."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = f"weight * {double(words_per_weight)} >= {cap}"
        num_capped, remaining_words, uncapped_weight = totals.selectExpr(
            f"count_if({is_capped})",
            f"{double(share)} * sum(source_size) - sum(if({is_capped}, {cap}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _compute_rank_cutoffs(
    doc_stats: DataFrame, size_unit: str, store: Store
) -> DataFrame:
    """Return each source's cutoff, the maximum rank included in its sample.

    To avoid sorting a whole source, its ``n`` ranks are aggregated into about ``sqrt(n)`` buckets, and only
    the bucket containing the cutoff is sorted. Neither window sees more than about ``sqrt(n)`` rows.
    """
    amount, quota = (
        ("size", "max(rest)") if size_unit == "words" else ("1L", "sum(expected)")
    )
    # A rank scaled by the source's mean odds is roughly the odds of a uniform variable, so buckets fill evenly.
    normalized_rank = "1 - 1 / (1 + rank * rest / (source_size - rest))"
    ranked = (
        doc_stats.filter("size > 0 AND rest > 0")
        .selectExpr("*", f"{_inclusion_probability('priority', 'scale')} AS inclusion")
        .selectExpr(
            "*", f"{_pareto_rank('draw', 'inclusion')} AS rank", f"{amount} AS amount"
        )
        .selectExpr("*", f"int(({normalized_rank}) * sqrt(num_docs)) AS range")
    )
    buckets = ranked.groupBy("key", "range").agg(
        *aliased_columns(
            amount="sum(amount)",
            expected="sum(inclusion)",
            rest="max(rest)",
            last_rank="max(rank)",
        )
    )
    bucket_window = "OVER (PARTITION BY key ORDER BY range)"
    running_totals = buckets.selectExpr(
        "key",
        "range",
        "amount",
        f"least({quota} OVER (PARTITION BY key), sum(amount) OVER (PARTITION BY key)) AS due",
        f"sum(amount) {bucket_window} - amount AS before",
        f"lag(last_rank) {bucket_window} AS rank_before",
    )
    cutoff_buckets = store(
        running_totals.filter("before < due AND due <= before + amount").drop("amount")
    )
    rank_groups = join_group_stats(ranked, cutoff_buckets, ["key", "range"]).groupBy(
        "key", "due", "before", "rank_before", "rank"
    )
    cumulative = rank_groups.agg(*aliased_columns(amount="sum(amount)")).selectExpr(
        "*", "before + sum(amount) OVER (PARTITION BY key ORDER BY rank) AS reached"
    )
    return cumulative.groupBy("key").agg(
        *aliased_columns(cut="max(if(reached - amount / 2 <= due, rank, rank_before))")
    )
