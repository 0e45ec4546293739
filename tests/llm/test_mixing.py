"""Test per-source mixing targets, and compare Pareto sampling with a sort-based reference."""

import numpy as np
import pytest

from tablewright.functions.hashing import uniform
from tablewright.llm import jobs, mixing
from tests.helpers import assert_same_rows, read_pandas
from tests.llm.helpers import DOCUMENTS_SCHEMA, split_words

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture
def lopsided(spark):
    """Return a skewed corpus of documents with 1 to 200 words, two thirds of them from one source."""
    return spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + pmod(hash(id), 200)) AS text",
        "if(id % 3 = 0, 'rare', 'hot') AS source",
    )


def test_job_meets_per_source_targets(spark, medium_data):
    docs = read_pandas(medium_data, "documents").set_index("doc_id")
    result = (
        jobs.mix_sources(spark, medium_data)
        .toPandas()
        .set_index("doc_id")
        .loc[docs.index]
    )
    assert list(result["size"]) == [len(split_words(text)) for text in docs.text]
    source_stats = result.groupby("source").agg(
        size=("size", "sum"),
        stated=("source_size", "max"),
        target=("target", "max"),
        taken=("taken", "sum"),
    )
    assert source_stats["size"].equals(
        source_stats.stated
    ) and source_stats.target.sum() == pytest.approx(result["size"].sum())
    target_per_weight = (source_stats.target / np.resize([5, 2, 1], len(source_stats)))[
        source_stats.target < 3 * source_stats["size"]
    ]
    assert target_per_weight.max() == pytest.approx(target_per_weight.min())
    assert (
        (source_stats.taken - source_stats.target).abs()
        <= result.groupby("source")["size"].max() / 2
    ).all()
    assert result.copies.between(0, 3).all()


def test_redistributes_excess_until_no_source_exceeds_repeat_cap(table):
    sizes = {"Z": 1, "a": 17, "é": 50, None: 172}
    docs = table(
        DOCUMENTS_SCHEMA,
        *[(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    weights = mixing.cyclic_weights(docs, [5, 2, 1])
    assert_same_rows(weights, [("Z", 5.0), ("a", 2.0), ("é", 1.0), (None, 5.0)])
    targets = mixing.plan_mix(docs, weights).select("source", "target")
    assert_same_rows(targets, [("Z", 3.0), ("a", 51.0), ("é", 31.0), (None, 155.0)])


@pytest.mark.parametrize("fixed", ["words", "documents"])
def test_sample_is_prefix_of_pareto_ranking(table, lopsided, fixed):
    settings = mixing.MixSettings(priority="size", fixed=fixed)
    plan_df = mixing.plan_mix(
        lopsided.repartition(7),
        table(WEIGHTS_SCHEMA, ("hot", 1), ("rare", 4)),
        settings,
    )
    for _, docs in (
        plan_df.selectExpr("*", f"{uniform('0L', 'doc_id', 'text')} AS u")
        .toPandas()
        .groupby("source")
    ):
        sizes = docs["size"].to_numpy()
        full_copies, remainder = divmod(docs.target.iloc[0], sizes.sum())
        inclusion_prob = sizes * remainder / (sizes @ sizes)
        order = np.argsort(
            (docs.u / (1 - docs.u)).to_numpy() / (inclusion_prob / (1 - inclusion_prob))
        )
        num_sampled = (
            np.abs(sizes[order].cumsum() - remainder).argmin() + 1
            if fixed == "words"
            else round(inclusion_prob.sum())
        )
        assert list(docs.copies.iloc[order]) == [full_copies + 1] * num_sampled + [
            full_copies
        ] * (len(docs) - num_sampled)
        for mask in (sizes <= 100, sizes > 100):
            assert (docs.copies[mask] - full_copies).mean() == pytest.approx(
                inclusion_prob[mask].mean(), abs=0.04
            )


def test_mixes_edge_case_rows_and_preserves_input_columns(
    table, odd_docs, odd_rows, as_if_large
):
    weights = table(WEIGHTS_SCHEMA, ("a", 1), ("b", 1e-3), (None, 1), ("é", None))
    mixed_df = mixing.mix(odd_docs, weights, mixing.MixSettings(share=9, max_repeats=2))
    assert (
        mixed_df.dtypes == odd_docs.dtypes
        and mixed_df.filter("size != 'own' OR copies != 'own'").isEmpty()
    )
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source"),
        [row for row in odd_rows if row[2] in ("a", "b")] * 2,
    )


def test_empty_input_returns_no_rows(no_docs):
    assert mixing.mix(no_docs, mixing.cyclic_weights(no_docs, [1])).count() == 0
