"""End-to-end tests that each pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.helpers import read_pandas
from tests.llm.helpers import replace_words, split_words


@pytest.fixture
def stage_results(spark, medium_data, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on given documents and returns each stage's input and the final output."""

    def run_pipeline(docs) -> list[pd.DataFrame]:
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        read_pandas(medium_data, "labels").to_parquet(tmp_path / "labels.parquet")
        stage_inputs = []

        def capture_input(stage):
            def wrapper(spark, input_df, data_dir):
                assert input_df.dtypes == docs.dtypes
                stage_inputs.append(
                    input_df.select("doc_id", "text")
                    .toArrow()
                    .to_pandas(types_mapper=pd.ArrowDtype)
                )
                return stage(spark, input_df, data_dir)

            return wrapper

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        packed = (
            corpus_pipeline.run(spark, str(tmp_path))
            .toArrow()
            .to_pandas(types_mapper=pd.ArrowDtype)
        )
        return [*stage_inputs, packed]

    return run_pipeline


def test_applies_every_stage_to_corpus_with_edge_case_rows(
    spark, medium_data, table, odd_docs, stage_results
):
    labelled = read_pandas(medium_data, "documents").merge(
        read_pandas(medium_data, "labels")
    )
    good_text = labelled[
        (labelled.quality == 1) & labelled.n_chars.between(2000, 4000)
    ].text.iloc[0]
    # Synthetic data: duplicates, plus noisy text of the kind labelled as low quality.
    rng = random.Random(0)
    synthetic_docs = table(
        "doc_id bigint, text string",
        (
            5001,
            " ".join(word + 3 * rng.choice("$%&#*") for word in split_words(good_text)),
        ),
        (5002, f"{good_text}\n\n\n\n"),
        (5003, good_text),
        (5004, replace_words(good_text, 100)),
    )
    docs = spark.read.parquet(f"{medium_data}/documents.parquet").filter("doc_id > 10")
    for extra_docs in (synthetic_docs, odd_docs):
        docs = docs.unionByName(extra_docs, allowMissingColumns=True)
    raw, classified, exact_deduped, near_deduped, mixed, packed = stage_results(docs)

    assert {5002, 5003, 5004} == set(classified.doc_id) & {5001, 5002, 5003, 5004}
    assert (
        labelled[(labelled.quality == 1) & (labelled.doc_id > 10)]
        .doc_id.isin(classified.doc_id.dropna())
        .mean()
        > 0.97
    )
    assert (
        labelled[labelled.quality == 0].doc_id.isin(classified.doc_id.dropna()).mean()
        < 0.3
    )
    assert {5002, 5004} == set(exact_deduped.doc_id) & {5002, 5003, 5004}
    assert exact_deduped.text.is_unique and 5004 not in set(near_deduped.doc_id)
    assert (
        len(raw)
        > len(classified)
        > len(exact_deduped)
        > len(near_deduped)
        > mixed.doc_id.nunique()
    )
    assert mixed.doc_id.value_counts().max() in (2, 3)
    words_before, words_after = (
        sum(len(split_words(text)) for text in df.text.fillna(""))
        for df in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.1)
    assert Counter(packed.doc_id[packed.piece == 0]) == Counter(mixed.doc_id)


def test_empty_input_passes_through_all_stages(no_docs, stage_results):
    assert [len(df) for df in stage_results(no_docs)] == [0] * 6
