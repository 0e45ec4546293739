"""Tests for the held-out accuracy and calibration of the compression-based quality classifier."""

import zlib

import numpy as np
import pytest

from tablewright.llm import jobs
from tablewright.llm.quality import QualitySettings, fit_quality
from tests.helpers import column, read_pandas

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def scores(spark, medium_data):
    return (
        jobs.score_quality(spark, medium_data)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


def test_held_out_predictions_are_accurate_and_calibrated(scores, medium_data):
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert scores.score.between(0, 1).all() and list(scores.predicted) == list(
        scores.score >= 0.3
    )
    held_out = scores[scores.held_out].merge(read_pandas(medium_data, "labels"))
    assert (held_out.predicted == held_out.quality).mean() >= 0.93
    assert held_out.predicted[held_out.quality == 1].mean() >= 0.97
    assert (
        np.mean((held_out.score - held_out.quality) ** 2) < 0.5 * held_out.quality.var()
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, scores, medium_data, tmp_path
):
    labels = read_pandas(medium_data, "labels")
    is_held_out = labels.doc_id.isin(scores.doc_id[scores.held_out])
    labels.assign(
        quality=labels.quality.mask(is_held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    docs = read_pandas(medium_data, "documents").assign(lang="xx", source="one")
    docs[::-1].to_parquet(tmp_path / "documents.parquet")
    rescored = (
        jobs.score_quality(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert rescored.equals(scores)


def test_edge_case_scores_depend_only_on_text(spark, medium_data, odd_docs, odd_rows):
    docs, labels = (
        spark.read.parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality(
        docs, labels.union(labels), QualitySettings(max_rows_per_label=100)
    )
    scored = model.score(odd_docs).collect()
    assert len(scored) == len(odd_rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {text or "" for _, text, _ in odd_rows}
    )
    filtered = model.keep_good(odd_docs, 0.3)
    assert filtered.dtypes == odd_docs.dtypes and filtered.count() == sum(
        row.score >= 0.3 for row in scored
    )


def test_scores_are_neutral_without_valid_labels(table, odd_docs, no_docs):
    invalid_labels = table(LABELS_SCHEMA, (1, 0), (1, 1), (2, None), (None, 1), (99, 0))
    assert set(
        column(fit_quality(odd_docs, invalid_labels).score(odd_docs), "score")
    ) == {0.5}
    assert fit_quality(no_docs, table(LABELS_SCHEMA)).score(no_docs).count() == 0


def test_single_class_training_biases_scores_towards_that_class(table, odd_docs):
    model = fit_quality(
        odd_docs,
        table(LABELS_SCHEMA, *((doc_id, 1) for doc_id in (1, 2, 3, 4, 5, 6, -7))),
    )
    assert min(column(model.score(odd_docs), "score")) > 0.5
