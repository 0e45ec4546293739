"""A text quality classifier based on Zstandard dictionary compression.

One dictionary is trained on text labelled good and one on text labelled bad. The main feature is the
difference between a text's two compressed sizes, normalised by its uncompressed size, and Platt scaling
converts it to a probability (Platt, 1999). Calibration requires held-out data, so the labelled texts are
split into two folds. Each fold trains a dictionary pair, and its features are computed with the other
fold's pair. New texts are scored using both pairs.

A difference near zero is ambiguous: the text may match neither dictionary, or be so repetitive that it
compresses well with either. A second feature, the better of the two compression ratios, separates these cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.sql import aliased_columns
from tablewright.llm.columns import TEXT_OR_EMPTY, select_id_and_text
from tablewright.llm.dictionaries import (
    make_compressor,
    sample_chunks,
    train_dictionary,
)
from tablewright.shipping import ship_package
from tablewright.workspace import scratch_tables

BAD, GOOD = 0, 1
_FOLDS = (0, 1)

# Additive smoothing for sizes, so that short texts give a weak signal and empty texts give none.
_SMOOTHING_BYTES = 64

# Limits dictionary size, since a dictionary that can hold most of its training sample would overfit.
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 3


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    Attributes:
        max_rows_per_label: maximum number of training documents per label.
        dictionary_pieces: maximum number of chunks sampled from those documents to train each dictionary.
        dictionary_bytes: maximum dictionary size.
        piece_bytes: maximum chunk size for compression. In a single long frame, back-references into the
            text would dominate the dictionary and the signal would weaken with text length.
        level: Zstandard compression level.
        seed: random seed for sampling.
    """

    max_rows_per_label: int = 5_000
    dictionary_pieces: int = 4_000
    dictionary_bytes: int = 65_536
    piece_bytes: int = 512
    level: int = 3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: (bad, good) dictionary pairs, plus the calibration intercept and two slopes."""

    dictionaries: Sequence[tuple[bytes, bytes]]
    piece_bytes: int
    level: int
    coefficients: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that a document is good, based only on its full ``text``.

        Null text is treated as empty, and empty text is scored as neutral and incompressible. Identical
        texts get identical scores, other columns are preserved, and empty input gives empty output.
        No shuffle is required, so streaming DataFrames are also supported.
        """
        ship_package(docs.sparkSession)
        return docs.withColumn("score", self._probability())

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, without adding a score column."""
        ship_package(docs.sparkSession)
        return docs.filter(self._probability() >= threshold)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the normalised size difference and the log of the best compression ratio for each UTF-8 text."""
        frame_options = {"write_content_size": False, "write_dict_id": False}
        compressors = [
            make_compressor(zdict, self.level, **frame_options)
            for pair in self.dictionaries
            for zdict in pair
        ]
        sizes = np.full((len(texts), len(compressors) + 1), float(_SMOOTHING_BYTES))
        for row, text in enumerate(texts.to_pylist()):
            num_chunks = -(-len(text) // self.piece_bytes)
            chunks = [
                text[len(text) * n // num_chunks : len(text) * (n + 1) // num_chunks]
                for n in range(num_chunks)
            ]
            sizes[row] += [
                *(
                    sum(len(compressor.compress(chunk)) for chunk in chunks)
                    for compressor in compressors
                ),
                len(text),
            ]
        bad_size = sizes[:, 0:-1:2].mean(axis=1)
        good_size = sizes[:, 1:-1:2].mean(axis=1)
        raw_size = sizes[:, -1]
        return np.column_stack(
            [
                (bad_size - good_size) / raw_size,
                np.log(np.minimum(bad_size, good_size) / raw_size),
            ]
        )

    def _probability(self) -> Column:
        def predict_probability(texts: pa.Array) -> pa.Array:
            intercept, *slopes = self.coefficients
            return pa.array(
                _sigmoid(intercept + (self.evidence(texts) * slopes).sum(axis=1))
            )

        return F.arrow_udf(predict_probability, "double")(
            F.expr(f"binary({TEXT_OR_EMPTY})")
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a classifier on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each label is sampled by hash. The sample is split into two folds by text hash, so duplicate texts
    cannot leak across folds. Calibration reweights the labels to their proportions among all labelled rows.

    Null, unmatched and conflicting labels are dropped, and duplicate rows count once. If only one class
    is present, all scores are close to that label. With no labels, all scores are 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    doc_labels = (
        labels.filter(f"doc_id IS NOT NULL AND quality IN ({BAD}, {GOOD})")
        .groupBy(*aliased_columns(doc_id="bigint(doc_id)"))
        .agg(
            *aliased_columns(
                label="if(min(quality) = max(quality), int(min(quality)), NULL)"
            )
        )
    )
    with scratch_tables(spark) as store:
        valid_labels = store(
            doc_labels.filter("label IS NOT NULL").join(
                docs.select("doc_id"), "doc_id", "semi"
            )
        )
        counts = dict(valid_labels.groupBy("label").count().collect())
        sort_key = F.expr(f"xxhash64({settings.seed}L, doc_id)")
        bad, good = (
            valid_labels.filter(f"label = {n}")
            .orderBy(sort_key)
            .limit(settings.max_rows_per_label)
            for n in (BAD, GOOD)
        )
        labelled_docs = (
            select_id_and_text(docs)
            .join(F.broadcast(bad.unionByName(good)), "doc_id")
            .distinct()
        )
        sample = store(
            labelled_docs.selectExpr(
                "label", "binary(text) AS text", "pmod(xxhash64(text), 2) AS half"
            )
        )
        folds = [sample.filter(f"half = {fold}") for fold in _FOLDS]
        pairs = run_concurrently(
            spark, *(partial(_train_dictionaries, fold, settings) for fold in folds)
        )
        model = QualityModel(pairs, settings.piece_bytes, settings.level)
        feature_jobs = (
            partial(
                _collect_features, replace(model, dictionaries=[pairs[1 - n]]), folds[n]
            )
            for n in _FOLDS
        )
        out_of_fold_rows = sorted(
            row for rows in run_concurrently(spark, *feature_jobs) for row in rows
        )
    if not out_of_fold_rows:
        return model
    features, sample_labels = map(np.array, zip(*out_of_fold_rows))
    class_weights = np.array(
        [
            max(counts.get(label, 0) / settings.max_rows_per_label, 1.0)
            for label in (BAD, GOOD)
        ]
    )
    return replace(
        model,
        coefficients=_fit_logistic(
            features, sample_labels, class_weights[sample_labels]
        ),
    )


def _train_dictionaries(
    sample: DataFrame, settings: QualitySettings
) -> tuple[bytes, bytes]:
    """Train a (bad, good) dictionary pair.

    Both use the same size and number of chunks. Otherwise the better-trained one would compress every text better.
    """

    def collect_chunks(label: int) -> list[bytes]:
        texts = sample.filter(f"label = {label} AND length(text) > 0").select("text")
        chunks = sample_chunks(
            texts, "text", settings.piece_bytes, settings.dictionary_pieces
        )
        return list(dict.fromkeys(bytes(row.text) for row in chunks.collect()))

    bad, good = run_concurrently(
        sample.sparkSession, partial(collect_chunks, BAD), partial(collect_chunks, GOOD)
    )
    bad, good = bad[: len(good)], good[: len(bad)]
    sample_bytes = min(sum(map(len, bad)), sum(map(len, good)))
    size = min(
        settings.dictionary_bytes, sample_bytes // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
    )
    return train_dictionary(bad, size, settings.level), train_dictionary(
        good, size, settings.level
    )


def _collect_features(model: QualityModel, sample: DataFrame) -> list[Row]:
    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.array(model.evidence(texts).tolist(), pa.list_(pa.float64()))

    return sample.select(
        F.arrow_udf(compute_features, "array<double>")("text"), "label"
    ).collect()


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a weighted logistic regression using Newton's method on standardised features.

    Platt's label smoothing keeps the coefficients finite on separable data.
    """
    good_weight = weights[labels == GOOD].sum()
    bad_weight = weights[labels == BAD].sum()
    targets = np.where(
        labels == GOOD, (good_weight + 1) / (good_weight + 2), 1 / (bad_weight + 2)
    )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / std])
    l2_penalty = 0.01

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * params @ params
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        probs = _sigmoid(design @ coefs)
        hessian = (
            design.T * (weights * probs * (1 - probs))
        ) @ design + l2_penalty * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design.T @ (weights * (targets - probs)) - l2_penalty * coefs
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    slopes = coefs[1:] / std
    return float(coefs[0] - mean @ slopes), *slopes.tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
