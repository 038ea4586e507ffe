"""Toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., NeurIPS 2017).

Reviews confirm toxic documents but rarely clean ones. Unlabelled text is a mixture of both with a known
class *prior*, so the negative-class risk is the risk on unlabelled text minus the prior times the risk
on toxic text. A negative estimate indicates overfitting, so it is clamped to zero.

The model is linear in word and stem count features. It is fitted on a bounded sample after feature
selection in Spark, and then scores the full text of each document in one pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.cluster import materialise, ship_package
from spendprint.llm.documents import DOC_ID, TEXT, sample_ids, select_texts
from spendprint.llm.text_arrays import (
    WORDS_ONLY,
    Ragged,
    Tokens,
    iter_bounded_batches,
    map_texts,
    leading_bytes,
)

THRESHOLD = 0.3

_STEM_BYTES = (4, 5, 6, 7)
_TYPICAL_WORDS = 256
_MIN_TOXIC_DOCS = 2
# G-test critical value at p = 0.05.
_SIGNIFICANCE_THRESHOLD = 3.84
# Adam decay rates for the first and second moments of the gradient.
_ADAM_BETAS = np.array([[0.9], [0.999]])


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. The ``most_*`` fields cap the sample sizes and the number of features."""

    most_toxic_docs: int = 5_000
    most_unlabelled_docs: int = 15_000
    most_features: int = 2_048
    steps: int = 300
    learning_rate: float = 0.1
    l2: float = 2e-4
    seed: int = 42


class ToxicityModel(NamedTuple):
    """Linear model over hashed ``features``. ``bias`` is the log-odds of a text that contains none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a score from 0 to 1 for each text; higher means more likely toxic."""
        return pa.array(
            _sigmoid(_Matrix.of(texts, self.features).times(self.weights) + self.bias)
        )


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a classifier on ``docs``, given the ``doc_id`` of each confirmed toxic document in ``toxic_ids``.

    ``prior`` is the toxic fraction of ``docs``. The confirmed documents should be a representative sample
    of the toxic ones. Null, duplicate and unknown ids are ignored. Each text is weighted by its number of
    sampled copies, because ``prior`` also counts duplicates. If no feature is significant, for example
    when there are no confirmed documents, the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    ship_package(docs.sparkSession)
    toxic = sample_ids(toxic_ids, settings.most_toxic_docs, settings.seed).withColumn(
        "toxic", F.lit(True)
    )
    unlabelled = sample_ids(
        docs, settings.most_unlabelled_docs, settings.seed
    ).withColumn("toxic", F.lit(False))
    sampled_docs = select_texts(docs).join(F.broadcast(toxic.union(unlabelled)), DOC_ID)
    sample = materialise(
        sampled_docs.groupBy(TEXT, "toxic").agg(
            F.count_distinct(DOC_ID).alias("copies")
        )
    )
    features = _select_significant_features(sample, settings.most_features)
    if not len(features):
        return ToxicityModel(features, np.empty(0), -np.inf)

    vector = map_texts(
        partial(_build_sparse_vectors, features),
        "struct<columns array<int>, values array<float>>",
    )
    vectors = sample.select(
        "toxic", "copies", F.xxhash64(TEXT).alias("order"), vector.alias("vector")
    )
    table = vectors.select("*", "vector.*").drop("vector").toArrow()
    table = table.sort_by([("toxic", "ascending"), ("order", "ascending")])
    columns = Ragged.of_lists(table["columns"])
    matrix = _Matrix(
        len(table),
        columns.row_of_values(),
        columns.values,
        Ragged.of_lists(table["values"]).values,
    )
    is_toxic = table["toxic"].to_numpy()
    copies = table["copies"].to_numpy()
    *weights, bias = _minimise_risk(
        matrix, len(features), is_toxic, copies, prior, settings
    )
    return ToxicityModel(features, np.array(weights), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite the ``score`` column of ``docs``. The score depends only on the text.

    Null or empty text scores the same as any text with no model features. Ids may be null or duplicated.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged and including duplicates."""
    return docs.where(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    ship_package(docs.sparkSession)
    return map_texts(model.scores, "double")


class _Matrix(NamedTuple):
    """Sparse document-feature matrix in coordinate (COO) format."""

    texts: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, features: np.ndarray) -> "_Matrix":
        """Compute sublinear term frequencies, mildly length-normalised as long texts match more words by chance."""
        cells = []
        feature_groups = list(_extract_hashed_features(texts))
        for hashes in feature_groups:
            columns = (
                pc.index_in(hashes.values, pa.array(features)).fill_null(-1).to_numpy()
            )
            matched = Ragged(columns, hashes.bounds).where(columns >= 0)
            cells.append(matched.row_of_values() << 32 | matched.values)
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        rows, columns = np.divmod(cells, 2**32)
        return cls(
            len(texts),
            rows,
            columns,
            np.sqrt(counts / (1 + feature_groups[0].sizes[rows] / _TYPICAL_WORDS)),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per feature."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.texts)


def _extract_hashed_features(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the word hashes of each text, then the stems of each length, which generalise to unseen word forms."""
    words = Tokens.of(texts, WORDS_ONLY)
    yield Ragged(words.hashes().values.view(np.int64), words.bounds)
    for length in _STEM_BYTES:
        stem_starts = Ragged(words.starts, words.bounds).where(
            words.ends - words.starts > length
        )
        yield Ragged(
            leading_bytes(words.data, stem_starts.values, length).view(np.int64),
            stem_starts.bounds,
        )


def _build_sparse_vectors(features: np.ndarray, texts: pa.Array) -> pa.Array:
    matrix = _Matrix.of(texts, features)
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    arrays = matrix.columns.astype(np.int32), matrix.values.astype(np.float32)
    list_arrays = [Ragged(array, offsets).to_lists() for array in arrays]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for doc_features in map(Ragged.distinct, _extract_hashed_features(batch[TEXT])):
            features, inverse, doc_counts = np.unique(
                doc_features.values, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse[np.repeat(is_toxic, doc_features.sizes)],
                minlength=len(features),
            )
            yield pa.record_batch(
                {"feature": features, "toxic": toxic_counts, "docs": doc_counts}
            )


def _select_significant_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features overrepresented in toxic relative to unlabelled texts, ranked by G statistic.

    Copy counts are ignored here; otherwise the words of one heavily duplicated text would dominate.
    """
    base_rate = sample.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    counts = sample.mapInArrow(_count_documents, "feature long, toxic long, docs long")
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")
    )
    rate = F.col("toxic") / F.col("docs")
    divergence = rate * F.log(rate / base_rate) + F.zeroifnull(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    )
    significant = totals.withColumn("g", 2 * F.col("docs") * divergence).where(
        (rate > base_rate)
        & (F.col("toxic") >= _MIN_TOXIC_DOCS)
        & (F.col("g") >= _SIGNIFICANCE_THRESHOLD)
    )
    return (
        significant.orderBy(F.desc("g"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _minimise_risk(
    matrix: _Matrix,
    features: int,
    is_toxic: np.ndarray,
    copies: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Minimise the non-negative PU risk under sigmoid loss with Adam. Return the weights followed by the bias."""
    toxic_counts = copies * is_toxic
    unlabelled_counts = copies * ~is_toxic
    pos_weights = prior * toxic_counts / toxic_counts.sum()
    neg_weights = unlabelled_counts / unlabelled_counts.sum() - pos_weights
    parameters = np.zeros(features + 1)
    moments = np.zeros((2, features + 1))
    for step in range(1, settings.steps + 1):
        weights = parameters[:-1]
        scores = _sigmoid(matrix.times(weights) + parameters[-1])
        neg_risk = neg_weights @ scores
        d_logits = (neg_weights * (neg_risk > 0) - pos_weights) * scores * (1 - scores)
        d_weights = (
            np.bincount(matrix.columns, matrix.values * d_logits[matrix.rows], features)
            + settings.l2 * weights
        )
        gradient = np.append(d_weights, d_logits.sum())

        moments = _ADAM_BETAS * moments + (1 - _ADAM_BETAS) * [gradient, gradient**2]
        first_moment, second_moment = moments / (1 - _ADAM_BETAS**step)
        parameters -= (
            settings.learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12)
        )
        # Keep weights non-negative: features were selected as toxicity signals, so no word may offset another.
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
