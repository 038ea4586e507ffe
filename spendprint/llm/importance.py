"""Select documents that resemble a high-quality target set by importance resampling (Xie et al., NeurIPS 2023).

Target and raw text each get a bag-of-features model over hashed unigrams and bigrams of words and
punctuation runs. A document's log weight is its log-likelihood ratio under the two models. Adding Gumbel
noise and taking the top k then samples without replacement in proportion to the weights.

The corpus is never shuffled and is scanned twice: once to count features and once to compute weights.
Only the weights are ranked.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.cluster import materialise, ship_package
from spendprint.llm.documents import DOC_ID, TEXT, row_key, sample_ids, select_texts
from spendprint.llm.text_arrays import (
    WORDS_AND_MARKS,
    Ragged,
    Tokens,
    iter_bounded_batches,
    map_texts,
    ngram_hashes,
)
from spendprint.operators.ordering import with_position


@dataclass(frozen=True)
class ImportanceSettings:
    """Settings for fitting the raw model on all documents and the target model on up to ``most_target_docs``.

    Target counts are smoothed towards the raw distribution with an average of ``prior_per_bucket``
    pseudo-counts per bucket, so features missing from a small target set are not over-penalised.
    """

    buckets: int = 2**14
    most_target_docs: int = 100_000
    prior_per_bucket: float = 10.0
    seed: int = 42


def fit_log_ratios(
    docs: DataFrame,
    targets: DataFrame,
    settings: ImportanceSettings = ImportanceSettings(),
) -> np.ndarray:
    """Compute each feature bucket's log probability ratio between the target text and all of ``docs``.

    ``targets`` holds the ``doc_id`` of high-quality documents; null, duplicate and unknown ids are ignored.
    With no target text, every log ratio is 0 and resampling is uniform.
    """
    ship_package(docs.sparkSession)
    target_ids = sample_ids(
        targets, settings.most_target_docs, settings.seed
    ).withColumn("is_target", F.lit(True))
    flagged_texts = (
        select_texts(docs)
        .join(F.broadcast(target_ids), DOC_ID, "left")
        .select(TEXT, "is_target")
    )
    partition_counts = flagged_texts.mapInArrow(
        partial(_count_features, settings.buckets), "bucket long, raw long, target long"
    )
    totals = partition_counts.groupBy("bucket").sum("raw", "target").toArrow()

    raw_counts, target_counts = np.zeros((2, settings.buckets))
    bucket_ids, raw_counts[bucket_ids], target_counts[bucket_ids] = (
        column.to_numpy() for column in totals.columns
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = (
        target_counts + settings.prior_per_bucket * settings.buckets * raw_probs
    )
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 42
) -> DataFrame:
    """Return ``(doc_id, log_weight, draw, rank, kept)`` for each row of ``docs``, ignoring extra columns.

    ``draw`` is the log weight plus Gumbel noise that depends only on the seed, id and text. ``rank``
    starts at 1 in descending order of draw, and the top ``share`` fraction of rows, rounded up, is kept.
    Null or blank text has log weight 0. Duplicate rows get the same draw and consecutive ranks.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    ship_package(docs.sparkSession)
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key()), 12) + 0.5
    ) / 2**52
    weighted_docs = materialise(
        select_texts(docs)
        .select(
            DOC_ID,
            map_texts(partial(_compute_log_weights, log_ratios), "double").alias(
                "log_weight"
            ),
            uniform.alias("u"),
        )
        .select(
            DOC_ID,
            "log_weight",
            (F.col("log_weight") - F.log(-F.log("u"))).alias("draw"),
        )
        .withColumn("tie_breaker", F.monotonically_increasing_id())
    )
    sample_size = math.ceil(round(share * weighted_docs.count(), 6))
    rank = F.col("position")
    return with_position(
        weighted_docs, [], [F.desc("draw"), DOC_ID, "tie_breaker"]
    ).select(
        DOC_ID,
        "log_weight",
        "draw",
        rank.alias("rank"),
        (rank <= sample_size).alias("kept"),
    )


def _extract_hashed_features(texts: pa.Array, buckets: int) -> Iterator[Ragged]:
    token_hashes = Tokens.of(texts, WORDS_AND_MARKS).hashes()
    for hashes in (token_hashes, ngram_hashes(token_hashes, 2)):
        yield Ragged((hashes.values % buckets).view(np.int64), hashes.bounds)


def _count_features(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, buckets), np.int64)
    for batch in iter_bounded_batches(batches):
        is_target = batch["is_target"].is_valid().to_numpy(zero_copy_only=False)
        for features in _extract_hashed_features(batch[TEXT], buckets):
            raw_counts += np.bincount(features.values, minlength=buckets)
            target_counts += np.bincount(
                features.values[np.repeat(is_target, features.sizes)], minlength=buckets
            )
    yield pa.record_batch(
        {"bucket": np.arange(buckets), "raw": raw_counts, "target": target_counts}
    ).filter(raw_counts > 0)


def _compute_log_weights(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    ngram_weights = [
        Ragged(log_ratios[bucket_ids], bounds).sums()
        for bucket_ids, bounds in _extract_hashed_features(texts, len(log_ratios))
    ]
    return pa.array(sum(ngram_weights))
