import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendprint.llm.importance import ImportanceSettings, fit_log_ratios, resample
from spendprint.llm.jobs import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import edge_case_docs, read_columns, table


def test_log_weights_match_ngram_log_likelihood_ratio(spark):
    docs = [
        (1, "good plain words, good words"),
        (2, "plain words again"),
        (3, "BUY!! buy!! words"),
        (4, "again"),
    ]
    settings = ImportanceSettings(buckets=2**18, prior_per_bucket=0.001)
    docs_df = table(spark, docs)
    log_ratios = fit_log_ratios(docs_df, docs_df.where("doc_id <= 2"), settings)
    weights_df = resample(docs_df, log_ratios, share=1).select("doc_id", "log_weight")

    tokens = [re.findall(r"\w+|[^\w\s]+", text.lower()) for _, text in docs]
    features = [
        [*doc_tokens, *(list(pairwise(doc_tokens)) or [tuple(doc_tokens)])]
        for doc_tokens in tokens
    ]
    raw_counts = Counter(sum(features, []))
    target_counts = Counter(sum(features[:2], []))
    prior = settings.prior_per_bucket * settings.buckets

    def log_ratio(feature) -> float:
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + settings.buckets)
        return math.log(
            (target_counts[feature] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    assert_same_rows(
        weights_df,
        [
            (doc_id, sum(map(log_ratio, doc_features)))
            for (doc_id, _), doc_features in zip(docs, features)
        ],
    )


def test_small_sample_selects_documents_in_proportion_to_weight(spark):
    docs_df = table(
        spark, [(doc_id, "word" if doc_id % 2 else "") for doc_id in range(40_000)]
    )
    # A one-word text has two features, giving it three times the weight of an empty text.
    sampled_rows = (
        resample(docs_df, np.full(8, math.log(3) / 2), share=0.03)
        .where("kept")
        .collect()
    )
    assert len(sampled_rows) == 1200
    assert np.mean([row.doc_id % 2 for row in sampled_rows]) == pytest.approx(
        0.75, abs=0.04
    )


def test_empty_target_ranks_edge_cases_uniformly_regardless_of_partitioning(spark):
    docs_df = table(spark, edge_case_docs())
    log_ratios = fit_log_ratios(docs_df, table(spark, [(None, ""), (-1, "")]))
    rows = resample(docs_df, log_ratios, 0.3).orderBy("rank").collect()
    assert np.allclose(log_ratios, 0)
    assert [(row.rank, row.kept) for row in rows] == [
        (rank, rank <= 6) for rank in range(1, 19)
    ]
    assert all(prev_row.draw >= next_row.draw for prev_row, next_row in pairwise(rows))
    assert_same_rows(
        resample(table(spark, edge_case_docs()[::-1], partitions=5), log_ratios, 0.3),
        rows,
    )


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    labels_df = read_table(spark, medium_dir, "labels")
    log_ratios = fit_log_ratios(
        docs_df, labels_df.where((F.col("quality") == 1) & (F.col("doc_id") % 2 == 0))
    )
    is_kept_by_id = dict(
        resample(docs_df, log_ratios, 0.85).select("doc_id", "kept").collect()
    )
    held_out = [
        (doc_id, quality)
        for doc_id, quality in read_columns(medium_dir, "labels", "doc_id", "quality")
        if doc_id % 2
    ]
    assert (
        np.mean([is_kept_by_id[doc_id] for doc_id, quality in held_out if quality])
        >= 0.95
    )
    assert (
        np.mean([is_kept_by_id[doc_id] for doc_id, quality in held_out if not quality])
        <= 0.2
    )
