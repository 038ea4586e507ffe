import random

import numpy as np
import pyarrow as pa
import pytest

from spendprint.llm import minhash
from spendprint.llm import near_duplicates as search
from spendprint.llm.components import connected_components
from spendprint.llm.minhash import MinHashSettings
from spendprint.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    edge_case_docs,
    random_text,
    table,
    with_extra_columns,
)

BIGRAM_SETTINGS = MinHashSettings(shingle_words=2)


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"n{number}" for number in range(start, end))


@pytest.mark.parametrize("tile_texts", [1024, 8])
def test_components_match_brute_force(spark, tile_texts):
    borderline_texts = [
        replace_random_words(random_text(1, 120), seed, seed / 1500)
        for seed in range(150)
    ]
    chained_texts = [numbered_words(8 * step, 8 * step + 100) for step in range(25)]
    texts = [
        *borderline_texts,
        *chained_texts,
        *[random_text(2, 30)] * 100,
        *(random_text(seed, 60) for seed in range(10, 40)),
    ]
    random.Random(0).shuffle(texts)
    docs = [*enumerate(texts), *edge_case_docs()]
    assert_same_rows(
        find_near_duplicates(table(spark, docs), BIGRAM_SETTINGS, tile_texts),
        brute_force.near_duplicates(docs, 2),
    )


def test_templated_pages_skip_cross_tile_comparison_without_missing_duplicates(
    spark, monkeypatch
):
    def make_page(page_id: int) -> str:
        return f"{numbered_words(0, 100)} {numbered_words(100 * page_id, 100 * page_id + 14)}"

    original_tiles_fn = search._tiles_across_components
    compared_ids = set()

    def tiles_spy(members, tile_texts):
        compared_ids.update(
            doc_id for (doc_id,) in members.select("row_key.doc_id").collect()
        )
        return original_tiles_fn(members, tile_texts)

    monkeypatch.setattr(search, "_tiles_across_components", tiles_spy)
    docs = [(page_id, make_page(page_id)) for page_id in range(1, 80)]
    assert (
        find_near_duplicates(table(spark, docs), BIGRAM_SETTINGS, 8)
        .where("kept")
        .count()
        == len(docs)
        and not compared_ids
    )
    docs += [(100 + page_id, make_page(page_id) + " again") for page_id in range(1, 9)]
    assert_same_rows(
        find_near_duplicates(table(spark, docs), BIGRAM_SETTINGS, 8),
        brute_force.near_duplicates(docs, 2),
    )


def test_jaccard_threshold_is_inclusive(spark):
    spans = {1: (0, 101), 2: (0, 81), 3: (200, 301), 4: (200, 280)}
    docs_df = table(
        spark, [(doc_id, numbered_words(*span)) for doc_id, span in spans.items()]
    )
    expected = [
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 100, 3, True),
        (4, 79, 4, True),
    ]
    assert_same_rows(find_near_duplicates(docs_df, BIGRAM_SETTINGS), expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group_using_five_word_shingles(
    spark,
):
    docs = [
        *(
            (seed, replace_random_words(random_text(1, 200), seed, 0.015))
            for seed in range(20)
        ),
        *edge_case_docs(),
    ]
    expected_docs = {
        doc
        for doc, (*_, is_kept) in zip(docs, brute_force.near_duplicates(docs, 5))
        if is_kept
    }
    assert_same_rows(
        drop_near_duplicates(table(spark, docs)), with_extra_columns(expected_docs)
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    starts = [
        1000 * pair_index + shift for pair_index in range(300) for shift in (0, 10)
    ]
    texts = pa.array([numbered_words(start, start + 91) for start in starts])
    signatures = minhash.compute_signatures(
        minhash.build_shingle_sets(texts, BIGRAM_SETTINGS), BIGRAM_SETTINGS
    )
    jaccard_estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / BIGRAM_SETTINGS.hashes), rel=0.2
    )


def test_connected_components_handles_paths_hubs_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (-5, 300),
        (300, -5),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (7, None), (500, 500)], "a long, b long")
    )
    assert_same_rows(
        components_df,
        [edge for edge in brute_force.components(edges).items() if edge[0] != edge[1]],
    )
