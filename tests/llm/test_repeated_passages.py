import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendprint.llm.repeated_passages import SLAB_BYTES, remove_repeated_passages
from spendprint.llm.suffix_buckets import (
    build_anchored_fragments,
    find_repeated_windows,
    build_suffix_array,
)
from spendprint.llm.text_arrays import Ragged
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    Doc,
    replace_random_words,
    edge_case_docs,
    random_text,
    table,
)

REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "\x00", "abaababaab" * 4])).map("".join),
    min_size=1,
)


def positions_by_window(texts: Ragged, window_size: int) -> dict[bytes, list[int]]:
    positions: dict[bytes, list[int]] = {}
    for start, end in zip(texts.bounds, texts.bounds[1:]):
        for pos in range(start, end - window_size + 1):
            positions.setdefault(
                texts.values[pos : pos + window_size].tobytes(), []
            ).append(pos)
    return positions


def assert_matches_brute_force(
    spark, docs: list[Doc], window_size: int, slab_bytes: int
) -> None:
    deduped_df = remove_repeated_passages(table(spark, docs), window_size, slab_bytes)
    actual_df = deduped_df.select(
        "doc_id", "n_bytes", "spans.start", "spans.end", "kept"
    )
    assert_same_rows(actual_df, brute_force.repeated_passages(docs, window_size))


@settings(deadline=None)
@given(REPETITIVE_TEXTS, st.integers(1, 50))
def test_suffix_array_is_sorted_and_bucketed_by_prefix(strings, depth):
    data = Ragged.of_texts(pa.array(strings)).values
    prefixes = [
        data[pos : pos + depth].tobytes().ljust(depth, b"\0")
        for pos in range(len(data))
    ]
    buckets = build_suffix_array(data, depth)
    assert sorted(buckets.values) == list(range(len(data)))
    assert [prefixes[pos] for pos in buckets.values] == sorted(prefixes)
    assert all(
        len({prefixes[pos] for pos in bucket}) == 1
        for bucket in buckets.to_lists().to_pylist()
    )


def test_equal_windows_stay_grouped_when_pointer_reuse_sorts_beyond_depth():
    passage = random_text(0, 60)
    texts = Ragged.of_texts(pa.array([passage + "1", passage + "2"]))
    num_windows = len(passage.encode()) - 49
    suffix_array = build_suffix_array(texts.values, 50)
    assert (suffix_array.sizes > 1).sum() < num_windows
    assert find_repeated_windows(texts, 50).sizes.tolist() == [2] * num_windows


@settings(deadline=None)
@given(REPETITIVE_TEXTS, st.integers(1, 50))
def test_find_repeated_windows_returns_buckets_in_sorted_order(strings, depth):
    texts = Ragged.of_texts(pa.array(strings))
    expected = [
        positions
        for _, positions in sorted(positions_by_window(texts, depth).items())
        if len(positions) > 1
    ]
    assert (
        list(map(sorted, find_repeated_windows(texts, depth).to_lists().to_pylist()))
        == expected
    )


@settings(deadline=None)
@given(REPETITIVE_TEXTS, st.integers(1, 50))
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(
    strings, window_size
):
    texts = Ragged.of_texts(pa.array(strings))
    fragments = zip(*build_anchored_fragments(texts, window_size))
    anchors = [
        (pos, anchor)
        for start, num_windows, anchor in fragments
        for pos in range(start, start + num_windows)
    ]
    position_groups = positions_by_window(texts, window_size).values()
    anchor_by_pos = dict(anchors)
    assert [pos for pos, _ in anchors] == sorted(
        pos for positions in position_groups for pos in positions
    )
    assert all(
        len({anchor_by_pos[pos] for pos in positions}) == 1
        for positions in position_groups
    )


@pytest.mark.parametrize("slab_bytes", [SLAB_BYTES, 5_000])
def test_removed_spans_match_brute_force_on_skewed_data(spark, slab_bytes):
    texts = [
        f"{random_text(seed, 9)} {random_text(0, 25)} {random_text(-seed - 1, 4)}"
        for seed in range(700)
    ]
    texts += [
        *(replace_random_words(random_text(1, 300), seed, 0.05) for seed in range(20)),
        "a" * 100_000,
        "a" * 49,
        "a" * 50,
        "ab" * 60,
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_docs()], 50, slab_bytes
    )


def test_handles_adjacent_and_overlapping_passages_and_document_boundaries(spark):
    rng = random.Random(0)
    docs = [
        (rng.randrange(150), "".join(rng.choices("ab", k=rng.randrange(40))))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, docs, 11, 300)


def test_documents_without_repeats_or_shorter_than_window_are_unchanged(spark):
    assert_matches_brute_force(
        spark, [(1, random_text(1, 50)), (2, "short"), (3, None)], 50, 1
    )
