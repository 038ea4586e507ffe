from spendprint.llm import exact_duplicates as naming
from spendprint.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_same_rows
from tests.llm.brute_force import ascii_lower
from tests.llm.corpora import (
    Doc,
    edge_case_docs,
    random_text,
    uses_python_workers,
    table,
    with_extra_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")


def expected_duplicate_groups(docs: list[Doc]) -> list[tuple]:
    ids_by_text: dict[str, list] = {}
    for doc_id, text in docs:
        ids_by_text.setdefault(ascii_lower(text), []).append(doc_id)
    keep_id_by_text = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    group_stats = (
        (keep_id_by_text[ascii_lower(text)], len(ids_by_text[ascii_lower(text)]))
        for _, text in docs
    )
    return [
        (doc_id, text, keep_id, size, doc_id == keep_id)
        for (doc_id, text), (keep_id, size) in zip(docs, group_stats)
    ]


def test_groups_match_full_text_grouping_on_skewed_data(spark):
    hot_key_docs = [
        (doc_id, "The same Text" if doc_id % 2 else "the SAME text")
        for doc_id in range(2000)
    ]
    docs = [
        *hot_key_docs,
        *((3000 + seed, random_text(seed % 20, 700)) for seed in range(30)),
        *edge_case_docs(),
        *edge_case_docs()[7:8],
    ]
    result_df = find_exact_duplicates(table(spark, docs))
    assert_same_rows(result_df.select(*RESULT_COLUMNS), expected_duplicate_groups(docs))
    assert not uses_python_workers(result_df)


def test_distinguishes_texts_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(naming, "_BUCKETS", 1)
    texts = [
        "",
        "a",
        "ab",
        "aba",
        "abab",
        "ababab",
        "abababa",
        "baab",
        "abba",
        "ABBA",
        "ab\x00",
        "éa",
        "aé",
        "ababab",
    ]
    docs = list(enumerate(texts))
    assert_same_rows(
        find_exact_duplicates(table(spark, docs), block_bytes=2).select(
            *RESULT_COLUMNS
        ),
        expected_duplicate_groups(docs),
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = edge_case_docs()
    expected_docs = {
        (doc_id, text)
        for doc_id, text, *_, is_kept in expected_duplicate_groups(docs)
        if is_kept
    }
    assert_same_rows(
        drop_exact_duplicates(table(spark, docs), block_bytes=2**16),
        with_extra_columns(expected_docs),
    )
