import pytest

from spendprint.llm.decontamination import (
    HASH_SET_BYTES,
    find_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    edge_case_docs,
    random_text,
    uses_python_workers,
    table,
    with_extra_columns,
)

# Synthetic benchmark data.
QUESTION = "Which of the nine old bridges over the river was built last and why"
ITEMS = [
    (2, QUESTION),
    (10, QUESTION[6:]),
    (3, "Name 3 étoiles"),
    (4, None),
    (5, "?!"),
    (None, "one"),
    (2, QUESTION),
]
DOCS = [
    (1, f"Intro: {QUESTION.upper()}? Outro."),
    (2, QUESTION.replace(" ", "_\x00\n") + " " + QUESTION),
    (3, " ".join(QUESTION.split()[:9])),
    (4, "(name-3-étoiles) but not name 3 Étoiles"),
    (5, "name 3"),
    (6, "name 3 étoiles"),
    *(
        (100 + seed, f"{random_text(seed, 30)} {QUESTION} {random_text(seed, 5)}")
        for seed in range(20)
    ),
    *edge_case_docs(),
]


def make_benchmark_df(spark, items=ITEMS):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("hash_set_bytes", [HASH_SET_BYTES, 0])
def test_find_contamination_matches_brute_force(spark, hash_set_bytes):
    result_df = find_contamination(
        table(spark, DOCS), make_benchmark_df(spark), hash_set_bytes=hash_set_bytes
    )
    assert_same_rows(result_df, brute_force.contamination(DOCS, ITEMS, 10))
    assert not uses_python_workers(result_df)


def test_empty_benchmark_yields_no_matches(spark):
    assert_same_rows(
        find_contamination(table(spark, DOCS), make_benchmark_df(spark, [])),
        brute_force.contamination(DOCS, [], 10),
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_docs = [
        doc
        for doc, (_, _, matches, _) in zip(
            DOCS, brute_force.contamination(DOCS, ITEMS, 10)
        )
        if not matches
    ]
    assert_same_rows(
        drop_contaminated(table(spark, DOCS), make_benchmark_df(spark)),
        with_extra_columns(clean_docs),
    )


def test_span_removal_removes_only_matched_words(spark):
    cleaned_df = remove_contaminated_spans(
        table(spark, [*DOCS[:6], (7, None)]), make_benchmark_df(spark)
    )
    expected_texts = [
        "Intro: Outro.",
        "",
        DOCS[2][1],
        "(but not name 3 Étoiles",
        "name 3",
        "",
        None,
    ]
    assert_same_rows(cleaned_df, with_extra_columns(enumerate(expected_texts, start=1)))
