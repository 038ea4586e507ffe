import numpy as np
import pyarrow as pa
import pytest

from spendprint.llm.toxicity import (
    THRESHOLD,
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    Doc,
    edge_case_docs,
    random_text,
    table,
    with_extra_columns,
)

# Made-up insults.
INSULTS = ("zorblat", "grumpfig", "snivwort", "blarghen")


def make_corpus(ids: range) -> list[Doc]:
    """Build a synthetic corpus in which every fifth document is toxic."""
    return [
        (
            doc_id,
            random_text(doc_id, 80)
            + (
                f" {INSULTS[doc_id % 4]}! {INSULTS[doc_id % 7 % 4].upper()}"
                * (doc_id % 5 == 0)
            ),
        )
        for doc_id in ids
    ]


def train_test_model(
    spark, partitions: int = 3, settings: ToxicitySettings = ToxicitySettings()
):
    """Train a model with a third of the toxic documents labelled positive and the rest left unlabelled."""
    docs = table(spark, [*make_corpus(range(900)), *edge_case_docs()], partitions)
    return train_toxicity(
        docs, docs.where("doc_id % 15 = 0 OR doc_id IS NULL"), 0.2, settings
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_test_model(spark)


def test_drops_only_toxic_documents_from_unseen_data(spark, model):
    unseen = make_corpus(range(1000, 1300))
    clean = [*(doc for doc in unseen if doc[0] % 5), *edge_case_docs()]
    assert_same_rows(
        drop_toxic(table(spark, [*unseen, *edge_case_docs()]), model),
        with_extra_columns(clean),
    )


def test_scores_all_edge_case_rows_below_threshold(spark, model):
    scores = [
        row.score
        for row in score_toxicity(table(spark, edge_case_docs()), model).collect()
    ]
    assert len(scores) == len(edge_case_docs()) and all(
        0 <= score < THRESHOLD for score in scores
    )


def test_stemming_generalises_to_unseen_word_forms(model):
    assert (
        model.scores(pa.array([random_text(1, 40) + " zorblatting grumpfigs"]))[
            0
        ].as_py()
        >= THRESHOLD
    )


def test_model_is_independent_of_partitioning(spark, model):
    assert np.array_equal(train_test_model(spark, partitions=5).weights, model.weights)


def test_model_stays_accurate_with_capped_training_sample(spark):
    capped_model = train_test_model(
        spark,
        settings=ToxicitySettings(
            most_toxic_docs=40, most_unlabelled_docs=300, most_features=50
        ),
    )
    ids, texts = zip(*make_corpus(range(1000, 1300)))
    assert (
        np.mean(
            (capped_model.scores(pa.array(texts)).to_numpy() >= THRESHOLD)
            == (np.array(ids) % 5 == 0)
        )
        >= 0.97
    )


@pytest.mark.parametrize("is_toxic", [True, False])
def test_duplicates_are_weighted_consistently_with_class_prior(spark, is_toxic):
    # The ambiguous word is toxic in a minority of its documents if the duplicates are toxic, and in most otherwise.
    toxic_ambiguous_ids = range(2000, 2120 if is_toxic else 2195)
    ambiguous_docs = [(doc_id, f"plonkit {doc_id}") for doc_id in range(2000, 2300)]
    duplicate_text = random_text(5000, 80) + f" {INSULTS[0]}" * is_toxic
    duplicate_ids = range(3000, 3600)
    docs = [
        *make_corpus(range(900)),
        *ambiguous_docs,
        *((doc_id, duplicate_text) for doc_id in duplicate_ids),
    ]
    toxic_ids = {
        *range(0, 900, 5),
        *toxic_ambiguous_ids,
        *(duplicate_ids if is_toxic else ()),
    }
    confirmed_df = table(
        spark, [doc for doc in docs if doc[0] in toxic_ids and doc[0] % 3 == 0]
    )
    model = train_toxicity(table(spark, docs), confirmed_df, len(toxic_ids) / len(docs))

    ids, texts = zip(*make_corpus(range(1000, 1300)))
    flagged = (
        model.scores(pa.array([duplicate_text, "plonkit", *texts])).to_numpy()
        >= THRESHOLD
    )
    assert flagged.tolist() == [
        is_toxic,
        not is_toxic,
        *(doc_id % 5 == 0 for doc_id in ids),
    ]


def test_scores_are_zero_without_labelled_positives(spark):
    docs = table(spark, make_corpus(range(20)))
    assert {
        row.score
        for row in score_toxicity(
            docs, train_toxicity(docs, docs.limit(0), 0.2)
        ).collect()
    } == {0.0}
