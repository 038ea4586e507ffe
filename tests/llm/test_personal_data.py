from itertools import product

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendprint.llm.personal_data.detection import (
    DetectorSettings,
    find_min_cost_threshold,
    find_personal_data,
    redact,
    train_detector,
)
from spendprint.llm.personal_data.examples import generate_synthetic_examples
from spendprint.llm.personal_data.patterns import (
    _CANDIDATE_REGEXES,
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_rule_based_spans,
)
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import edge_case_docs, table, with_extra_columns

# All addresses, numbers and keys in this file are synthetic test data.
EXPECTED_REDACTIONS = {
    "😀 Mail jo.b+x@mail.example.com, or ring +1 (555) 010-9999.": "😀 Mail <EMAIL>, or ring <PHONE>.",
    "From 192.0.2.7 with 4111 1111 1111 1111": "From <IP> with <CARD>",
    "a mistyped 4111111111111112 here": "a mistyped <ACCOUNT> here",
    "192.0.2.7 4111111111111112": "<IP> <ACCOUNT>",
    "me@192.0.2.7": "<EMAIL>",
    "Call (555) 010-9999 today": "Call <TELEPHONE> today",
    "her SSN: 000-12-3456.": "her SSN: <IDENTITY>.",
    "ask robin [at] example [dot] com first": "ask <MAILBOX> first",
    "email robin at example.com": "email <MAILBOX>",
    "line 1\nmac aa:bb:cc:dd:ee:ff": "line 1\nmac <HOST>",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "<SECRET>"',
}
NON_PII_TEXTS = [
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 fixed it",
    "order no. 4111111111111112 shipped on 2024-03-15 at 12:30:45",
    "Licensed under the Apache License, Version 2.0.",
    "the years 1990-2005 cost 12 500 000 in all",
    "the docs are available at example.com",
    "a copy is hosted at www.example.org.",
]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- (é",
                "a",
                "b.c",
                "1",
                "0255.",
                "256",
                "1.2.",
                "4111",
                "1111 1111",
                "0000000",
            ]
        )
    )
)
def test_rule_based_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert find_rule_based_spans(text) == brute_force.validated_pii_spans(text)


def test_text_and_line_prefilters_preserve_all_candidates():
    prefixes = ("robin", "é", "1\nx-", "aa", "BEEF")
    separators = (" at ", " AT", "at", "(at)", "@", ".", " dot ", ":", "::", "\n")
    infixes = ("example", "-x", "x" * 63, "b", "CAFE")
    for text in map(
        "".join, product(prefixes, separators, infixes, separators, ("com", "f", "ffé"))
    ):
        unfiltered_spans = {
            (kind, *match.span())
            for kind, pattern in _CANDIDATE_REGEXES
            for match in pattern.finditer(text)
        }
        assert find_candidate_spans(text) == sorted(unfiltered_spans)
        assert (
            not unfiltered_spans
            or pc.match_substring_regex(text, PREFILTER_PATTERN).as_py()
        )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a@", "1.", "+1(", "a:", "a-1", "a at "]
)
def test_detects_pii_at_end_of_long_repetitive_text(detector, unit):
    text = unit * 20_000 + " and x@example.org"
    assert ("email", len(text) - 13, len(text)) in detector.spans(text)


def test_detector_is_accurate_on_unseen_examples(detector):
    examples = [
        example
        for example in generate_synthetic_examples(1500, seed=7)
        if not find_rule_based_spans(example.text)
    ]
    assert (
        np.mean([detector.spans(text) == spans for text, spans in examples if spans])
        >= 0.9
    )
    assert (
        np.mean([detector.spans(text) == [] for text, spans in examples if not spans])
        >= 0.97
    )


def test_redacts_pii_and_preserves_other_content(spark, detector):
    non_pii_docs = [*enumerate(NON_PII_TEXTS, start=100), *edge_case_docs()]
    redacted_df = redact(
        table(spark, [*enumerate(EXPECTED_REDACTIONS), *non_pii_docs]), detector
    )
    assert_same_rows(
        redacted_df,
        with_extra_columns([*enumerate(EXPECTED_REDACTIONS.values()), *non_pii_docs]),
    )


def test_spans_use_code_point_offsets_and_are_ordered_by_kind(spark, detector):
    docs = [(1, "😀 10.0.0.1 a@b.cd"), (1, "😀 10.0.0.1 a@b.cd"), (None, None)]
    spans_df = find_personal_data(table(spark, docs), detector).select(
        "doc_id", "spans.kind", "spans.start", "spans.end"
    )
    assert_same_rows(
        spans_df, [*[(1, ["email", "ip"], [11, 2], [17, 10])] * 2, (None, [], [], [])]
    )


def test_annotated_examples_override_synthetic_negatives(spark, detector):
    birth_date_examples = [
        (f"born 19{year}-05-12", [("telephone", 5, 15)]) for year in range(10, 99)
    ]
    rows = [
        *birth_date_examples,
        *((f"room 55-{number}", []) for number in range(10, 99)),
        (None, []),
        ("x", None),
    ]
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind string, start long, end long>>"
    )
    custom_detector = train_detector(annotated_df, DetectorSettings(rounds=10))
    assert custom_detector.spans("on 2001-02-03 in room 12-34") == [
        ("telephone", 3, 13)
    ]
    assert detector.spans("on 2001-02-03 in room 12-34") == []


def test_higher_false_negative_cost_lowers_threshold():
    margins = np.array([1.0, 2, 3, 4, 5])
    labels = np.array([False, True, False, False, True])
    assert find_min_cost_threshold(margins, labels, miss_cost=1) == 4.5
    assert find_min_cost_threshold(margins, labels, miss_cost=3) == 1.5
