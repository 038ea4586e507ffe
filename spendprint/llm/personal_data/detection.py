"""PII detection over whole documents, in one pass without a shuffle.

Rule-based spans are always included. High-recall patterns generate additional, overlapping candidates, and
boosted trees score each from its format and context. A candidate is selected if it exceeds the threshold for
its kind, calibrated on held-out examples, and overlaps no rule-based or higher-scoring selected span.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.cluster import ship_package
from spendprint.columns import require_columns
from spendprint.llm.documents import TEXT
from spendprint.llm.personal_data.boosting import ObliviousTrees, fit_trees
from spendprint.llm.personal_data.examples import Example, generate_synthetic_examples
from spendprint.llm.personal_data.features import build_feature_matrix
from spendprint.llm.personal_data.patterns import (
    CANDIDATE_KINDS,
    RULE_BASED_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
)
from spendprint.llm.text_arrays import map_texts

KINDS = (*RULE_BASED_KINDS, *CANDIDATE_KINDS)

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_CALIBRATION_ONE_IN = 3
_CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class DetectorSettings:
    """Detector training settings.

    ``most_examples`` caps the sample size. ``miss_cost`` is the cost of a false negative relative to a false positive.
    """

    most_examples: int = 9_000
    rounds: int = 60
    depth: int = 5
    learning_rate: float = 0.4
    miss_cost: float = 2.0
    seed: int = 42


class Detector(NamedTuple):
    """A tree ensemble that scores PII candidates, with a log-odds decision threshold for each kind."""

    trees: ObliviousTrees
    thresholds: dict[str, float]

    def spans(self, text: str) -> list[Span]:
        """Return the rule-based and model-selected spans in ``text``, in ``KINDS`` order and then by start offset."""
        spans = find_rule_based_spans(text)
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        candidates = [
            span
            for span in find_candidate_spans(text)
            if not covered[span.start : span.end].any()
        ]
        margins = chain.from_iterable(
            self.trees.margins(build_feature_matrix((text, span) for span in batch))
            for batch in batched(candidates, _CANDIDATE_BATCH_SIZE)
        )
        for margin, span in sorted(zip(margins, candidates), reverse=True):
            if (
                margin > self.thresholds[span.kind]
                and not covered[span.start : span.end].any()
            ):
                covered[span.start : span.end] = True
                spans.append(span)
        return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def train_detector(
    annotated: DataFrame | None = None, settings: DetectorSettings = DetectorSettings()
) -> Detector:
    """Fit and calibrate a detector on a bounded sample of ``annotated``, or on synthetic examples if omitted.

    ``annotated`` has ``text`` and ``spans`` as returned by :func:`find_personal_data`; rows with a null
    in either are ignored. Raises ``ValueError`` if there are too few candidates to fit and calibrate.
    """
    if annotated is None:
        examples = list(
            generate_synthetic_examples(settings.most_examples, settings.seed)
        )
    else:
        rows = (
            annotated.select(TEXT, "spans")
            .dropna()
            .orderBy(F.xxhash64(F.lit(settings.seed), TEXT), "spans")
        )
        sample = rows.limit(settings.most_examples).collect()
        examples = [
            Example(text, [Span(*span) for span in spans]) for text, spans in sample
        ]

    calibration_examples = examples[::_CALIBRATION_ONE_IN]
    del examples[::_CALIBRATION_ONE_IN]
    features, labels, _ = _label_candidates(examples)
    trees = fit_trees(
        features, labels, settings.rounds, settings.depth, settings.learning_rate
    )
    features, labels, kinds = _label_candidates(calibration_examples)
    margins = trees.margins(features)
    by_kind = {
        kind: (margins[kinds == kind], labels[kinds == kind])
        for kind in CANDIDATE_KINDS
    }
    return Detector(
        trees,
        {
            kind: find_min_cost_threshold(*data, settings.miss_cost)
            for kind, data in by_kind.items()
        },
    )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add or replace a ``spans`` column listing each PII span's ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. Rule-based spans of different kinds may overlap; model-selected spans never do.
    A null or empty text has no spans. Rows are processed independently, so ids may be null or duplicated.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts, detector), _SPANS)

    require_columns(docs, [TEXT], "The document table")
    ship_package(docs.sparkSession)
    return docs.withColumn(
        "spans",
        map_texts(detect_batch, "array<struct<kind string, start long, end long>>"),
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in the text with a placeholder for its kind, such as ``<EMAIL>``. Nulls are preserved.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(_replace_spans, texts.to_pylist(), _detect_spans(texts, detector))
            ),
            pa.string(),
        )

    require_columns(docs, [TEXT], "The document table")
    ship_package(docs.sparkSession)
    return docs.withColumn(
        TEXT, F.when(F.col(TEXT).isNotNull(), map_texts(redact_batch, "string"))
    )


def find_min_cost_threshold(
    margins: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost. Ties go to the closest to the Bayes-optimal one."""
    bayes_threshold = -np.log(miss_cost)
    scores = np.unique(margins)
    thresholds = np.concatenate(
        [
            [bayes_threshold],
            (scores[1:] + scores[:-1]) / 2,
            scores[:1] - 1,
            scores[-1:] + 1,
        ]
    )
    false_neg = np.searchsorted(np.sort(margins[labels]), thresholds, side="right")
    false_pos = (~labels).sum() - np.searchsorted(
        np.sort(margins[~labels]), thresholds, side="right"
    )
    return float(
        thresholds[
            np.lexsort(
                [
                    np.abs(thresholds - bayes_threshold),
                    miss_cost * false_neg + false_pos,
                ]
            )[0]
        ]
    )


def _label_candidates(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    candidates = [
        (example, span)
        for example in examples
        for span in find_candidate_spans(example.text)
    ]
    if not candidates:
        raise ValueError(
            "The examples yield too few candidates to fit and calibrate a detector"
        )
    return (
        build_feature_matrix((example.text, span) for example, span in candidates),
        np.array([span in example.spans for example, span in candidates]),
        np.array([span.kind for _, span in candidates]),
    )


def _detect_spans(texts: pa.Array, detector: Detector) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        detector.spans(text.as_py()) if may_have_pii else []
        for text, may_have_pii in zip(texts, prefilter_mask)
    ]


def _replace_spans(text: str, spans: Iterable[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= offset:
            parts += [text[offset:start], f"<{kind.upper()}>"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]
