"""Executor-side helpers for near-duplicate detection: shingle sets, MinHash signatures and similarity checks."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendprint.llm.text_arrays import SPACE_SEPARATED, Ragged, Tokens, ngram_hashes

# b-bit MinHash: store only the low bits of each minimum (Li and König, WWW 2010).
SIGNATURE_TYPE = np.dtype("<u2")

_TOLERANCE_STDDEVS = 5


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. Texts match if their shingles' Jaccard similarity is at least ``similarity_percent``.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``. With
    the defaults, this is three in a million at 0.8 and falls as ``s`` rises. Lower thresholds need shorter bands.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    bands: int = 42
    band_rows: int = 6
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.similarity_percent <= 100
        ):
            raise ValueError(
                "shingle_words, bands and band_rows must be at least 1, and similarity_percent 1 to 100"
            )

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def fewest_agreements(self) -> float:
        """The minimum number of matching signature values for a pair to be worth an exact similarity check."""
        similarity = self.similarity_percent / 100
        return self.hashes * similarity - _TOLERANCE_STDDEVS * math.sqrt(
            self.hashes * similarity * (1 - similarity)
        )


def build_shingle_sets(texts: pa.Array, settings: MinHashSettings) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    return ngram_hashes(
        Tokens.of(texts, SPACE_SEPARATED).hashes(), settings.shingle_words
    ).distinct()


def compute_signatures(shingle_sets: Ragged, settings: MinHashSettings) -> np.ndarray:
    """Compute the (sets, hashes) MinHash signature matrix with universal multiply-add hashing. Empty sets get zeros."""
    multipliers, addends = np.random.default_rng(settings.seed).integers(
        2**32, size=(2, settings.hashes), dtype="u4"
    )
    shingles = shingle_sets.values.astype(np.uint32)
    non_empty = np.flatnonzero(shingle_sets.sizes)
    starts = shingle_sets.bounds[non_empty]
    hashed = np.empty_like(shingles)
    signatures = np.zeros((len(shingle_sets.sizes), settings.hashes), SIGNATURE_TYPE)
    for hash_idx, (multiplier, addend) in enumerate(zip(multipliers | 1, addends)):
        np.multiply(shingles, multiplier, out=hashed)
        hashed += addend
        signatures[non_empty, hash_idx] = np.minimum.reduceat(hashed, starts)
    return signatures


def has_candidate_match(
    signatures: np.ndarray, components: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Return a mask of the texts whose signature is similar to that of a text in another component."""
    has_match = np.zeros(len(components), bool)
    for text_idx in range(len(components) - 1):
        others = _find_later_unconnected(components, text_idx)
        candidates = _filter_candidate_matches(
            signatures,
            text_idx,
            others[~has_match[others]] if has_match[text_idx] else others,
            settings,
        )
        has_match[candidates] = True
        has_match[text_idx] |= len(candidates) > 0
    return has_match


def merge_components(
    shingle_sets: Ragged,
    signatures: np.ndarray,
    components: np.ndarray,
    settings: MinHashSettings,
) -> np.ndarray:
    """Return the smallest component id reachable from each text via matches verified on the full shingle sets.

    Texts that are already connected are not compared, so a group of near-duplicates takes one pass.
    """
    components = components.copy()
    sizes = shingle_sets.sizes
    encoded = pa.array(shingle_sets.values).dictionary_encode()
    encoded_sets = Ragged(encoded.indices.to_numpy(), shingle_sets.bounds)
    in_current_set = np.zeros(len(encoded.dictionary), bool)
    for text_idx in range(len(components) - 1):
        candidates = _filter_candidate_matches(
            signatures,
            text_idx,
            _find_later_unconnected(components, text_idx),
            settings,
        )
        if not len(candidates):
            continue
        current_set = encoded_sets.values[
            encoded_sets.bounds[text_idx] : encoded_sets.bounds[text_idx + 1]
        ]
        candidate_sets = encoded_sets.take(candidates)
        in_current_set[current_set] = True
        overlap = Ragged(
            in_current_set.take(candidate_sets.values), candidate_sets.bounds
        ).sums()
        in_current_set[current_set] = False
        matches = candidates[
            100 * overlap
            >= settings.similarity_percent
            * (sizes[text_idx] + sizes[candidates] - overlap)
        ]
        components_to_merge = components[[text_idx, *matches]]
        components[np.isin(components, components_to_merge)] = components_to_merge.min()
    return components


def _find_later_unconnected(components: np.ndarray, text_idx: int) -> np.ndarray:
    return (
        text_idx
        + 1
        + np.flatnonzero(components[text_idx + 1 :] != components[text_idx])
    )


def _filter_candidate_matches(
    signatures: np.ndarray, text_idx: int, others: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    return others[
        (signatures[others] == signatures[text_idx]).sum(axis=1, dtype=np.int32)
        >= settings.fewest_agreements
    ]
