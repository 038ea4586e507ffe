"""Brute-force reference implementations of the corpus operators, for inputs that fit in memory."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, groupby

from tests.llm.corpora import Doc


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in component_by_node.get(src, ()):
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def near_duplicates(docs: Sequence[Doc], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    valid_docs = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(docs, shingle_sets)
        if doc_id is not None and shingles
    ]
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(valid_docs, 2)
    )
    roots = components(
        (a, b)
        for a, b, overlap, total_size in pairs
        if 100 * overlap >= 80 * (total_size - overlap)
    )
    return [
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]


def contamination(
    docs: Sequence[Doc], benchmark_items: Sequence[Doc], ngram_size: int
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index: dict[tuple, set] = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[i : i + ngram_size], set()).add(item_id)
    rows = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for i in range(len(words) - size + 1):
                if words[i : i + size] in ngram_index:
                    matched_positions.update(range(i, i + size))
                    matched_item_ids |= ngram_index[words[i : i + size]]
        rows.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return rows


def repeated_passages(docs: Sequence[Doc], window_size: int) -> list[tuple]:
    ranked_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_rank_by_window: dict[bytes, float] = {}
    for _, rank, data in sorted(ranked_docs, key=lambda doc: doc[1]):
        for offset in range(len(data) - window_size + 1):
            min_rank_by_window.setdefault(data[offset : offset + window_size], rank)
    rows = []
    for doc_id, rank, data in ranked_docs:
        removal_mask = [False] * len(data)
        for offset in range(len(data) - window_size + 1):
            if min_rank_by_window[data[offset : offset + window_size]] < rank:
                removal_mask[offset : offset + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                [run[0] for run in runs],
                [run[-1] + 1 for run in runs],
                retained_bytes,
            )
        )
    return rows


def validated_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        luhn_digits = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def segmentations(
    text: str, piece_ids: dict[bytes, int], byte_ids: Sequence[int]
) -> Iterator[list[int]]:
    """Yield every segmentation of ``text``, using byte fallback only for out-of-vocabulary characters."""
    if not text:
        yield []
        return
    prefixes = [
        ([piece_ids[text[:end].encode()]], end)
        for end in range(1, len(text) + 1)
        if text[:end].encode() in piece_ids
    ]
    if text[0].encode() not in piece_ids:
        prefixes.append(([byte_ids[byte] for byte in text[0].encode()], 1))
    for prefix, end in prefixes:
        yield from (
            prefix + suffix for suffix in segmentations(text[end:], piece_ids, byte_ids)
        )
