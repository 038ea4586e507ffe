"""Encode documents as SentencePiece ids with their N-best segmentations, and decode ids back to text.

Both run in a single pass without a shuffle; only the vocabulary is broadcast. Segmentations are ranked by
likelihood, the sum of their piece scores. With a BPE model the best one usually, but not always, matches
the result of BPE merging; a vocabulary loaded with ``follow_model`` always ranks that result first.
Texts are not normalised, so every segmentation decodes to exactly the original text.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendprint.cluster import ship_package
from spendprint.llm.documents import DOC_ID, TEXT, select_texts
from spendprint.llm.piece_lattice import find_best_segmentations
from spendprint.llm.piece_vocabulary import Vocabulary
from spendprint.llm.text_arrays import Ragged, iter_bounded_batches, sizes_to_bounds

N_BEST = 3
DEFAULT_MODEL = "piece_bpe_32k.model"

_IDS = pa.list_(pa.int32())
_EDITS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "ids": _IDS}))
_ENCODED_SCHEMA = pa.schema(
    {
        DOC_ID: pa.int64(),
        "n_pieces": pa.int64(),
        "ids": _IDS,
        "score": pa.float64(),
        "alternatives": pa.list_(pa.struct({"score": pa.float64(), "edits": _EDITS})),
        "round_trip": pa.bool_(),
    }
)


def load_vocabulary(
    model_path: str | None = None, follow_model: bool = False
) -> Vocabulary:
    """Load a model file from local disk. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return Vocabulary(
        Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes(),
        follow_model,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST) -> DataFrame:
    """Encode each row as ``(doc_id, n_pieces, ids, score, alternatives, round_trip)``, ignoring other columns.

    ``ids`` is the best segmentation of the whole text, and ``alternatives`` are the next best, up to
    ``n_best`` in total. Alternatives differ in only a few words, so each is stored as a ``score`` and
    ``edits`` for :func:`apply_edits`. ``round_trip`` is true if decoding ``ids`` reproduces the text.

    Ties go to the longer last piece. A null or empty text has no pieces, score 0 and no alternatives.
    Rows are encoded independently, so document ids may be null or duplicated. Empty input gives empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    ship_package(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            yield _encode_batch(batch, broadcast_vocab.value, n_best)

    return select_texts(docs).mapInArrow(
        encode_partition, from_arrow_schema(_ENCODED_SCHEMA)
    )


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative segmentation by applying its ``edits`` to the best ``ids``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        return F.concat(
            F.slice(acc, 1, edit.start),
            edit.ids,
            F.slice(acc, edit.end + 1, F.size(acc)),
        )

    return F.aggregate(F.reverse(edits), ids, apply_edit)


def decode_ids(
    spark: SparkSession, ids: Column | str, vocabulary: Vocabulary
) -> Column:
    """Decode an array of ids to text. A null array returns null; null and control ids are skipped.

    Byte pieces that are not valid UTF-8 become U+FFFD. An out-of-vocabulary id raises an error.
    """
    ship_package(spark)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        pieces = Ragged(
            id_lists.flatten(),
            sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        return broadcast_vocab.value.decode(pieces).cast(pa.binary())

    return F.when(
        F.isnotnull(ids), F.make_valid_utf8(decode_to_bytes(ids).cast("string"))
    )


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, n_best: int
) -> pa.RecordBatch:
    ids, scores, alternatives = find_best_segmentations(batch[TEXT], vocabulary, n_best)
    round_trip = pc.equal(vocabulary.decode(ids), batch[TEXT].cast(pa.large_binary()))
    return pa.record_batch(
        [batch[DOC_ID], ids.sizes, ids.to_lists(), scores, alternatives, round_trip],
        _ENCODED_SCHEMA,
    )
