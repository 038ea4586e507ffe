"""Detect benchmark contamination in training documents and remove the affected spans or documents.

The hashes of all benchmark windows are broadcast. Each task runs a sliding window over its documents
and filters on that hash set, so the search never shuffles the corpus. The few candidate matches are
then verified by exact comparison. Only built-in DataFrame functions are used.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
``window_words`` consecutive words of a benchmark item; a shorter, non-empty item forms a single window.
"""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.cluster import materialise
from spendprint.columns import require_columns
from spendprint.llm.documents import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    wrap_with_row_key,
    row_key,
    text_or_empty,
    select_texts,
)
from spendprint.operators.joins import skew_aware_join

WINDOW_WORDS = 10
# Broadcast threshold: larger hash or window tables use a salted shuffle join instead.
HASH_SET_BYTES = 128 * 2**20

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hash_set_bytes: int = HASH_SET_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, hit_words, item_ids)`` for each row of ``docs``, ignoring extra columns.

    ``hit_words`` holds the sorted, zero-based positions of the words covered by a matching benchmark
    window, and ``item_ids`` holds the matching items' ids as sorted strings. Null text is treated as
    empty in both tables. An item with a null id still matches but is not listed. Rows with null or
    duplicate ids are each evaluated on their own text. An empty benchmark produces no matches.
    """
    word_counts, hits = _find_benchmark_hits(
        docs, benchmark, window_words, hash_set_bytes
    )
    return word_counts.join(hits, ROW_KEY, "left").select(
        F.col(ROW_KEY)[DOC_ID].alias(DOC_ID),
        F.col("n_words").cast("long"),
        *(
            F.coalesce(col_name, F.array()).alias(col_name)
            for col_name in ("hit_words", "item_ids")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`. Other rows, including duplicates, are unchanged."""
    return (
        _with_hit_words(docs, benchmark, window_words)
        .where(F.col("hit_words").isNull())
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from each text in ``docs``.

    All rows are returned. The remaining text, null texts and other columns are unchanged.
    """
    text = F.col("row")[TEXT]
    separators = re.escape(_SEPARATORS)
    words_with_separators = F.regexp_extract_all(
        text, F.lit(f"[^{separators}]+[{separators}]*"), 0
    )
    annotated_docs = _with_hit_words(docs, benchmark, window_words).withColumn(
        "words", F.when(F.col("hit_words").isNotNull(), words_with_separators)
    )
    clean_positions = F.array_except(
        F.sequence(F.lit(0), F.size("words") - 1), "hit_words"
    )
    remaining_text = F.array_join(
        F.transform(clean_positions, lambda pos: F.col("words")[pos]), ""
    )
    cleaned_text = F.concat(
        F.regexp_extract(text, f"^[{separators}]*", 0), remaining_text
    )
    return annotated_docs.select(
        F.col("row").withField(TEXT, F.coalesce(cleaned_text, text)).alias("row")
    ).select("row.*")


def _with_hit_words(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    _, hits = _find_benchmark_hits(docs, benchmark, window_words, HASH_SET_BYTES)
    return skew_aware_join(
        wrap_with_row_key(docs),
        materialise(hits.select(ROW_KEY, "hit_words")),
        [ROW_KEY],
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, hash_set_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(row_key, n_words)`` for each row and ``(row_key, hit_words, item_ids)`` for each matched key."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    windows = materialise(_build_benchmark_windows(benchmark, window_words))
    widths = sorted({window_words, *windows.agg(F.collect_set("width")).first()[0]})
    hash_set = windows.select(
        F.xxhash64("window").alias("hash"), F.lit(True).alias("suspect")
    ).distinct()

    # Always keep each row's first window, so the word count is available without a second scan.
    is_first_window = (F.col("start") == 0) & (F.col("width") == window_words)
    doc_windows = skew_aware_join(
        _build_document_windows(docs, widths),
        hash_set,
        ["hash"],
        broadcast_bytes=hash_set_bytes,
    )
    filtered_windows = materialise(
        doc_windows.where(F.col("suspect") | is_first_window).drop("hash")
    )

    matches = skew_aware_join(
        filtered_windows.where("suspect"),
        windows,
        ["window", "width"],
        "inner",
        broadcast_bytes=hash_set_bytes,
    )
    occurrences = F.collect_set(F.struct("start", "width"))
    hit_positions = F.flatten(
        F.transform(
            occurrences, lambda hit: F.sequence(hit.start, hit.start + hit.width - 1)
        )
    )
    hits = matches.groupBy(ROW_KEY).agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return filtered_windows.where(is_first_window).select(ROW_KEY, "n_words"), hits


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    require_columns(benchmark, ["item_id", TEXT], "The benchmark table")
    items = benchmark.select(
        F.col("item_id").cast("string"), _split_words().alias("words")
    )
    items_with_width = items.withColumn(
        "width", F.least(F.size("words"), F.lit(window_words))
    ).where(F.col("width") > 0)
    return (
        _explode_windows(items_with_width)
        .select("window", "width", "item_id")
        .distinct()
    )


def _build_document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    doc_words = select_texts(docs).select(
        row_key().alias(ROW_KEY), _split_words().alias("words")
    )
    docs_with_width = doc_words.select(
        "*", F.size("words").alias("n_words"), F.explode(F.lit(widths)).alias("width")
    )
    return _explode_windows(docs_with_width).withColumn("hash", F.xxhash64("window"))


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into ``(start, window)`` rows of ``width`` words. Shorter input yields one partial window."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - F.col("width"), F.lit(0))
    )
    window = F.concat_ws(" ", F.slice("words", F.col("start") + 1, F.col("width")))
    return (
        df.withColumn("start", F.explode(starts))
        .withColumn("window", window)
        .drop("words")
    )


def _split_words() -> Column:
    """Split text into words using ``translate`` and ``split``, which is several times faster than regex extraction."""
    normalised = F.translate(
        text_or_empty(),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalised, " "), "")
