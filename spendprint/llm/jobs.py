"""Report jobs that each apply one corpus operator to a full table in a data directory.

The directory contains ``documents`` (doc_id, text), ``pages`` (page_id, url), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, quality, toxic), each stored as ``NAME.parquet``. Where an operator returns text or
long arrays, the report contains a digest instead, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.llm.decontamination import find_contamination
from spendprint.llm.documents import DOC_ID, ascii_lower, text_or_empty
from spendprint.llm.exact_duplicates import find_exact_duplicates
from spendprint.llm.importance import fit_log_ratios, resample
from spendprint.llm.minhash import MinHashSettings
from spendprint.llm.near_duplicates import find_near_duplicates
from spendprint.llm.personal_data.detection import find_personal_data, train_detector
from spendprint.llm.personal_data.patterns import RULE_BASED_KINDS
from spendprint.llm.pieces import encode, load_vocabulary
from spendprint.llm.repeated_passages import remove_repeated_passages
from spendprint.llm.sharding import assign_shards
from spendprint.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from spendprint.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from spendprint.sources import files

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return files.read_table(
        spark, files.join(data_dir, f"{table_name}.parquet"), f"{table_name} table"
    )


def compute_positive_rate(labels: DataFrame, label_col: str, default: float) -> float:
    """Return the fraction of labelled documents whose ``label_col`` is 1, or ``default`` if none are labelled."""
    doc_labels = (
        labels.dropna(subset=[DOC_ID, label_col])
        .groupBy(DOC_ID)
        .agg(F.max(F.col(label_col) == 1).alias(label_col))
    )
    return doc_labels.agg(
        F.coalesce(F.avg(F.col(label_col).cast("int")), F.lit(default))
    ).first()[0]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose word bigrams have at least 80% Jaccard similarity."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashSettings(shingle_words=2)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's verdict and matching rule under ``URL_RULES``. Unmatched pages are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of document positions and checksums for ``NUM_SHARDS`` shards of similar byte size.

    ``law`` is the balancing strategy. Adding a shard would move every boundary, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    sharded = assign_shards(docs, NUM_SHARDS).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return sharded.select(
        DOC_ID, "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, the retained id and a digest of the normalised text."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(ascii_lower(text_or_empty()), 256)
    )
    return find_exact_duplicates(docs).select(
        DOC_ID, "keep_id", "group_size", "kept", "text_sha256"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        DOC_ID,
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's best SentencePiece segmentations and whether its text round-trips through decoding."""
    return encode(read_table(spark, data_dir, "documents"), load_vocabulary(model_path))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight against the high-quality set and whether resampling keeps it.

    The sampling fraction is the positive rate of the quality label, or 1 if nothing is labelled.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    log_ratios = fit_log_ratios(docs, labels.where(F.col("quality") == 1))
    return resample(
        docs, log_ratios, compute_positive_rate(labels, "quality", default=1.0)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document. The counts and digest cover only rule-based spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(
        read_table(spark, data_dir, "documents"), train_detector()
    ).select(
        DOC_ID,
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Training excludes the texts and labels of a 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    prior = compute_positive_rate(train_labels, "toxic", default=0.0)
    model = train_toxicity(
        docs.where(~is_held_out), train_labels.where(F.col("toxic") == 1), prior
    )
    return score_toxicity(docs, model).select(
        DOC_ID,
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats passages of 50+ bytes from an earlier one, with a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        DOC_ID,
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
