"""Corpus preprocessing pipeline: filter toxic documents, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. All but the last only filter rows and preserve
any extra columns. Every stage returns an empty result for empty input and treats null text as empty.
``sf_dir`` is a data directory with the layout described in :mod:`spendprint.llm.jobs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.cluster import make_unique_path
from spendprint.llm.decontamination import drop_contaminated
from spendprint.llm.exact_duplicates import drop_exact_duplicates
from spendprint.llm.jobs import compute_positive_rate, read_table
from spendprint.llm.near_duplicates import drop_near_duplicates
from spendprint.llm.pieces import encode, load_vocabulary
from spendprint.llm.toxicity import drop_toxic, train_toxicity
from spendprint.sources import files


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. Keep all rows if none are labelled toxic."""
    labels_df = read_table(spark, sf_dir, "labels")
    prior = compute_positive_rate(labels_df, "toxic", default=0.0)
    return drop_toxic(
        docs, train_toxicity(docs, labels_df.where(F.col("toxic") == 1), prior)
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% overlap of five-word shingles). Null ids are kept."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, giving precedence to the default SentencePiece model's ids. Empty text yields no ids."""
    return encode(docs, load_vocabulary(follow_model=True))


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("sentencepiece", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written to a new Parquet table named after the stage and read back by the next.
    Tables are written under ``output_dir``, which defaults to a unique path in the cluster's shared directory.
    """
    output_dir = output_dir or make_unique_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = files.join(output_dir, name)
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
