"""Synthetic documents and helpers for the corpus tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "row_key",
    "key",
    "range",
    "size",
    "score",
    "kept",
    "spans",
    "hit_words",
    "words",
    "a.b",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "sto",
    "vé",
    "dar",
    "ul",
    "ßi",
    "pon",
    "Te",
    "qua",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, some containing uppercase or non-ASCII letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, fraction: float) -> str:
    """Replace approximately ``fraction`` of the words in ``text`` with random tokens."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(10**6)}" if rng.random() < fraction else word
        for word in text.split()
    )


def edge_case_docs() -> list[Doc]:
    """Return documents with null, empty, blank and very long texts, and null, negative, extreme and duplicate IDs."""
    long_text = random_text(900, 30_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "One"),
        (9005, "oNE"),
        (9006, "É\x00 😀 İ ▁K"),
        (9007, "é\x00 😀 İ ▁K"),
        (9008, long_text),
        (9009, long_text + " more"),
        (9010, random_text(901, 40)),
        (9010, random_text(901, 40)),
        (9011, random_text(902, 40)),
        (9011, random_text(903, 40)),
        (None, random_text(902, 40)),
        (None, random_text(904, 40)),
        (None, None),
        (-(2**63), random_text(905, 40)),
        (2**63 - 2, random_text(905, 40)),
    ]


def table(spark: SparkSession, docs: Iterable[Doc], partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame of documents, with extra columns to test for name collisions."""
    docs = list(docs)
    ids = pa.array([doc[0] for doc in docs], pa.int64())
    texts = pa.array([doc[1] for doc in docs], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        partitions
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def with_extra_columns(docs: Iterable[Doc]) -> list[tuple]:
    """Return the rows that :func:`table` produces for these documents."""
    return [(*doc, *["extra"] * len(CLASHING_COLUMNS)) for doc in docs]


def read_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
