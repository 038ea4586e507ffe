"""Batch and streaming inference on card profiles. Features are matched to columns by name."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from spendprint.cluster import ship_package
from spendprint.columns import CARD, TARGET, require_columns
from spendprint.functions.scores import margin_to_probability
from spendprint.learning.trees import OutOfFoldModel, TreeModel
from spendprint.operators.batches import extract_numeric_columns, rebatch_into_tables

# Large enough to amortise the call overhead per tree node, and small enough to fit in the CPU cache.
BATCH_ROWS = 32_768


def broadcast_models(spark: SparkSession, models: object) -> Broadcast:
    """Broadcast the models and ship the scoring code to the executors."""
    ship_package(spark)
    return spark.sparkContext.broadcast(models)


def select_inputs(
    cards: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_cols`` and the feature columns. Raise ``SchemaError`` if a feature is missing."""
    require_columns(cards, features, "The profile table")
    return cards.select(*dict.fromkeys([*passthrough_cols, *features]))


def with_computed_columns(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    computed_types: Mapping[str, DataType],
    compute_fn: Callable[[pa.Table], Sequence],
) -> DataFrame:
    """Apply ``compute_fn`` to Arrow batches and return ``passthrough_cols`` followed by the computed columns."""
    passthrough_cols, output_cols = list(passthrough_cols), [
        *passthrough_cols,
        *computed_types,
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_into_tables(batches, BATCH_ROWS):
            yield from pa.table(
                [*table.select(passthrough_cols).columns, *compute_fn(table)],
                names=output_cols,
            ).to_batches()

    fields = [df.schema[name] for name in passthrough_cols] + [
        StructField(*column) for column in computed_types.items()
    ]
    return df.mapInArrow(append_columns, StructType(fields).toNullable())


def with_margins(
    cards: DataFrame,
    models: Mapping[str, TreeModel | OutOfFoldModel],
    passthrough_cols: Sequence[str] = (CARD, TARGET),
) -> DataFrame:
    """Return ``passthrough_cols`` and one margin column per model, named by its key. All models share one pass."""
    models_bc = broadcast_models(cards.sparkSession, list(models.values()))
    features = [name for model in models.values() for name in model.features]
    return with_computed_columns(
        select_inputs(cards, list(dict.fromkeys(features)), passthrough_cols),
        passthrough_cols,
        dict.fromkeys(models, DoubleType()),
        lambda table: [
            model.margins(extract_numeric_columns(table, model.features))
            for model in models_bc.value
        ],
    )


def compute_margins_by_model(
    cards: DataFrame,
    models: Sequence[TreeModel | OutOfFoldModel],
    passthrough_cols: Sequence[str] = (CARD, TARGET),
) -> DataFrame:
    """Return one ``(*passthrough_cols, model, margin)`` row per card and model, where ``model`` is the list index."""
    models_by_col = {
        f"_margin_{model_idx}": model for model_idx, model in enumerate(models)
    }
    margins = F.posexplode(F.array(*models_by_col)).alias("model", "margin")
    return with_margins(cards, models_by_col, passthrough_cols).select(
        *passthrough_cols, margins
    )


def score_cards(
    cards: DataFrame, model: TreeModel, passthrough_cols: Sequence[str] = (CARD, TARGET)
) -> DataFrame:
    """Return ``passthrough_cols`` with each card's ``margin``, ``score`` and ``is_business`` prediction."""
    score = margin_to_probability(F.col("margin"))
    return with_margins(cards, {"margin": model}, passthrough_cols).withColumns(
        {"score": score, "is_business": score >= model.decision_threshold}
    )


def build_input_vectors(
    cards: DataFrame, features_by_model: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Build one array of feature values per model id and card, ordered by that model's feature list."""
    for features in features_by_model.values():
        require_columns(cards, features, "The profile table")
    model_structs = [
        F.struct(
            F.lit(model_id).alias("model_id"),
            F.array(*(F.col(name).cast("double") for name in features)).alias("inputs"),
        )
        for model_id, features in features_by_model.items()
    ]
    vectors = F.array(*model_structs).cast(
        "array<struct<model_id: bigint, inputs: array<double>>>"
    )
    return cards.select(CARD, TARGET, F.inline(vectors)).select(
        "model_id", CARD, TARGET, "inputs"
    )
