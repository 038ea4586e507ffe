"""Model persistence: the catalog of saved models and the self-contained artifact written by training."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendprint.errors import MissingInputError
from spendprint.learning.trees import LEAF, Tree, TreeModel
from spendprint.settings import MAX_TREE_DEPTH
from spendprint.sources import files
from spendprint.sources.batch_tables import BatchLog

# Models are sent to every executor, so limit the loaded nodes to about 50 MB.
MAX_NODES = 1_000_000
MAX_MODELS = 1_000

_METADATA_COLUMNS = ("features", "base_margin", "decision_threshold")
_NODE_SCHEMA = (
    "round_no int, node_id int, depth int, feature string, feature_index int, threshold double, "
    "left_id int, right_id int, leaf_value double, cover bigint, gain double"
)
_ARTIFACT_SCHEMA = f"{_NODE_SCHEMA}, features array<string>, base_margin double, decision_threshold double"


@dataclass(frozen=True)
class ModelCatalog:
    """Saved models in two tables: one with a row per model, and one with a row per tree and its ``nodes``."""

    models: DataFrame
    trees: DataFrame

    def current(self) -> tuple[int, TreeModel]:
        """Return the highest ``model_id`` and its model."""
        metadata = self.models.orderBy(F.desc("model_id")).first()
        if metadata is None:
            raise MissingInputError("The model catalog holds no model")
        return metadata.model_id, self._load(metadata)

    def all(self) -> dict[int, TreeModel]:
        """Load all models, keyed by model ID in ascending order."""
        metadata_rows = self._headers()
        if not metadata_rows:
            raise MissingInputError("The model catalog holds no model")
        _check_node_limit(self.nodes())
        return {metadata.model_id: self._load(metadata) for metadata in metadata_rows}

    def feature_lists(self) -> dict[int, list[str]]:
        """Return each model's ordered feature list, keyed by model ID in ascending order."""
        return {metadata.model_id: metadata.features for metadata in self._headers()}

    def nodes(self) -> DataFrame:
        """Explode the trees of all models into one row per node."""
        return self.trees.select("model_id", "round_no", F.inline("nodes"))

    def export(self, folder: str) -> DataFrame:
        """Write each model to its :func:`artifact_path`, overwriting any existing artifact, and return the nodes.

        The executors write all artifacts in a single job. Other models' artifacts in ``folder`` are preserved.
        """
        node_id = F.col("node_id")
        trees = self.trees.select(
            "model_id", "round_no", _node_ids_by_depth().alias("levels"), "nodes"
        )
        nodes = trees.select("*", F.inline("nodes")).join(
            self.models.select("model_id", *_METADATA_COLUMNS), "model_id"
        )
        artifacts = nodes.withColumns(
            {
                "depth": F.array_position(
                    F.transform("levels", lambda ids: F.array_contains(ids, node_id)),
                    True,
                )
                - 1,
                "feature_index": F.array_position("features", F.col("feature")) - 1,
            }
        ).to(StructType.fromDDL(f"model_id bigint, {_ARTIFACT_SCHEMA}"))
        artifacts.write.option("partitionOverwriteMode", "dynamic").parquet(
            str(folder), "overwrite", "model_id"
        )
        return read_node_tables(
            self.models.sparkSession, folder, list(self.feature_lists())
        )

    def _headers(self) -> list[Row]:
        metadata_rows = self.models.orderBy("model_id").take(MAX_MODELS + 1)
        if len(metadata_rows) > MAX_MODELS:
            raise ValueError(
                f"The catalog holds more than the {MAX_MODELS} models that can be used at once"
            )
        return metadata_rows

    def _load(self, metadata: Row) -> TreeModel:
        nodes = self.nodes().where(F.col("model_id") == metadata.model_id)
        return model_from_nodes(nodes, *(metadata[name] for name in _METADATA_COLUMNS))


class ActiveModelStore:
    """Versioned store for the active scoring model. Each new version is visible only once fully written."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._versions = BatchLog(
            spark, folder, StructType.fromDDL(f"{_ARTIFACT_SCHEMA}, reasons string")
        )

    def exists(self) -> bool:
        """Return whether there is an active model."""
        return bool(self._versions.batches())

    def replace(
        self, model: TreeModel, reasons: Mapping[str, object] | None = None
    ) -> None:
        """Promote ``model`` to active and record the metrics behind the decision."""
        nodes = build_node_table(self._spark, model).withColumn(
            "reasons", F.lit(json.dumps(reasons or {}))
        )
        self._versions.append(len(self._versions.batches()), nodes.coalesce(1))

    def load(self) -> tuple[TreeModel, dict[str, object]]:
        """Load the active model and the recorded reasons for its promotion."""
        nodes = self._versions.read(self._versions.batches()[-1:])
        metadata = nodes.select("reasons", *_METADATA_COLUMNS).first()
        if metadata is None:
            raise MissingInputError("No model has been put into use")
        return model_from_nodes(nodes, *metadata[1:]), json.loads(metadata.reasons)


def import_catalog(models: DataFrame, trees: DataFrame) -> ModelCatalog:
    """Build a catalog from externally trained models whose weighted predictions sum to half the log-odds.

    The source trees have a zero-based ``tree_index``, list nodes in any order and reference features by index.
    """

    def convert_node(node: Column) -> Column:
        is_split = node.left_child != LEAF
        return F.struct(
            node.id.alias("node_id"),
            F.get("features", node.feature_index).alias("feature"),
            node.threshold.alias("threshold"),
            F.when(is_split, node.left_child).alias("left_id"),
            F.when(is_split, node.right_child).alias("right_id"),
            F.when(~is_split, 2 * F.col("weight") * node.prediction).alias(
                "leaf_value"
            ),
            node.row_count.alias("cover"),
            F.lit(None).cast("double").alias("gain"),
        )

    nodes = F.sort_array(F.transform("nodes", convert_node)).alias("nodes")
    converted = trees.join(models, "model_id").select(
        "model_id", (F.col("tree_index") + 1).alias("round_no"), nodes
    )
    return ModelCatalog(models.withColumn("base_margin", F.lit(0.0)), converted)


def artifact_path(folder: str, model_id: int) -> str:
    """Return the path where :meth:`ModelCatalog.export` writes a model, for use with :func:`load_model`."""
    return files.join(folder, f"model_id={model_id}")


def save_model(spark: SparkSession, model: TreeModel, path: str) -> None:
    """Save the model as a node table (see :func:`build_node_table`), overwriting any existing artifact.

    The feature list is stored in the same table, so it cannot get out of sync with the trees.
    """
    files.overwrite_table(build_node_table(spark, model).coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> TreeModel:
    """Load a model written by :func:`save_model`. The round trip is lossless."""
    nodes = read_node_table(spark, path)
    metadata = nodes.select(*_METADATA_COLUMNS).first()
    if metadata is None:
        raise MissingInputError(f"No saved model at {path}")
    return model_from_nodes(nodes, *metadata)


def read_node_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a model artifact as a DataFrame."""
    files.require_path_exists(spark, path, "saved model")
    return spark.read.schema(_ARTIFACT_SCHEMA).parquet(str(path))


def read_node_tables(
    spark: SparkSession, folder: str, model_ids: Sequence[int]
) -> DataFrame:
    """Read exported artifacts into one DataFrame with a ``model_id`` column.

    Raises ``MissingInputError`` if an artifact is missing or ``model_ids`` is empty.
    """
    if not model_ids:
        raise MissingInputError("The model catalog holds no model")
    paths = [artifact_path(folder, model_id) for model_id in model_ids]
    for path in paths:
        files.require_path_exists(spark, path, "saved model")
    return (
        spark.read.schema(f"{_ARTIFACT_SCHEMA}, model_id bigint")
        .option("basePath", str(folder))
        .parquet(*paths)
    )


def build_node_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Flatten a model into one row per node, with model metadata on every row. Inapplicable fields are null."""

    def concat_field(name: str) -> np.ndarray:
        return np.concatenate([getattr(tree, name) for tree in model.trees])

    feature_index = concat_field("feature")
    is_leaf = feature_index == LEAF
    nodes = pa.table(
        {
            "round_no": np.repeat(
                np.arange(len(model.trees)) + 1, [len(tree) for tree in model.trees]
            ),
            "node_id": np.concatenate([np.arange(len(tree)) for tree in model.trees]),
            "depth": np.concatenate(
                [_compute_node_depths(tree) for tree in model.trees]
            ),
            "feature": pa.array(model.features).take(
                pa.array(feature_index, mask=is_leaf)
            ),
            "feature_index": pa.array(feature_index, mask=is_leaf),
            "threshold": pa.array(concat_field("threshold"), mask=is_leaf),
            "left_id": pa.array(concat_field("left"), mask=is_leaf),
            "right_id": pa.array(concat_field("right"), mask=is_leaf),
            "leaf_value": pa.array(concat_field("value"), mask=~is_leaf),
            "cover": concat_field("cover"),
            "gain": pa.array(concat_field("gain"), mask=is_leaf),
        }
    )
    return spark.createDataFrame(nodes, _NODE_SCHEMA).withColumns(
        {
            "features": F.lit(list(model.features)),
            "base_margin": F.lit(float(model.base_margin)),
            "decision_threshold": F.lit(float(model.decision_threshold)),
        }
    )


def model_from_nodes(
    nodes: DataFrame,
    features: Sequence[str],
    base_margin: float,
    decision_threshold: float = 0.5,
) -> TreeModel:
    """Reconstruct a model from its node rows, which may be in any order."""
    _check_node_limit(nodes)
    fields = (
        "feature",
        "threshold",
        "left_id",
        "right_id",
        "leaf_value",
        "cover",
        "gain",
    )
    table = nodes.select("round_no", "node_id", *fields).toArrow()
    table = table.sort_by([("round_no", "ascending"), ("node_id", "ascending")])
    feature_index = pc.index_in(table["feature"], pa.array(features, pa.string()))
    if feature_index.null_count != table["feature"].null_count:
        raise ValueError(
            "The model splits on a feature that is not in its feature list"
        )

    columns = {
        "feature": feature_index.fill_null(LEAF),
        "threshold": table["threshold"].fill_null(0.0),
        "left": table["left_id"].fill_null(LEAF),
        "right": table["right_id"].fill_null(LEAF),
        "value": table["leaf_value"].fill_null(0.0),
        "cover": table["cover"],
        "gain": table["gain"].fill_null(0.0),
    }
    column_values = {
        name: column.to_numpy().tolist() for name, column in columns.items()
    }
    root_offsets = np.flatnonzero(table["node_id"].to_numpy() == 0)
    trees = tuple(
        Tree(**{name: values[start:end] for name, values in column_values.items()})
        for start, end in pairwise([*root_offsets, len(table)])
    )
    return TreeModel(tuple(features), base_margin, trees, decision_threshold)


def _check_node_limit(nodes: DataFrame) -> None:
    node_count = nodes.count()
    if node_count == 0:
        raise MissingInputError("No trees are stored for the model")
    if node_count > MAX_NODES:
        raise ValueError(
            f"{node_count} tree nodes are more than the {MAX_NODES} that can be loaded at once"
        )


def _node_ids_by_depth() -> Column:
    """Group the IDs in a tree's ``nodes`` column into one array per depth level."""

    def append_next_level(levels: Column, _: Column) -> Column:
        parents = F.transform(
            F.element_at(levels, -1), lambda node_id: F.col("nodes")[node_id]
        )
        return F.array_append(
            levels, F.array_compact(F.concat(parents.left_id, parents.right_id))
        )

    root_level = F.array(F.array(F.lit(0))).cast("array<array<int>>")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_TREE_DEPTH)), root_level, append_next_level
    )


def _compute_node_depths(tree: Tree) -> list[int]:
    depths = [0] * len(tree)
    for path in tree.paths():
        depths[path[-1]] = len(path) - 1
    return depths
