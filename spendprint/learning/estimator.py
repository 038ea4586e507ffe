"""A ``pyspark.ml`` estimator wrapper for the classifier, compatible with ML pipelines and evaluators."""

from dataclasses import asdict, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from spendprint.columns import TARGET, get_input_feature_names, require_columns
from spendprint.learning.boosting import fit_model
from spendprint.learning.scoring import score_cards
from spendprint.learning.trees import TreeModel
from spendprint.settings import BoostingSettings
from spendprint.sources import files
from spendprint.sources.models import load_model, save_model

_NODES_DIR = "nodes"


def _make_param(name: str, doc: str, converter=TypeConverters.toInt) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class BoostedTreesClassifier(
    Estimator, HasInputCols, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits regularised boosted trees on a DataFrame with ``card_number`` and ``labelCol`` (default: ``target``).

    Parameters and defaults match ``BoostingSettings``. If ``inputCols`` is unset, all features
    are used except the label and those that cause target leakage.
    """

    rounds = _make_param("rounds", "most trees to fit")
    learning_rate = _make_param(
        "learning_rate", "shrinkage of every leaf value", TypeConverters.toFloat
    )
    max_leaves = _make_param("max_leaves", "most leaves per tree")
    max_depth = _make_param("max_depth", "most splits between the root and a leaf")
    l1 = _make_param("l1", "L1 penalty on leaf values", TypeConverters.toFloat)
    l2 = _make_param("l2", "L2 penalty on leaf values", TypeConverters.toFloat)
    feature_fraction = _make_param(
        "feature_fraction", "share of features per tree", TypeConverters.toFloat
    )
    min_leaf_rows = _make_param("min_leaf_rows", "fewest cards in a leaf")
    seed = _make_param("seed", "seed of the feature draws")

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._setDefault(labelCol=TARGET, **asdict(BoostingSettings()))
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "BoostedTreesModel":
        settings = {
            field.name: self.getOrDefault(field.name)
            for field in fields(BoostingSettings)
        }
        label_col = self.getLabelCol()
        require_columns(dataset, [label_col], "The profile table")
        features = (
            self.getInputCols()
            if self.isSet("inputCols")
            else get_input_feature_names(dataset.drop(label_col))
        )
        train_df = dataset.withColumn(TARGET, dataset[label_col])
        return BoostedTreesModel(
            fit_model(train_df, features, BoostingSettings(**settings))
        )


class BoostedTreesModel(Model, MLReadable, MLWritable):
    """Adds ``margin``, ``score`` and ``is_business`` to a batch or streaming DataFrame of profiles."""

    def __init__(self, trees: TreeModel | None = None) -> None:
        super().__init__()
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score_cards(dataset, self.trees, dataset.columns)

    def write(self) -> "_ModelWriter":
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> "_ModelReader":
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.trees, files.join(path, _NODES_DIR))


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        model = super().load(path)
        model.trees = load_model(self.sparkSession, files.join(path, _NODES_DIR))
        return model
