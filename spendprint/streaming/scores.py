"""Incremental jobs that score incoming profiles, monitor the score log and track each card's latest score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.columns import CARD, TARGET
from spendprint.functions.clock import calendar_date
from spendprint.functions.scores import is_probability
from spendprint.learning.scoring import score_cards
from spendprint.learning.trees import TreeModel
from spendprint.operators.score_runs import RUN, is_labelled
from spendprint.sources.batch_tables import KeyedTable
from spendprint.streaming.sinks import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    append_rows,
    table_path,
    upsert_aggregates,
)

_ENTRY_COLUMNS = (CARD, "entry_id", RUN, "score", "scored_at")


def start_scoring(
    profiles: DataFrame,
    model_id: int,
    model: TreeModel,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> LiveTable:
    """Append a prediction for each incoming profile. The target column is not required."""
    predictions = score_cards(profiles, model, [CARD]).select(
        CARD, F.lit(model_id).cast("bigint").alias("model_id"), "score", "is_business"
    )
    return append_rows(predictions, folder, trigger)


def start_monitor(
    score_log: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Maintain failure counts, mean scores and accuracy metrics per run and day.

    Entries are deduplicated by ``entry_id`` without a watermark, so even very late duplicates are dropped.
    """
    score = F.col("score")
    daily_metrics = (
        score_log.drop(CARD)
        .dropDuplicates(["entry_id"])
        .groupBy(RUN, calendar_date("scored_at").alias("date"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(~is_probability(score)).alias("failed"),
            F.avg(F.when(is_probability(score), score)).alias("mean_score"),
            F.count_if(is_labelled()).alias("labelled"),
            F.avg(F.when(is_labelled(), F.col(TARGET))).alias("positive_rate"),
            F.avg(F.when(is_labelled(), (score - F.col(TARGET)) ** 2)).alias("brier"),
        )
    )
    return upsert_aggregates(daily_metrics, [RUN, "date"], folder, trigger)


class LatestScores:
    """Stored table of the latest valid score per card. ``score_log`` provides the schema of the entries."""

    def __init__(self, score_log: DataFrame, folder: str) -> None:
        self.table = KeyedTable(
            score_log.sparkSession,
            table_path(folder),
            score_log.select(*_ENTRY_COLUMNS).schema,
            [CARD],
        )

    def merge(self, entries: DataFrame) -> None:
        """Upsert entries that are newer than the card's stored score, breaking ties by highest ``entry_id``.

        The merge is idempotent and independent of arrival order.
        """
        latest_df = (
            entries.where(is_probability(F.col("score")))
            .dropna(subset=[CARD, "scored_at"])
            .groupBy(CARD)
            .agg(F.max(F.struct("scored_at", "entry_id", RUN, "score")).alias("newest"))
            .select(CARD, "newest.*")
        )
        recency = F.struct("scored_at", "entry_id")
        existing_df = self.table.read().select(CARD, recency.alias("stored"))
        updates_df = latest_df.join(existing_df, CARD, "left").where(
            F.col("stored").isNull() | (recency > F.col("stored"))
        )
        self.table.upsert(max(self.table.batches(), default=-1) + 1, updates_df)


def merge_runs(score_log: DataFrame, folder: str) -> DataFrame:
    """Merge ``score_log`` into the :class:`LatestScores` under ``folder`` one run at a time and return the table."""
    latest_scores = LatestScores(score_log, folder)
    for (run_id,) in sorted(score_log.select(RUN).distinct().collect()):
        latest_scores.merge(score_log.where(F.col(RUN) == run_id))
    return latest_scores.table.read()
