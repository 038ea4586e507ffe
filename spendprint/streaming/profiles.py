"""Incrementally maintain card profiles, and the watchlist derived from them, from a payment stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from spendprint.columns import CARD, TARGET, TIME
from spendprint.learning.scoring import score_cards
from spendprint.learning.trees import TreeModel
from spendprint.operators.joins import (
    route_by_key_size,
    null_safe_join,
    prefilter_by_keys,
)
from spendprint.operators.portfolio import is_hidden_business
from spendprint.operators.profiles import (
    PROFILE_INPUT_COLUMNS,
    merge_period_summaries,
    summarise_by_minute,
    find_new_places,
    summarise_by_period,
    count_places,
    get_distinct_places,
    build_profiles_from_summaries,
)
from spendprint.settings import PaymentRules
from spendprint.sources import files
from spendprint.sources.batch_tables import CompactedLog, KeyedTable
from spendprint.streaming.sinks import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    start_foreach_batch,
    table_path,
)

# Stored history is hash-partitioned by card. The bucket count must not change for an existing output directory.
CARD_BUCKETS = 8

_BUCKET = "bucket"
_MONTH = "month"
_UNKNOWN_MONTH = 0
_CARD_KEYS = (CARD, _BUCKET)
_CARD_MONTH_KEYS = (*_CARD_KEYS, _MONTH)


class PaymentSummaryStore:
    """Mergeable summaries of all processed payments, used to compute exact card profiles.

    A late-arriving payment can fall between two existing ones, so a profile cannot be updated from its
    own aggregates. Instead, each batch recomputes only the affected (card, month) summaries from the
    per-minute summaries, then rebuilds each affected card's profile from its monthly summaries. Distinct
    place (merchant and category) counts are incremented for previously unseen places. Unaffected card
    buckets and the per-minute summaries of other months are not read.

    ``payments`` is a batch or streaming DataFrame that provides the schema of incoming batches.
    """

    def __init__(
        self,
        payments: DataFrame,
        folder: str,
        rules: PaymentRules = PaymentRules(),
        buckets: int = CARD_BUCKETS,
    ) -> None:
        spark = payments.sparkSession
        self.bucket = F.pmod(F.hash(CARD), F.lit(buckets)).alias(_BUCKET)
        self._rules = rules
        df = self._addressed(payments)
        per_minute = summarise_by_minute(df, rules, _CARD_MONTH_KEYS)
        places = get_distinct_places(df, _CARD_KEYS)
        per_month = summarise_by_period(per_minute, _CARD_MONTH_KEYS)
        counts = count_places(places, _CARD_KEYS)
        self._minutes = CompactedLog(
            spark,
            files.join(folder, "minutes"),
            per_minute.schema,
            [_MONTH, _BUCKET],
            sort_by=[CARD, "first_micros"],
        )
        self._places = CompactedLog(
            spark,
            files.join(folder, "places"),
            places.schema,
            [_BUCKET],
            sort_by=[CARD],
        )
        self._months = KeyedTable(
            spark,
            files.join(folder, "months"),
            per_month.schema,
            _CARD_MONTH_KEYS,
            [_BUCKET],
        )
        self._counts = KeyedTable(
            spark,
            files.join(folder, "place_counts"),
            counts.schema,
            _CARD_KEYS,
            [_BUCKET],
        )
        self.profile_schema = build_profiles_from_summaries(
            merge_period_summaries(per_month), counts
        ).schema

    def add(self, batch_id: int, payments: DataFrame) -> tuple[DataFrame, Column]:
        """Merge a batch into the summaries, or complete a partially applied batch after a restart.

        Returns the updated profiles of the batch's cards and a filter that selects their buckets.
        """
        batch_df = self._addressed(payments).persist()
        try:
            months, buckets = batch_df.agg(
                F.collect_set(_MONTH), F.collect_set(_BUCKET)
            ).first()
            bucket_filter = F.col(_BUCKET).isin(buckets)
            self._redo_months(
                batch_id, batch_df, bucket_filter & F.col(_MONTH).isin(months)
            )
            self._count_new_places(batch_id, batch_df, bucket_filter)
        finally:
            batch_df.unpersist()
        counts = self._counts.upserted_by(batch_id)
        summaries = merge_period_summaries(
            self._months.read(bucket_filter, spread_by=CARD)
        )
        return (
            build_profiles_from_summaries(
                _filter_to_affected_keys(counts, summaries, [CARD]), counts
            ),
            bucket_filter,
        )

    def _addressed(self, payments: DataFrame) -> DataFrame:
        month = F.coalesce(F.year(TIME) * 100 + F.month(TIME), F.lit(_UNKNOWN_MONTH))
        return payments.select(*PROFILE_INPUT_COLUMNS, self.bucket, month.alias(_MONTH))

    def _redo_months(
        self, batch_id: int, batch_df: DataFrame, partition_filter: Column
    ) -> None:
        def summarise(payments: DataFrame) -> DataFrame:
            return summarise_by_minute(payments, self._rules, _CARD_MONTH_KEYS)

        # A typical card rarely has two payments in a minute, so raw payments are cheaper to shuffle than summaries.
        per_minute = route_by_key_size(
            batch_df, [CARD], lambda df: summarise(df.repartition(CARD)), summarise
        )
        new_df = self._minutes.append(batch_id, per_minute, gather=False)
        # Prefilter false positives are harmless: all rows of that (card, month) pass, so its summary is unchanged.
        affected_df = prefilter_by_keys(
            self._minutes.read_before(batch_id).where(partition_filter),
            new_df,
            _CARD_MONTH_KEYS,
        )
        self._months.upsert(
            batch_id,
            summarise_by_period(new_df.unionByName(affected_df), _CARD_MONTH_KEYS),
        )

    def _count_new_places(
        self, batch_id: int, batch_df: DataFrame, bucket_filter: Column
    ) -> None:
        existing_df = prefilter_by_keys(
            self._places.read_before(batch_id).where(bucket_filter), batch_df, [CARD]
        )
        new_df = self._places.append(
            batch_id, find_new_places(batch_df, existing_df, _CARD_KEYS), gather=False
        )
        counts = count_places(new_df, _CARD_KEYS).unionByName(
            _filter_to_affected_keys(batch_df, self._counts.read(bucket_filter), [CARD])
        )
        totals = [F.sum(name).alias(name) for name in ("merchants", "categories")]
        self._counts.upsert(batch_id, counts.groupBy(*_CARD_KEYS).agg(*totals))


def _filter_to_affected_keys(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return null_safe_join(
        existing_df, batch_df.select(*keys).distinct(), keys, "left_semi"
    )


def start_profiles(
    payments: DataFrame,
    folder: str,
    rules: PaymentRules = PaymentRules(),
    trigger: Trigger = AVAILABLE_NOW,
    buckets: int = CARD_BUCKETS,
) -> LiveTable:
    """Incrementally maintain card profiles that match a full batch build over all payments received."""
    summary_store = PaymentSummaryStore(payments, folder, rules, buckets)
    table = KeyedTable(
        payments.sparkSession, table_path(folder), summary_store.profile_schema, [CARD]
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        profiles, _ = summary_store.add(batch_id, batch_df)
        table.upsert(batch_id, profiles)

    return LiveTable(
        start_foreach_batch(payments, process_batch, folder, trigger), table.read
    )


def start_watchlist(
    payments: DataFrame,
    model: TreeModel,
    folder: str,
    rules: PaymentRules = PaymentRules(),
    trigger: Trigger = AVAILABLE_NOW,
    buckets: int = CARD_BUCKETS,
) -> LiveTable:
    """Maintain a watchlist of consumer cards flagged by the model, rescoring cards that have new payments."""
    summary_store = PaymentSummaryStore(payments, folder, rules, buckets)
    card_field, *spend_fields = (
        summary_store.profile_schema[name] for name in (CARD, "tx_count", "amount_sum")
    )
    schema = StructType(
        [
            card_field,
            StructField("score", DoubleType()),
            *spend_fields,
            StructField(_BUCKET, IntegerType()),
        ]
    )
    table = KeyedTable(
        payments.sparkSession, table_path(folder), schema, [CARD], [_BUCKET]
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        profiles, bucket_filter = summary_store.add(batch_id, batch_df)
        rescored = score_cards(
            profiles, model, [CARD, TARGET, "tx_count", "amount_sum"]
        ).select("*", summary_store.bucket)
        watchlist = table.read(bucket_filter).select(
            CARD, F.lit(True).alias("is_listed")
        )
        changes = rescored.join(watchlist, CARD, "left").where(
            is_hidden_business() | F.col("is_listed")
        )
        table.upsert(batch_id, changes, remove_when=~is_hidden_business())

    return LiveTable(
        start_foreach_batch(payments, process_batch, folder, trigger),
        lambda: table.read().drop(_BUCKET),
    )
