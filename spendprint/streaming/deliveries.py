"""Incrementally merge payment deliveries into a profile table. A delivery covers one posting month.

New rows in a delivery are first staged in the ``receipts`` log, which the merge then reads. An
interrupted merge therefore resumes with the same rows, and a delivery that has grown since it was
merged contributes only its new rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from spendprint.cluster import materialise
from spendprint.columns import CARD, POSTED
from spendprint.errors import ChangedDeliveryError
from spendprint.operators.joins import null_safe_join
from spendprint.operators.profiles import PROFILE_INPUT_COLUMNS
from spendprint.settings import PaymentRules
from spendprint.sources import files
from spendprint.sources.batch_tables import BatchLog, KeyedTable
from spendprint.streaming.profiles import PaymentSummaryStore
from spendprint.streaming.sinks import table_path

# Delivery IDs have the form YYYYMM, e.g. 202403.
_DELIVERY = "delivery"
_UNDATED_DELIVERY_ID = 0


class IncrementalProfileTable:
    """Incrementally updated profile table under ``folder``. ``payments`` provides the schema of the deliveries."""

    def __init__(
        self, payments: DataFrame, folder: str, rules: PaymentRules = PaymentRules()
    ) -> None:
        spark = payments.sparkSession
        self._history = PaymentSummaryStore(payments, folder, rules)
        self._receipts = BatchLog(
            spark,
            files.join(folder, "receipts"),
            _with_delivery_id(payments).schema,
            sort_by=[CARD],
        )
        schema = StructType(
            [
                *self._history.profile_schema,
                StructField("deliveries", ArrayType(IntegerType())),
            ]
        )
        self._table = KeyedTable(spark, table_path(folder), schema, [CARD])

    def merge(self, payments: DataFrame) -> None:
        """Merge the new rows of each delivery in ``payments``: the undated delivery first, then in month order.

        Deliveries absent from ``payments`` are left unchanged. Raises ``ChangedDeliveryError`` if a
        delivery's previously merged rows were deleted or modified.
        """
        for batch_id in self._receipts.batches()[len(self._table.batches()) :]:
            self._apply(batch_id)
        merged_totals = _compute_control_totals(self._receipts.read())
        for delivery_id, (row_count, checksum) in sorted(
            _compute_control_totals(_with_delivery_id(payments)).items()
        ):
            if merged_totals.get(delivery_id) == (row_count, checksum):
                continue
            batch_df = _with_delivery_id(
                payments.where(_delivery_date_filter(delivery_id))
            )
            if delivery_id in merged_totals:
                batch_df = self._further_rows(
                    batch_df,
                    delivery_id,
                    expected=row_count - merged_totals[delivery_id][0],
                )
            batch_id = len(self._receipts.batches())
            self._receipts.append(batch_id, batch_df)
            self._apply(batch_id)

    def read(self) -> DataFrame:
        """Return each card's profile with its number of ``deliveries`` and the month of its ``last_delivery``."""
        last_delivery_id = F.nullif(
            F.array_max("deliveries"), F.lit(_UNDATED_DELIVERY_ID)
        )
        month = F.make_date(
            (last_delivery_id / 100).cast("int"), last_delivery_id % 100, F.lit(1)
        )
        return self._table.read().withColumns(
            {"deliveries": F.size("deliveries"), "last_delivery": month}
        )

    def _further_rows(
        self, delivery_df: DataFrame, delivery_id: int, expected: int
    ) -> DataFrame:
        staged_df = self._receipts.read().where(F.col(_DELIVERY) == delivery_id)
        new_df = materialise(
            delivery_df.exceptAll(staged_df.select(*delivery_df.columns))
        )
        if new_df.count() != expected:
            raise ChangedDeliveryError(
                f"Delivery {delivery_id} has lost or changed payments that were merged earlier"
            )
        return new_df

    def _apply(self, batch_id: int) -> None:
        batch_df = self._receipts.read([batch_id])
        profiles, _ = self._history.add(batch_id, batch_df)
        joined_df = null_safe_join(
            profiles, self._table.read().select(CARD, "deliveries"), [CARD], "left"
        )
        deliveries = F.array_union(
            F.coalesce("deliveries", F.array()), F.lit([batch_df.first()[_DELIVERY]])
        )
        self._table.upsert(batch_id, joined_df.withColumn("deliveries", deliveries))


def merge_deliveries(
    payments: DataFrame, folder: str, rules: PaymentRules = PaymentRules()
) -> DataFrame:
    """Merge ``payments`` into the :class:`IncrementalProfileTable` under ``folder`` and return the profiles."""
    profile_table = IncrementalProfileTable(payments, folder, rules)
    profile_table.merge(payments)
    return profile_table.read()


def _with_delivery_id(payments: DataFrame) -> DataFrame:
    delivery_id = F.coalesce(
        F.year(POSTED) * 100 + F.month(POSTED), F.lit(_UNDATED_DELIVERY_ID)
    )
    return payments.select(*PROFILE_INPUT_COLUMNS, delivery_id.alias(_DELIVERY))


def _compute_control_totals(df: DataFrame) -> dict[int, tuple]:
    """Return the row count and an order-independent checksum for each delivery."""
    row_hash = F.xxhash64(
        *PROFILE_INPUT_COLUMNS, *map(F.isnull, PROFILE_INPUT_COLUMNS)
    ).cast("decimal(28)")
    return dict(
        df.groupBy(_DELIVERY).agg(F.struct(F.count("*"), F.sum(row_hash))).collect()
    )


def _delivery_date_filter(delivery_id: int) -> Column:
    """Build a simple date range filter, so predicate pushdown skips the files and row groups of other months."""
    if delivery_id == _UNDATED_DELIVERY_ID:
        return F.col(POSTED).isNull()
    first_day = F.lit(date(*divmod(delivery_id, 100), 1))
    return F.col(POSTED).between(first_day, F.last_day(first_day))
