"""Batch and streaming readers for the standard warehouse tables, each stored as ``NAME.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendprint.columns import CARD, require_columns
from spendprint.sources import files
from spendprint.sources.models import ModelCatalog
from spendprint.sources.payments import build_labelled_payments, read_payments

BUSINESS_TABLE = "business_transactions"
CONSUMER_TABLE = "consumer_transactions"

PAYMENT_SCHEMA = (
    "card_number string, transaction_timestamp timestamp_ntz, transaction_amount_kzt bigint, mcc string, "
    "merchant_id string, channel string, country string, tokenized boolean, is_recurring boolean, "
    "bank_name string, posted_date date"
)
PROFILE_SCHEMA = (
    "card_number string, target tinyint, tx_count bigint, amount_sum bigint, amount_mean double, "
    "amount_max bigint, amount_std double, merchant_nunique bigint, mcc_nunique bigint, "
    "mcc_7311_share double, night_tx_share double, recurring_share double, mean_time_diff_mins double, "
    "max_daily_amount bigint, mean_daily_amount double, max_tx_per_day bigint, daily_tx_count_std double, "
    "active_days bigint, mcc_diversity_index double, spend_velocity_per_active_day double"
)
SCORE_LOG_SCHEMA = (
    "entry_id bigint, run_id bigint, card_number string, fold int, target tinyint, score double, "
    "scored_at timestamp_ntz"
)


@dataclass(frozen=True)
class Warehouse:
    """Reader for the tables under ``folder``. A table may be a single file or a directory of files.

    ``files_per_batch`` limits the number of files read per table in each streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return files.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read the named table without transformations."""
        return files.read_table(self.spark, self.path(name), f"table {name}")

    def payments(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Read the union of business and consumer payments, labelled by source table."""
        return read_payments(
            self.spark,
            self.path(BUSINESS_TABLE),
            self.path(CONSUMER_TABLE),
            extra_columns,
        )

    def merchants(self) -> DataFrame:
        """Read the merchant lookup table, with one row per ``merchant_id``."""
        return self.table("merchants")

    def profiles(self) -> DataFrame:
        """Read the archived profiles of a previous portfolio, with one row per card."""
        return self.table("archived_profiles")

    def score_log(self) -> DataFrame:
        """Read the scores logged by classifier runs. The log may contain duplicate entries."""
        return self.table("score_log")

    def models(self) -> ModelCatalog:
        """Return the catalog of saved models."""
        return ModelCatalog(self.table("saved_models"), self.table("model_trees"))

    def payment_stream(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Read :meth:`payments` as a file stream."""
        business, consumer = (
            self._stream(name, PAYMENT_SCHEMA)
            for name in (BUSINESS_TABLE, CONSUMER_TABLE)
        )
        return build_labelled_payments(business, consumer, extra_columns)

    def profile_stream(self) -> DataFrame:
        """Read :meth:`profiles` as a file stream."""
        profiles = self._stream("archived_profiles", PROFILE_SCHEMA)
        require_columns(profiles, [CARD], "The profile table")
        return profiles

    def score_stream(self) -> DataFrame:
        """Read :meth:`score_log` as a file stream."""
        score_log = self._stream("score_log", SCORE_LOG_SCHEMA)
        require_columns(
            score_log, StructType.fromDDL(SCORE_LOG_SCHEMA).names, "The score log"
        )
        return score_log

    def _stream(self, name: str, schema_ddl: str) -> DataFrame:
        """Stream a table. Columns missing from any file are dropped, not null-filled, so jobs that need them fail."""
        path = self.path(name)
        files.require_path_exists(self.spark, path, f"table {name}")
        schema = files.read_common_fields(
            self.spark, path, StructType.fromDDL(schema_ddl)
        )
        if files.is_file(self.spark, path):
            # The file source requires a directory or glob pattern, so match a single file with a glob.
            path = files.join(self.folder, f"{{{name}}}.parquet")
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default Spark ignores files a week older than the newest one. Raise the limit to keep all late files.
        return reader.option("maxFileAge", "36500d").parquet(path)
