"""Column names shared by the payment, profile and score tables."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from spendprint.errors import SchemaError

CARD = "card_number"
TIME = "transaction_timestamp"
AMOUNT = "transaction_amount_kzt"
CATEGORY = "mcc"
MERCHANT = "merchant_id"
BANK = "bank_name"
POSTED = "posted_date"
TARGET = "target"
FOLD = "fold"

BUSINESS = 1
CONSUMER = 0

# Columns required in every payment file.
PAYMENT_COLUMNS = (
    "card_number",
    "transaction_timestamp",
    "transaction_amount_kzt",
    "mcc",
    "merchant_id",
    "channel",
    "country",
    "tokenized",
    "is_recurring",
    "bank_name",
)

# Included in profiles but excluded from the classifier's inputs to avoid target leakage.
LEAKY_FEATURES = ("mcc_7311_share", "recurring_share")


def get_feature_names(profiles_df: DataFrame) -> list[str]:
    """Return the behavioural feature names of a profile table, in column order."""
    return [name for name in profiles_df.columns if name not in (CARD, TARGET, BANK)]


def get_input_feature_names(
    profiles_df: DataFrame, excluded: Collection[str] = LEAKY_FEATURES
) -> list[str]:
    """Return the classifier's input features, in column order. Unknown names in ``excluded`` are ignored."""
    return [name for name in get_feature_names(profiles_df) if name not in excluded]


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise a single ``SchemaError`` listing all required columns missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise SchemaError(
            f"{table_name} lacks required columns: {', '.join(missing_cols)}"
        )
