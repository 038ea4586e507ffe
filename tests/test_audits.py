import pyarrow as pa
import pyarrow.compute as pc
import pytest

from spendprint.errors import SchemaError
from spendprint.operators.feature_audit import compute_correlations
from spendprint.plans import audits
from spendprint.plans.sql import get_job_sql
from tests import samples
from tests.comparison import assert_same_rows, run_sql


def test_each_payment_is_either_accepted_or_quarantined_unchanged(
    spark, odd_dir, tmp_path
):
    audits.transactions_validate(spark, odd_dir, tmp_path)
    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("verdict")),
        run_sql(get_job_sql("parts/payments"), odd_dir),
    )
    verdicts = {row.verdict for row in quarantined_df.collect()}
    assert verdicts == {"missing_card", "missing_time", "missing_amount", "bad_mcc"}


def test_validation_rejects_mismatched_column_types(spark, tmp_path):
    business = samples.payments([samples.make_payment("A", "2024-01-01 10:00:00")])
    consumer = business.set_column(3, "mcc", business["mcc"].cast(pa.int32()))
    data_dir = samples.write_tables(
        tmp_path, {"business_transactions": business, "consumer_transactions": consumer}
    )
    with pytest.raises(SchemaError, match=r"mcc \(string and int\)"):
        audits.transactions_validate(spark, data_dir)


def test_detects_injected_target_leakage(spark, odd_dir):
    top_ranked = (
        audits.feature_leakage_screen(spark, odd_dir).where("strength_rank = 1").first()
    )
    assert (top_ranked.feature, top_ranked.separates, top_ranked.is_input) == (
        "mcc_7311_share",
        True,
        False,
    )


@pytest.mark.parametrize("size", [0, 1])
def test_correlations_are_undefined_with_fewer_than_two_cards(spark, tmp_path, size):
    data_dir = samples.write_tables(
        tmp_path, {"archived_profiles": samples.profiles().slice(0, size)}
    )
    pairs = audits.feature_correlations(spark, data_dir).toPandas()
    assert len(pairs) == 153 and pairs[["pearson", "spearman"]].isna().all(axis=None)


def test_correlations_are_scale_invariant(odd):
    rescaled_df = odd.profiles().selectExpr(
        "card_number", "amount_mean", "amount_mean * 1e-12 AS tiny"
    )
    assert_same_rows(
        compute_correlations(rescaled_df), [("amount_mean", "tiny", 1.0, 1.0)]
    )
