"""Physical-plan properties that matter at scale."""

import pytest

from clientela import runner

# Jobs whose functions only build a plan (no writes), so their plans can be inspected.
PLAN_ONLY = [
    "tenant_customers", "tenant_sales", "tenant_message_history", "successful_sales", "voucher_sales",
    "sales_in_period", "recent_sales", "purchase_recency", "purchase_stats", "recent_voucher_users",
    "inactive_buyers", "frequent_buyers", "campaign_history_slice", "last_message_per_recipient",
    "customers_with_last_message", "never_messaged_customers", "cooldown_eligible", "contactable_customers",
    "normalize_phones", "birthdays_today", "registered_yesterday", "buyer_customer_join", "voucher_user_exclusion",
    "birthday_audience", "welcome_audience", "reactivation_audience", "loyalty_audience", "all_audiences",
    "customer_campaign_eligibility", "audience_overlap", "audience_funnel_counts", "campaign_audience_backfill",
    "resolve_tenants", "history_from_creates", "status_changes", "history_from_status_changes",
    "campaign_message_funnel", "orphan_history_rows", "unmatched_sales", "registration_date_mismatch",
    "duplicate_customer_ids", "phone_quality_report", "customer_register_dedupe", "approx_distinct_recipients",
    "approx_spend_quantiles", "approx_active_buyers_by_month", "targets_status_summary", "stored_targets_scope",
]


@pytest.fixture()
def full_metadata(spark):
    """Plans print pushed filters and read schemas in full."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_no_python_udfs_or_cross_products(spark, data_root, name):
    plan = _plan(getattr(runner, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_recency_windows_reach_the_scan(spark, data_root, full_metadata):
    plan = _plan(runner.loyalty_audience(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(data,2024-12-01T03:00)" in plan
    assert "LessThan(data,2025-09-16T03:00)" in plan
    assert "EqualTo(status,SUCESSO)" in plan
    assert "EqualTo(campaign_type,loyalty)" in plan
    assert "GreaterThanOrEqual(sent_at,2025-08-16T03:00)" in plan
    welcome = _plan(runner.welcome_audience(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(dataCadastro,2025-09-14T03:00)" in welcome


def test_scans_read_only_needed_columns(spark, data_root, full_metadata):
    plan = _plan(runner.recent_voucher_users(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<cnpj:string,cpfCliente:string,data:timestamp_ntz,status:string,tipoPagamento:string>" in plan
