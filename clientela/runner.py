"""Entry points: every job of the engine run over a folder of tables.

Each function takes a ``SparkSession`` and a folder holding
``clientes.parquet``, ``vendas.parquet``, ``message_history.parquet``,
``message_changes.parquet``, ``account_message_changes.parquet``,
``tenant_settings.parquet`` and ``campaign_targets.parquet``, plus the job's own parameters with their
defaults, and returns the job's result as a DataFrame. Jobs that publish or
stream write into a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.config import BIRTHDAY, LOYALTY, LOYALTY_SINCE, MIN_PURCHASES, INACTIVE_DAYS, VOUCHER_DAYS, WELCOME
from clientela.functions.timecalc import RunClock
from clientela.operators import approx, clusters, customers as cust_ops, history as hist_ops, record_links, returns, sales as sales_ops
from clientela.operators import targets as target_ops
from clientela.operators.targets import change_summary
from clientela.plans import analytics, audiences, backfill, budget, conversions, daily_cycle, delivery, examples, jobs, tenants, uplift
from clientela.operators.sizing import broadcast_if_small
from clientela.session import materialize, new_work_dir
from clientela.sources.tables import Tables, scan_customers, scan_message_history, scan_sales, scan_targets
from clientela.sources.target_store import TargetStore
from clientela.sources.tenant_store import TenantStore
from clientela.streaming import account_history, buyer_profile, changes as chg, history_job, live_conversions as live, status_current

# A pattern, as a stream accepts a single file only by pattern; it also matches a folder of parts.
CHANGES_FILES = "message_changes.parque[t]"
ACCOUNT_CHANGES_FILES = "account_message_changes.parque[t]"
SALES_FILES = "vendas.parque[t]"
HISTORY_FILES = "message_history.parque[t]"


def _clock(as_of) -> RunClock:
    return RunClock.at(as_of)


# -- scans -------------------------------------------------------------------

def tenant_customers(spark: SparkSession, data_dir: str, cnpjs: Iterable[str] | None = None) -> DataFrame:
    return scan_customers(Tables(spark, data_dir).customers, cnpjs)


def tenant_sales(spark: SparkSession, data_dir: str, cnpjs: Iterable[str] | None = None) -> DataFrame:
    return scan_sales(Tables(spark, data_dir).sales, cnpjs)


def tenant_message_history(
    spark: SparkSession, data_dir: str, cnpjs: Iterable[str] | None = None, campaign_types: Iterable[str] | None = None
) -> DataFrame:
    return scan_message_history(Tables(spark, data_dir).history, cnpjs, campaign_types)


def tenant_store_build(spark: SparkSession, data_dir: str, cnpjs: Iterable[str] | None = None) -> DataFrame:
    """Load the tenants into a new store and list what it holds."""
    store = TenantStore(spark, new_work_dir(spark, "tenant-store"))
    store.load(Tables(spark, data_dir), cnpjs)
    return store.contents()


def stored_targets_scope(
    spark: SparkSession, data_dir: str, account_id: str | None = None, campaign: str = LOYALTY
) -> DataFrame:
    """One account's stored targets of one campaign (default: the first account by id)."""
    t = Tables(spark, data_dir)
    if account_id is not None:
        return scan_targets(t.targets, account_id, campaign)
    first = t.settings.agg(F.min("account_id").alias("account_id"))
    return t.targets.where(F.col("campaignType") == campaign).join(first, "account_id", "left_semi")


def targets_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored targets per account, campaign and sender status."""
    return target_ops.targets_status_summary(Tables(spark, data_dir).targets)


def clear_targets_scope(spark: SparkSession, data_dir: str, scopes=None) -> DataFrame:
    """Delete whole scopes and publish the result as a new snapshot.

    ``scopes`` is a list of ``(account_id, campaignType)`` pairs or a DataFrame
    of them; by default the welcome scope of every configured account.
    """
    t = Tables(spark, data_dir)
    if scopes is None:
        scopes = t.settings.select("account_id", F.lit(WELCOME).alias("campaignType"))
    elif not isinstance(scopes, DataFrame):
        scopes = spark.createDataFrame([tuple(s) for s in scopes], "account_id string, campaignType string")
    store = TargetStore.create(spark, new_work_dir(spark, "clear-targets"), t.targets)
    scopes = scopes.where(F.col("campaignType").isNotNull())
    for campaign in [r[0] for r in scopes.select("campaignType").distinct().collect()]:
        cleared = scopes.where(F.col("campaignType") == campaign)
        store.commit(campaign, t.targets.where(F.lit(False)), cleared)
    return store.read()


# -- filters and per-key aggregates --------------------------------------------

def successful_sales(spark, data_dir):
    return sales_ops.successful_sales(Tables(spark, data_dir).sales)


def voucher_sales(spark, data_dir):
    return sales_ops.voucher_sales(Tables(spark, data_dir).sales)


def sales_in_period(spark, data_dir, as_of=None, since=LOYALTY_SINCE):
    return sales_ops.sales_in_period(Tables(spark, data_dir).sales, _clock(as_of), since)


def recent_sales(spark, data_dir, as_of=None, days: int = VOUCHER_DAYS):
    return sales_ops.recent_sales(Tables(spark, data_dir).sales, _clock(as_of), days)


def purchase_recency(spark, data_dir, as_of=None):
    return sales_ops.purchase_recency(Tables(spark, data_dir).sales, _clock(as_of))


def purchase_stats(spark, data_dir, as_of=None, since=LOYALTY_SINCE):
    return sales_ops.purchase_stats(Tables(spark, data_dir).sales, _clock(as_of), since)


def recent_voucher_users(spark, data_dir, as_of=None, days: int = VOUCHER_DAYS):
    return sales_ops.recent_voucher_users(Tables(spark, data_dir).sales, _clock(as_of), days)


def inactive_buyers(spark, data_dir, as_of=None, inactive_days: int = INACTIVE_DAYS):
    return sales_ops.inactive_buyers(Tables(spark, data_dir).sales, _clock(as_of), inactive_days)


def buyer_profile_refresh(spark, data_dir, since=LOYALTY_SINCE):
    """Take all sales into a new stored profile, as further runs would take later ones."""
    out = new_work_dir(spark, "buyer-profile")
    sales = buyer_profile.read_sales_stream(spark, f"{data_dir.rstrip('/')}/{SALES_FILES}")
    buyer_profile.refresh_profile(sales, out, since).awaitTermination()
    return buyer_profile.read_profile(spark, out)


def inactivity_return_curve(spark, data_dir, as_of=None, thresholds=(30, 60, 90, 120, 180)):
    return sales_ops.inactivity_return_curve(Tables(spark, data_dir).sales, _clock(as_of), thresholds)


def return_probability(spark, data_dir, as_of="2025-08-15 09:30:00", days: int = 30):
    return returns.return_probability(Tables(spark, data_dir).sales, _clock(as_of), days)


def reactivation_uplift(spark, data_dir, as_of=None):
    t = Tables(spark, data_dir)
    return uplift.reactivation_uplift(t.sales, t.history, t.customers, _clock(as_of))


def frequent_buyers(spark, data_dir, as_of=None, since=LOYALTY_SINCE, min_purchases: int = MIN_PURCHASES):
    return sales_ops.frequent_buyers(Tables(spark, data_dir).sales, _clock(as_of), since, min_purchases)


def campaign_history_slice(spark, data_dir, campaign: str = BIRTHDAY):
    return hist_ops.campaign_history(Tables(spark, data_dir).history, campaign)


def last_message_per_recipient(spark, data_dir):
    return hist_ops.last_message_per_recipient(Tables(spark, data_dir).history)


def customers_with_last_message(spark, data_dir, campaign: str = BIRTHDAY):
    t = Tables(spark, data_dir)
    return hist_ops.customers_with_last_message(t.customers, t.history, campaign)


def never_messaged_customers(spark, data_dir, campaign: str = WELCOME):
    t = Tables(spark, data_dir)
    return hist_ops.never_messaged_customers(t.customers, t.history, campaign)


def cooldown_eligible(spark, data_dir, as_of=None, campaign: str = LOYALTY, days: int = 30):
    t = Tables(spark, data_dir)
    return hist_ops.cooldown_eligible(t.customers, t.history, campaign, _clock(as_of), days)


def contactable_customers(spark, data_dir):
    return cust_ops.contactable_customers(Tables(spark, data_dir).customers)


def normalize_phones(spark, data_dir, ten_digit: str = "prefix"):
    return cust_ops.normalize_phones(Tables(spark, data_dir).customers, ten_digit)


def birthdays_today(spark, data_dir, as_of=None):
    return cust_ops.birthdays_today(Tables(spark, data_dir).customers, _clock(as_of))


def registered_yesterday(spark, data_dir, as_of=None):
    return cust_ops.registered_yesterday(Tables(spark, data_dir).customers, _clock(as_of))


def buyer_customer_join(spark, data_dir, as_of=None):
    t = Tables(spark, data_dir)
    return cust_ops.buyer_customer_join(t.customers, t.sales, _clock(as_of))


def voucher_user_exclusion(spark, data_dir, as_of=None, days: int = VOUCHER_DAYS):
    t = Tables(spark, data_dir)
    return cust_ops.voucher_user_exclusion(t.customers, t.sales, _clock(as_of), days)


# -- audiences -----------------------------------------------------------------

def birthday_audience(spark, data_dir, as_of=None):
    return audiences.birthday_audience(Tables(spark, data_dir), _clock(as_of))


def welcome_audience(spark, data_dir, as_of=None):
    return audiences.welcome_audience(Tables(spark, data_dir), _clock(as_of))


def reactivation_audience(spark, data_dir, as_of=None):
    return audiences.reactivation_audience(Tables(spark, data_dir), _clock(as_of))


def loyalty_audience(spark, data_dir, as_of=None):
    return audiences.loyalty_audience(Tables(spark, data_dir), _clock(as_of))


def all_audiences(spark, data_dir, as_of=None):
    return analytics.all_audiences(Tables(spark, data_dir), _clock(as_of))


def customer_campaign_eligibility(spark, data_dir, as_of=None):
    return analytics.customer_campaign_eligibility(Tables(spark, data_dir), _clock(as_of))


def audience_overlap(spark, data_dir, as_of=None):
    return analytics.audience_overlap(Tables(spark, data_dir), _clock(as_of))


def audience_funnel_counts(spark, data_dir, as_of=None):
    return analytics.audience_funnel_counts(Tables(spark, data_dir), _clock(as_of))


def campaign_audience_backfill(spark, data_dir, start="2025-09-02", end="2025-09-15"):
    return backfill.campaign_audience_backfill(Tables(spark, data_dir), start, end)


def campaign_calendar_forecast(spark, data_dir, start="2025-09-15", end="2025-10-31"):
    return backfill.campaign_calendar_forecast(Tables(spark, data_dir), start, end)


def campaign_conversions(spark, data_dir, days: int = conversions.CREDIT_DAYS):
    t = Tables(spark, data_dir)
    return conversions.campaign_conversions(t.history, t.customers, t.sales, days)


def live_conversions(spark, data_dir, days: int = conversions.CREDIT_DAYS):
    """Credit all sales in new stored tables, as further runs would credit later ones."""
    out, base = new_work_dir(spark, "conversions"), data_dir.rstrip("/")
    messages = live.read_message_stream(spark, f"{base}/{HISTORY_FILES}")
    sales = buyer_profile.read_sales_stream(spark, f"{base}/{SALES_FILES}")
    live.start_crediting(messages, sales, Tables(spark, data_dir).customers, out, days).awaitTermination()
    return live.read_credits(spark, out)


def targets_delivery_audit(spark, data_dir):
    t = Tables(spark, data_dir)
    return delivery.targets_delivery_audit(t.targets, t.account_changes)


def contact_budget_plan(spark, data_dir, as_of=None, per_customer: int = 1, per_tenant: int = 50):
    return budget.contact_budget_plan(Tables(spark, data_dir), _clock(as_of), per_customer, per_tenant)


# -- publishing jobs -----------------------------------------------------------

def _run(spark, data_dir, name, campaigns_to_run, as_of=None, accounts=None):
    t = Tables(spark, data_dir)
    store = TargetStore.create(spark, new_work_dir(spark, name), t.targets)
    inputs, clock = jobs.JobInputs.from_tables(t), _clock(as_of)
    if len(campaigns_to_run) == 1:
        return t, store, jobs.campaign_job(inputs, store, campaigns_to_run[0], clock, accounts)
    return t, store, jobs.daily_run(inputs, store, clock, accounts, campaigns_to_run)


DAILY_RUNS = ("2025-09-15 09:30:00", "2025-09-16 09:30:00", "2025-09-17 09:30:00")


def _after_runs(spark, data_dir, name, as_ofs) -> TargetStore:
    """The target store after running the four campaigns at each of ``as_ofs`` in turn."""
    t = Tables(spark, data_dir)
    store = TargetStore.create(spark, new_work_dir(spark, name), t.targets)
    for as_of in as_ofs:
        jobs.daily_run(jobs.JobInputs.from_tables(t), store, _clock(as_of))
    return store


def campaign_targets_history(spark, data_dir, as_ofs=DAILY_RUNS):
    """Run the four campaigns at each of ``as_ofs`` in turn and list all versions of every scope."""
    return _after_runs(spark, data_dir, "targets-history", as_ofs).history()


def target_store_cleanup(spark, data_dir, as_ofs=DAILY_RUNS, keep: int = 1):
    """Run the four campaigns at each of ``as_ofs``, then delete all but the ``keep`` newest versions of every scope."""
    return _after_runs(spark, data_dir, "targets-cleanup", as_ofs).clean_up(keep)


def birthday_campaign_job(spark, data_dir, as_of=None):
    return _run(spark, data_dir, "birthday-job", ["birthday"], as_of)[1].read()


def welcome_campaign_job(spark, data_dir, as_of=None):
    return _run(spark, data_dir, "welcome-job", ["welcome"], as_of)[1].read()


def reactivation_campaign_job(spark, data_dir, as_of=None):
    return _run(spark, data_dir, "reactivation-job", ["reactivation"], as_of)[1].read()


def loyalty_campaign_job(spark, data_dir, as_of=None):
    return _run(spark, data_dir, "loyalty-job", ["loyalty"], as_of)[1].read()


def daily_campaign_run(spark, data_dir, as_of=None, accounts=None):
    return _run(spark, data_dir, "daily-run", list(jobs.CAMPAIGNS), as_of, accounts)[1].read()


def daily_cycle_job(spark, data_dir, as_of=None):
    """Log both message feeds, run all campaigns against the log and return the targets."""
    t = Tables(spark, data_dir)
    result = daily_cycle.run_daily_cycle(
        jobs.JobInputs.from_tables(t), t.targets, _feed_stream(spark, data_dir), _feed_stream(spark, data_dir, ACCOUNT_CHANGES_FILES),
        new_work_dir(spark, "daily-cycle"), _clock(as_of),
    )
    return result.store.read()


def campaign_run_report(spark, data_dir, as_of=None, accounts=None):
    return _run(spark, data_dir, "daily-run", list(jobs.CAMPAIGNS), as_of, accounts)[2].report


def targets_change_summary(spark, data_dir, as_of=None, accounts=None):
    t, store, _ = _run(spark, data_dir, "daily-run", list(jobs.CAMPAIGNS), as_of, accounts)
    return change_summary(t.targets, store.read())


def custom_campaign(spark, data_dir, as_of=None):
    """Publish the example anniversary campaign through the shared publishing step."""
    return _run(spark, data_dir, "custom-campaign", [examples.ANNIVERSARY_CAMPAIGN], as_of)[1].read()


def resolve_tenants(spark, data_dir, accounts=None):
    settings = Tables(spark, data_dir).settings
    return tenants.resolve_tenants(settings, tenants.requested_accounts(spark, settings, accounts))


# -- message change feed -------------------------------------------------------

def _feed_stream(spark, data_dir, files=CHANGES_FILES):
    return history_job.read_change_stream(spark, f"{data_dir.rstrip('/')}/{files}")


def message_change_feed(spark, data_dir):
    """Subscribe to the change feed and return what the subscription delivered."""
    out = new_work_dir(spark, "change-feed")
    feed = chg.message_change_feed(_feed_stream(spark, data_dir)).drop("path")
    q = (
        feed.writeStream.format("parquet").option("path", f"{out}/feed")
        .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.schema(feed.schema).parquet(f"{out}/feed")


def _history_job(spark, data_dir):
    paths = history_job.HistoryJobPaths.under(new_work_dir(spark, "history-stream"))
    history_job.run_history_job(_feed_stream(spark, data_dir), paths)
    return paths


def message_history_stream(spark, data_dir):
    return history_job.read_history(spark, _history_job(spark, data_dir).events)


def message_rejects(spark, data_dir):
    return history_job.read_rejects(spark, _history_job(spark, data_dir).events)


def account_message_history(spark, data_dir):
    """History records of messages kept under accounts, logged under the accounts' tenants."""
    paths = history_job.HistoryJobPaths.under(new_work_dir(spark, "account-history"))
    feed = _feed_stream(spark, data_dir, ACCOUNT_CHANGES_FILES)
    account_history.start_account_history_job(feed, Tables(spark, data_dir).settings, paths).awaitTermination()
    return history_job.read_history(spark, paths.events)


def message_history_backfill(spark, data_dir):
    out = new_work_dir(spark, "history-backfill")
    history_job.backfill_history(Tables(spark, data_dir).changes, f"{out}/message_history", f"{out}/message_rejects")
    return history_job.read_history(spark, f"{out}/message_history")


def history_from_creates(spark, data_dir):
    return chg.history_from_creates(chg.message_change_feed(Tables(spark, data_dir).changes))


def status_changes(spark, data_dir):
    return chg.status_changes(chg.message_change_feed(Tables(spark, data_dir).changes))


def history_from_status_changes(spark, data_dir):
    return chg.history_from_status_changes(chg.message_change_feed(Tables(spark, data_dir).changes))


def message_status_current(spark, data_dir):
    out = new_work_dir(spark, "message-status")
    q = status_current.start_status_upsert(_feed_stream(spark, data_dir), f"{out}/table", f"{out}/_checkpoint")
    q.awaitTermination()
    return status_current.read_status_table(spark, f"{out}/table")


# -- log and register quality ----------------------------------------------------

def message_history_dedupe(spark, data_dir):
    """Write the deduplicated log as a replacement history table and return it."""
    out = new_work_dir(spark, "history-dedupe")
    hist_ops.message_history_dedupe(Tables(spark, data_dir).history).write.parquet(out)
    return history_job.read_history(spark, out)


def campaign_message_funnel(spark, data_dir):
    return hist_ops.campaign_message_funnel(Tables(spark, data_dir).history)


def orphan_history_rows(spark, data_dir):
    t = Tables(spark, data_dir)
    return hist_ops.orphan_history_rows(t.customers, t.history)


def unmatched_sales(spark, data_dir):
    t = Tables(spark, data_dir)
    return cust_ops.unmatched_sales(t.customers, t.sales)


def buyer_customer_links(spark, data_dir):
    t = Tables(spark, data_dir)
    return record_links.buyer_customer_links(t.sales, t.customers)


def registration_date_mismatch(spark, data_dir):
    return cust_ops.registration_date_mismatch(Tables(spark, data_dir).customers)


def duplicate_customer_ids(spark, data_dir):
    return cust_ops.duplicate_customer_ids(Tables(spark, data_dir).customers)


def phone_quality_report(spark, data_dir):
    return cust_ops.phone_quality_report(Tables(spark, data_dir).customers)


def customer_register_dedupe(spark, data_dir):
    return cust_ops.customer_register_dedupe(Tables(spark, data_dir).customers)


def contact_clusters(spark, data_dir):
    return clusters.contact_clusters(Tables(spark, data_dir).customers)


# -- approximate statistics ------------------------------------------------------

def approx_distinct_recipients(spark, data_dir):
    return approx.approx_distinct_recipients(Tables(spark, data_dir).history)


def approx_spend_quantiles(spark, data_dir, as_of=None, since=LOYALTY_SINCE):
    return approx.approx_spend_quantiles(Tables(spark, data_dir).sales, _clock(as_of), since)


def approx_active_buyers_by_month(spark, data_dir):
    return approx.approx_active_buyers_by_month(Tables(spark, data_dir).sales)
