"""Campaign jobs: select, publish per account, and report.

One job serves every tenant. Accounts are resolved to tenants once; each
campaign's audience is computed once per tenant and joined to the accounts
that run it (two accounts may share a tenant). Publishing follows these rules:

* the fresh targets are computed once and staged before anything is removed;
* an account's scope is replaced only when its fresh audience is non-empty,
  otherwise its stored targets stay (``on_empty='keep'``);
* each campaign is one commit of the scopes that it replaces, so a stop part
  way leaves every scope either old or new, and a rerun at the same ``as_of``
  converges on the same table.

Campaigns run independently (concurrently by default): a failing campaign is
reported and the others still publish.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.config import CAMPAIGNS
from clientela.functions.timecalc import RunClock
from clientela.operators.sizing import broadcast_if_small, hot_keys
from clientela.operators.targets import SCOPE, TARGET_COLUMNS, build_targets, one_per_key, stamp_pending
from clientela.plans.analytics import buyer_profile
from clientela.plans.audiences import AudienceInputs
from clientela.plans.campaigns import Campaign, campaign as as_campaign
from clientela.plans.tenants import OK, requested_accounts, resolve_tenants
from clientela.session import materialize
from clientela.sources.target_store import TargetStore, encode_name


@dataclass
class JobInputs:
    """Everything a campaign job reads: the three data tables and the settings."""

    customers: DataFrame
    sales: DataFrame
    history: DataFrame
    settings: DataFrame
    buyer_profile: DataFrame | None = None
    hot_buyer_keys: DataFrame | None = None

    @classmethod
    def from_tables(cls, tables) -> "JobInputs":
        return cls(tables.customers, tables.sales, tables.history, tables.settings)


def fresh_targets(inputs: AudienceInputs, accounts: DataFrame, camp: Campaign, clock: RunClock) -> DataFrame:
    """One pending target per (account, customer id) of the campaign's audience.

    ``accounts`` holds ``(account_id, cnpj)`` of resolved accounts.
    """
    audience = camp.select(inputs, clock)
    rows = build_targets(audience.join(accounts.select("account_id", "cnpj"), "cnpj", "inner"), camp.name, camp.payload, extra=["account_id"])
    sortable = rows.select("*", *[F.col(c) if c in rows.columns else F.col(f"data.{c}").alias(c) for c in camp.tie_break if c not in rows.columns])
    carry = ["account_id", "campaignType", "customerId", "name", "phone", "data"]
    deduped = one_per_key(sortable, ["account_id", "campaignType", "customerId"], camp.tie_break, carry)
    return stamp_pending(deduped, clock)


@dataclass
class CampaignOutcome:
    campaign: str
    counts: DataFrame | None = None  # (account_id, n_targets) of accounts with fresh rows
    error: Exception | None = None
    commit: str | None = None


@dataclass
class RunResult:
    """What a run did: the resolved accounts, per-campaign outcomes and the report."""

    resolved: DataFrame
    outcomes: list[CampaignOutcome] = field(default_factory=list)
    report: DataFrame | None = None
    store: TargetStore | None = None
    run_dir: str | None = None
    # Why the campaigns scanned sales on their own instead of sharing one profile.
    profile_error: str | None = None

    @property
    def errors(self) -> dict[str, str]:
        return {o.campaign: f"{type(o.error).__name__}: {o.error}" for o in self.outcomes if o.error}


def run_campaign(
    inputs: JobInputs,
    store: TargetStore,
    camp: Campaign | str,
    clock: RunClock,
    resolved: DataFrame,
    on_empty: str = "keep",
    accounts: DataFrame | None = None,
    run_dir: str | None = None,
) -> CampaignOutcome:
    """Select and publish one campaign for every resolved account.

    ``accounts`` (the ``ok`` rows of ``resolved``, possibly with a broadcast
    hint) is derived here when not given. The audience size per account is
    written under ``run_dir``; the staged fresh rows are removed once the
    commit that copies them is done.
    """
    camp = as_campaign(camp)
    if on_empty not in ("keep", "clear"):
        raise ValueError("on_empty must be 'keep' or 'clear'")
    if accounts is None:
        accounts = ok_accounts(resolved)
    run_dir = run_dir or store.new_run_dir()
    staged = store.staging_path(camp.name)
    try:
        # The fresh rows are computed once and staged before any stored row is dropped.
        fresh = materialize(fresh_targets(inputs, accounts, camp, clock), staged)
        cleared = None
        if on_empty == "clear":
            cleared = accounts.select("account_id")
        commit = store.commit(camp.name, fresh, cleared, clock.as_of_column())
        counts = materialize(
            fresh.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_targets")),
            f"{run_dir}/counts/{encode_name(camp.name)}",
        )
    finally:
        store.discard(staged)
    return CampaignOutcome(camp.name, counts=counts, commit=commit)


def ok_accounts(resolved: DataFrame) -> DataFrame:
    """``(account_id, cnpj)`` of the accounts that can run.

    Accounts are few next to audiences: joining them by broadcast (after a
    size check) keeps a hot tenant's audience rows in the partitions they
    already sit in instead of shuffling them all to one reducer by ``cnpj``.
    """
    return broadcast_if_small(resolved.where(F.col("outcome") == OK).select("account_id", "cnpj"))


def run_report(resolved: DataFrame, outcomes: list[CampaignOutcome]) -> DataFrame:
    """Per requested account and campaign: outcome, audience size and whether it published."""
    spark = resolved.sparkSession
    parts = []
    for o in outcomes:
        base = resolved.select("account_id", "outcome", F.lit(o.campaign).alias("campaignType"))
        if o.error is not None:
            part = base.select(
                "account_id", "campaignType",
                F.when(F.col("outcome") == OK, F.lit("error")).otherwise(F.col("outcome")).alias("outcome"),
                F.lit(None).cast("long").alias("n_targets"),
            )
        else:
            part = base.join(o.counts, "account_id", "left").select(
                "account_id", "campaignType", "outcome",
                F.when(F.col("outcome") == OK, F.coalesce(F.col("n_targets"), F.lit(0))).cast("long").alias("n_targets"),
            )
        parts.append(part)
    if not parts:
        return spark.createDataFrame([], "account_id string, campaignType string, outcome string, n_targets bigint, published boolean")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn(
        "published", (F.col("outcome") == OK) & F.coalesce(F.col("n_targets") > 0, F.lit(False))
    )


def daily_run(
    inputs: JobInputs,
    store: TargetStore,
    clock: RunClock,
    accounts: Iterable[str | None] | DataFrame | None = None,
    campaigns: Iterable[Campaign | str] = CAMPAIGNS,
    on_empty: str = "keep",
    parallel: bool = True,
) -> RunResult:
    """The scheduled run: every campaign for every requested account at one ``as_of``.

    Campaigns are independent; with ``parallel`` their jobs are submitted
    concurrently, otherwise one after another.
    """
    spark: SparkSession = inputs.customers.sparkSession
    run_dir = store.new_run_dir()
    resolved = materialize(
        resolve_tenants(inputs.settings, requested_accounts(spark, inputs.settings, accounts)),
        f"{run_dir}/accounts",
    )
    result = RunResult(resolved=resolved, store=store, run_dir=run_dir)
    # One entry per campaign name: each name owns one slice of the store.
    campaigns = list({c.name: c for c in map(as_campaign, campaigns)}.values())
    staged_profile = None
    if inputs.buyer_profile is None and sum(c.uses_buyer_profile for c in campaigns) > 1:
        # One scan of sales serves every campaign that needs buyer facts. If
        # staging it fails, those campaigns scan sales themselves.
        staged_profile = store.staging_path("buyers")
        try:
            profile = materialize(buyer_profile(inputs.sales, clock), f"{staged_profile}/profile")
            # Hot (cnpj, cpf) keys over every customer with a cpf: a superset of
            # what each campaign's own count would find, counted once.
            hot = materialize(
                hot_keys(inputs.customers.where(F.col("cpf").isNotNull()), ["cnpj", "cpf"]), f"{staged_profile}/hot"
            )
            inputs = dataclasses.replace(inputs, buyer_profile=profile, hot_buyer_keys=hot)
        except Exception as exc:  # the campaigns below report their own failures
            result.profile_error = f"{type(exc).__name__}: {exc}"

    accounts = ok_accounts(resolved)

    def attempt(camp: Campaign) -> CampaignOutcome:
        try:
            return run_campaign(inputs, store, camp, clock, resolved, on_empty, accounts, run_dir)
        except Exception as exc:  # one campaign's failure must not stop the others
            return CampaignOutcome(camp.name, error=exc)

    try:
        if parallel and len(campaigns) > 1:
            # Campaigns commit to separate slices, so their Spark jobs can run side
            # by side and fill the cluster while any one of them is in a small stage.
            with ThreadPoolExecutor(max_workers=len(campaigns)) as pool:
                result.outcomes.extend(pool.map(attempt, campaigns))
        else:
            result.outcomes.extend(attempt(c) for c in campaigns)
    finally:
        if staged_profile is not None:
            store.discard(staged_profile)
    # The report is a table of its own in the run's folder.
    result.report = materialize(run_report(resolved, result.outcomes), f"{run_dir}/report")
    store.end_run(run_dir)
    return result


def campaign_job(
    inputs: JobInputs,
    store: TargetStore,
    camp: Campaign | str,
    clock: RunClock,
    accounts: Iterable[str | None] | DataFrame | None = None,
    on_empty: str = "keep",
) -> RunResult:
    """The daily job of a single campaign; raises what made the campaign fail."""
    result = daily_run(inputs, store, clock, accounts, campaigns=[camp], on_empty=on_empty)
    for outcome in result.outcomes:
        if outcome.error:
            raise outcome.error
    return result


def published_targets(store: TargetStore) -> DataFrame:
    return store.read().select(*TARGET_COLUMNS)


__all__ = [
    "JobInputs", "RunResult", "CampaignOutcome", "fresh_targets", "run_campaign",
    "run_report", "daily_run", "campaign_job", "published_targets", "SCOPE",
]
