"""Resolve requested accounts to the tenants they run campaigns for."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_ACCOUNT = "missing_account"
NO_SETTINGS = "no_settings"
NO_CNPJ = "no_cnpj"
OK = "ok"


def requested_accounts(spark: SparkSession, settings: DataFrame, accounts: Iterable[str | None] | DataFrame | None) -> DataFrame:
    """Distinct requested account ids (NULL counts as one value); all accounts by default."""
    if accounts is None:
        return settings.select("account_id").distinct()
    if isinstance(accounts, DataFrame):
        return accounts.select("account_id").distinct()
    schema = T.StructType([T.StructField("account_id", T.StringType())])
    return spark.createDataFrame([(a,) for a in accounts], schema).distinct()


def resolve_tenants(settings: DataFrame, requested: DataFrame) -> DataFrame:
    """``(account_id, cnpj, outcome)`` per requested account.

    Outcomes in order: ``missing_account`` (NULL or empty id), ``no_settings``
    (no settings row with exactly that id), ``no_cnpj`` (NULL or empty cnpj),
    else ``ok``. The stored cnpj is used as is, never cleaned.
    """
    found = settings.select("account_id", "cnpj", F.lit(True).alias("_found"))
    joined = requested.join(found, "account_id", "left")
    account, cnpj = F.col("account_id"), F.col("cnpj")
    outcome = (
        F.when(account.isNull() | (account == ""), MISSING_ACCOUNT)
        .when(F.col("_found").isNull(), NO_SETTINGS)
        .when(cnpj.isNull() | (cnpj == ""), NO_CNPJ)
        .otherwise(OK)
    )
    return joined.select("account_id", "cnpj", outcome.alias("outcome"))
