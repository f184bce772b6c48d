"""Who is messaged when the audiences exceed what customers should get and tenants can send."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.config import CAMPAIGNS, LOYALTY
from clientela.functions.timecalc import RunClock
from clientela.plans.analytics import all_audiences
from clientela.plans.audiences import AudienceInputs
from clientela.session import materialize, new_work_dir

SEND, CUSTOMER_CAP, TENANT_CAP = "send", "customer_cap", "tenant_cap"


def contact_budget_plan(inputs: AudienceInputs, clock: RunClock, per_customer: int = 1, per_tenant: int = 50) -> DataFrame:
    """``(cnpj, customerId, campaignType, decision, send_rank)`` of everyone in an audience.

    Each tenant's candidates come in the order of the campaigns, loyalty with
    most purchases first, then by customer id. Whoever has had ``per_customer``
    messages gets no more, and after ``per_tenant`` messages nobody does.

    Until a tenant's limit is reached, only a customer's own earlier candidates
    matter. So the first ``per_customer`` of each customer are ranked within
    the tenant, and the best ``per_tenant`` of them are sent. Spark cuts every
    task's part of a tenant down to that many rows before it is shuffled, for
    limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    spark = inputs.customers.sparkSession
    purchases = F.when(F.col("campaignType") == LOYALTY, -F.max("purchaseCount")).otherwise(0)
    place = F.struct(
        F.array_position(F.array(*map(F.lit, CAMPAIGNS)), F.col("campaignType")), purchases, F.col("customerId").cast("decimal(38,0)")
    )
    of_customer = Window.partitionBy("cnpj", "customerId").orderBy("place")
    candidates = materialize(
        all_audiences(inputs, clock).groupBy("cnpj", "customerId", "campaignType").agg(place.alias("place"))
        .withColumn("turn", F.row_number().over(of_customer)),
        f"{new_work_dir(spark, 'contact-budget')}/candidates",
    )
    rank = F.row_number().over(Window.partitionBy("cnpj").orderBy("place"))
    sent = candidates.where(F.col("turn") <= per_customer).withColumn("send_rank", rank).where(F.col("send_rank") <= per_tenant)
    key = ["cnpj", "customerId", "campaignType"]
    had = F.count("send_rank").over(of_customer.rowsBetween(Window.unboundedPreceding, -1))
    decision = F.when(F.col("send_rank").isNotNull(), SEND).when(had >= per_customer, CUSTOMER_CAP).otherwise(TENANT_CAP)
    return candidates.join(sent.select(*key, F.col("send_rank").cast("long")), key, "left").select(*key, decision.alias("decision"), "send_rank")
