"""Which messages brought their recipients back to buy.

A sale is credited to the latest message sent to its buyer before it, if that
was at most ``days`` local days earlier. This is an as-of join, done with one
window over messages and sales together. Time is cut into spans as long as the
credit period, and each message is put into its own span and the next. So a hot
buyer key is spread over as many tasks as there are spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions.timecalc import local_date
from clientela.operators.history import with_customer_id
from clientela.operators.sales import successful_sales

CREDIT_DAYS = 30


def sent_messages(history: DataFrame) -> DataFrame:
    """One row per message: ``(cnpj, messageId, sent, campaign_type, user_id)``; ``sent`` may be NULL."""
    return (
        history.where(F.col("metadata.messageId").isNotNull())
        .groupBy("cnpj", F.col("metadata.messageId").alias("messageId"))
        .agg(F.min("sent_at").alias("sent"), F.min("campaign_type").alias("campaign_type"), F.min("user_id").alias("user_id"))
    )


def recipients(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """``messages`` with every tax id (``cpf``) on their recipients' register rows."""
    buyers = (
        with_customer_id(customers).where(F.col("cpf").isNotNull())
        .select("cnpj", F.col("customerId").alias("user_id"), "cpf").distinct()
    )
    # Recipients that are no decimal number match no customer; an empty one can be frequent.
    return messages.where(F.col("user_id").rlike("^-?[0-9]+$")).join(buyers, ["cnpj", "user_id"])


def credited_sales(reached: DataFrame, sold: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Each row of ``sold`` (``cnpj, cpf, data, valor, n``) with the message that it is credited to, as ``credit``, if any.

    ``reached`` comes from ``recipients``. Of messages sent at the same
    instant, that with the smallest id gets the sale.
    """
    span = lambda ts: F.floor(F.datediff(local_date(F.col(ts)), F.lit("1970-01-01").cast("date")) / (days + 1))
    sent = reached.where(F.col("sent").isNotNull()).select(
        "cnpj", "cpf", F.explode(F.array(span("sent"), span("sent") + 1)).alias("span"), F.col("sent").alias("data"),
        F.struct("messageId", "campaign_type", "sent").alias("message"), F.lit(None).cast("decimal(18,2)").alias("valor"), F.lit(0).cast("long").alias("n"),
    )
    sold = sold.select("cnpj", "cpf", span("data").alias("span"), "data", F.lit(None).cast(sent.schema["message"].dataType).alias("message"), "valor", "n")
    # At equal instants sales come first, as a message is credited with later sales only.
    order = [F.col("data"), F.col("message").isNotNull(), F.col("message.messageId").desc()]
    so_far = Window.partitionBy("cnpj", "cpf", "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last("message", ignorenulls=True).over(so_far)
    recent = F.datediff(local_date(F.col("data")), local_date(F.col("last.sent"))) <= days
    return (
        sent.unionByName(sold).withColumn("last", last).where(F.col("message").isNull())
        .select("cnpj", "cpf", "data", "valor", "n", F.when(recent, F.col("last")).alias("credit"))
    )


def campaign_conversions(history: DataFrame, customers: DataFrame, sales: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Per tenant, campaign and month of sending: messages, those that led to sales, the sales and their revenue.

    Buyers are found by all tax ids on the recipient's register rows. Of
    messages sent at the same instant, that with the smallest id gets the sale.
    """
    messages = sent_messages(history).where(F.col("sent").isNotNull())
    month = F.trunc(local_date(F.col("sent")), "month").alias("month")
    sold = successful_sales(sales).where(F.col("cpfCliente").isNotNull() & F.col("data").isNotNull()).select(
        "cnpj", F.col("cpfCliente").alias("cpf"), "data", "valor", F.lit(1).cast("long").alias("n")
    )
    credited = (
        credited_sales(recipients(messages, customers), sold, days).where(F.col("credit").isNotNull())
        .select("cnpj", "credit.*", "valor")
        .groupBy("cnpj", "campaign_type", month, "messageId")
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("valor").alias("revenue"))
    )
    counted = messages.groupBy("cnpj", "campaign_type", month).agg(F.count(F.lit(1)).alias("messages")).select(
        "*", F.lit(0).alias("converted"), F.lit(0).alias("n_sales"), F.lit(0).cast("decimal(28,2)").alias("revenue")
    )
    return (
        counted.unionByName(credited.drop("messageId").withColumns({"messages": F.lit(0), "converted": F.lit(1)}))
        .groupBy("cnpj", "campaign_type", "month")
        .agg(*(F.sum(c).cast("long").alias(c) for c in ("messages", "converted", "n_sales")), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )
