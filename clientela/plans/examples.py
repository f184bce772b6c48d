"""An example of a campaign added from outside the four built-in ones.

It shows the extension point: a selection rule and a payload, published by the
same step as the built-in campaigns. The anniversary campaign greets
customers on the local calendar day of their registration, from the first
anniversary on, unless they got an anniversary message in the last 300 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.phones import is_contactable, normalize_phone
from clientela.functions.timecalc import RunClock, iso_utc_text, local_date
from clientela.operators.customers import customer_id
from clientela.operators.history import messaged_since
from clientela.plans.campaigns import Campaign

ANNIVERSARY = "anniversary"
ANNIVERSARY_COOLDOWN_DAYS = 300


def anniversary_audience(inputs, clock: RunClock) -> DataFrame:
    registered = local_date(F.col("dataCadastro"))
    today = clock.today
    rule = (
        (F.month(registered) == today.month)
        & (F.dayofmonth(registered) == today.day)
        & (F.year(registered) < today.year)
    )
    return (
        inputs.customers.where(F.coalesce(rule, F.lit(False)) & is_contactable(F.col("telefone")))
        .select("cnpj", customer_id(), F.col("nome").alias("name"), "telefone", "dataCadastro")
        .join(
            messaged_since(inputs.history, ANNIVERSARY, clock, clock.day(-ANNIVERSARY_COOLDOWN_DAYS)),
            ["cnpj", "customerId"],
            "left_anti",
        )
        .select(
            "cnpj", "customerId", "name", normalize_phone(F.col("telefone")).alias("phone"),
            iso_utc_text(F.col("dataCadastro")).alias("registrationDate"),
        )
    )


ANNIVERSARY_CAMPAIGN = Campaign(ANNIVERSARY, anniversary_audience, ("registrationDate",))
