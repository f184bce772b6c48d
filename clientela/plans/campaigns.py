"""Campaign definitions: a selection rule, its payload and its tie-break.

A campaign is a plain value. The four built-in campaigns and any new one go
through the same publishing step (``clientela.plans.jobs``): a new campaign
supplies ``select`` returning ``cnpj, customerId, name, phone`` plus payload
columns named after fields of the targets' ``data`` struct.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from clientela.config import BIRTHDAY, LOYALTY, REACTIVATION, WELCOME
from clientela.functions.timecalc import RunClock
from clientela.plans import audiences


@dataclass(frozen=True)
class Campaign:
    """A campaign type.

    ``select(inputs, clock)`` returns one row per selected customer row.
    ``payload`` names the columns copied into ``data``. When a customer id is
    selected more than once for an account, the row that is smallest by
    ``tie_break`` (ascending, NULLs last) is kept.
    ``uses_buyer_profile`` marks campaigns that read the run's shared
    per-buyer profile instead of scanning sales themselves.
    """

    name: str
    select: Callable[[audiences.AudienceInputs, RunClock], DataFrame]
    payload: tuple[str, ...]
    tie_break: tuple[str, ...] = field(default=("phone", "name"))
    uses_buyer_profile: bool = False


def _profile(inputs):
    """A per-buyer profile shared by several campaigns of one run, if staged."""
    return getattr(inputs, "buyer_profile", None)


def _hot(inputs):
    """Hot ``(cnpj, cpf)`` keys shared by several campaigns of one run, if staged."""
    return getattr(inputs, "hot_buyer_keys", None)


def _reactivation(inputs, clock):
    return audiences.reactivation_audience(inputs, clock, profile=_profile(inputs), hot=_hot(inputs))


def _loyalty_unordered(inputs, clock):
    return audiences.loyalty_audience(inputs, clock, ordered=False, profile=_profile(inputs), hot=_hot(inputs))


BUILT_IN = {
    BIRTHDAY: Campaign(BIRTHDAY, audiences.birthday_audience, ("birthDate", "registrationDate")),
    WELCOME: Campaign(WELCOME, audiences.welcome_audience, ("registrationDate",)),
    REACTIVATION: Campaign(
        REACTIVATION, _reactivation, ("lastPurchaseDate", "daysSinceLastPurchase"), uses_buyer_profile=True
    ),
    LOYALTY: Campaign(
        LOYALTY,
        _loyalty_unordered,
        ("purchaseCount", "totalSpent", "lastPurchaseDate"),
        tie_break=("purchaseCount", "phone", "name"),
        uses_buyer_profile=True,
    ),
}


def campaign(name_or_campaign) -> Campaign:
    if isinstance(name_or_campaign, Campaign):
        return name_or_campaign
    return BUILT_IN[name_or_campaign]


def all_audiences(inputs: audiences.AudienceInputs, clock: RunClock) -> DataFrame:
    """The four audiences of one ``as_of`` in one table, tagged by campaign type."""
    from pyspark.sql import functions as F

    out = None
    for name, camp in BUILT_IN.items():
        part = audiences.with_all_payload(camp.select(inputs, clock)).select(
            F.lit(name).alias("campaignType"), "*"
        )
        out = part if out is None else out.unionByName(part)
    return out
