"""Constants shared by every campaign rule.

The values here are the business rules of the audience engine: the tenants'
local zone, the sale and payment literals that count, and the default
thresholds of each campaign. Operators take them as parameters so a caller
can override any of them per run.
"""

from __future__ import annotations

# Local zone of every tenant; "today" and local dates are taken here.
ZONE = "America/Sao_Paulo"

# Registration days use a fixed UTC-3 offset instead of the named zone.
FIXED_OFFSET_HOURS = -3

# Default run instant (UTC) when a caller gives none: 06:30 local time.
DEFAULT_AS_OF = "2025-09-15 09:30:00"

# Sale status that counts as a purchase, and the payment type of vouchers.
SUCCESS_STATUS = "SUCESSO"
VOUCHER_PAYMENT = "VOUCHER"

# The four campaign types, in the order the scheduled run publishes them.
BIRTHDAY = "birthday"
WELCOME = "welcome"
REACTIVATION = "reactivation"
LOYALTY = "loyalty"
CAMPAIGNS = (BIRTHDAY, WELCOME, REACTIVATION, LOYALTY)

# Campaign thresholds.
INACTIVE_DAYS = 90
COOLDOWN_DAYS = {BIRTHDAY: 0, REACTIVATION: 30, LOYALTY: 30}
VOUCHER_DAYS = 30
LOYALTY_SINCE = "2024-12-01"
MIN_PURCHASES = 5

# A phone needs this many digits to be contactable; the country code is 55.
MIN_PHONE_DIGITS = 10
COUNTRY_CODE = "55"

# Status written on fresh targets, and the message statuses the sender uses.
PENDING = "pending"
MESSAGE_STATUSES = ("pending", "sent", "delivered", "failed")

# Sources stamped on history records by the message change handlers.
SOURCE_CREATED = "cloud-function"
SOURCE_STATUS_UPDATE = "status-update"
