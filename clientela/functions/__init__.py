"""Column expressions: clock and calendars, phones and message paths."""

from clientela.functions.paths import (
    MESSAGE_PATH,
    is_message_path,
    path_campaign,
    path_cnpj,
    path_message_id,
)
from clientela.functions.phones import (
    digit_count,
    is_contactable,
    normalize_phone,
    phone_class,
    phone_digits,
)
from clientela.functions.timecalc import (
    RunClock,
    date_literal,
    days_between,
    fixed_offset_date,
    instant_to_utc_ntz,
    iso_utc_text,
    local_date,
    ntz_literal,
    parse_date,
    utc_now,
)

__all__ = [
    "MESSAGE_PATH", "RunClock", "date_literal", "days_between", "digit_count",
    "fixed_offset_date", "instant_to_utc_ntz", "is_contactable", "is_message_path",
    "iso_utc_text", "local_date", "normalize_phone", "ntz_literal", "parse_date",
    "path_campaign", "path_cnpj", "path_message_id", "phone_class", "phone_digits",
    "utc_now",
]
