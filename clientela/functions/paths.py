"""Message document paths.

Message documents live at ``users/{cnpj}/campaigns/{campaignType}/messages/{messageId}``.
Only paths with exactly these six segments, none empty, are messages; other
collections, a leading or trailing ``/`` and empty segments do not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MESSAGE_PATH = r"^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$"


def is_message_path(path: Column) -> Column:
    return F.coalesce(path.rlike(MESSAGE_PATH), F.lit(False))


def path_cnpj(path: Column) -> Column:
    return F.regexp_extract(path, MESSAGE_PATH, 1)


def path_campaign(path: Column) -> Column:
    return F.regexp_extract(path, MESSAGE_PATH, 2)


def path_message_id(path: Column) -> Column:
    return F.regexp_extract(path, MESSAGE_PATH, 3)
