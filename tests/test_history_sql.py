"""History records against DuckDB, on every column but the processing times."""

import pytest

import oracle
from clientela import runner

PATH = "'^users/([^/]+)/campaigns/([^/]+)/messages/([^/]+)$'"
FEED = f"""
    SELECT *, regexp_extract(path, {PATH}, 1) AS p_cnpj, regexp_extract(path, {PATH}, 2) AS p_campaign,
           regexp_extract(path, {PATH}, 3) AS p_message
    FROM message_changes
    WHERE op IN ('create', 'update') AND regexp_matches(path, {PATH})
"""
CREATES = f"""
    SELECT p_cnpj AS cnpj, after.userId AS user_id, p_campaign AS campaign_type, after.sentAt AS sent_at,
           after.status AS status, CAST(NULL AS VARCHAR) AS previous_status,
           COALESCE(after.content, '') AS message_content, COALESCE(after.phone, '') AS phone,
           {{'messageId': p_message, 'source': 'cloud-function'}} AS metadata
    FROM ({FEED}) f
    WHERE op = 'create' AND after.userId IS NOT NULL AND after.userId <> '' AND after.sentAt IS NOT NULL
      AND after.status IS NOT NULL AND after.status <> ''
"""
CHANGES = f"""
    SELECT p_cnpj AS cnpj, after.userId AS user_id, p_campaign AS campaign_type, after.sentAt AS sent_at,
           after.status AS status, before.status AS previous_status,
           COALESCE(after.content, '') AS message_content, COALESCE(after.phone, '') AS phone,
           {{'messageId': p_message, 'source': 'status-update'}} AS metadata
    FROM ({FEED}) f
    WHERE op = 'update' AND before.status IS DISTINCT FROM after.status AND after.sentAt IS NOT NULL
"""
FIXED = ["cnpj", "user_id", "campaign_type", "sent_at", "status", "previous_status", "message_content", "phone", "metadata"]
CASES = {
    "history_from_creates": CREATES,
    "history_from_status_changes": CHANGES,
    "message_history_stream": f"{CREATES} UNION ALL {CHANGES}",
    "message_history_backfill": f"{CREATES} UNION ALL {CHANGES}",
}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_history_records_match_sql(spark, data_root, data_set, name):
    data_dir = f"{data_root}/{data_set}"
    df = getattr(runner, name)(spark, data_dir)
    stamped = df.where(
        "(created_at IS NOT NULL) <> (metadata.source = 'cloud-function') "
        "OR (updated_at IS NOT NULL) <> (metadata.source = 'status-update')"
    )
    assert stamped.count() == 0
    diff = oracle.compare(df.select(*FIXED), oracle.duck(data_dir), CASES[name])
    assert diff is None, diff
