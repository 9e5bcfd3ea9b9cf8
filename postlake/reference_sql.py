"""Reference SQL of the queries whose result plain SQL can state, for tests against DuckDB.

Each constant lives beside its query's code; this module only gathers them.
Tables are views named after the landed tables.
"""

from __future__ import annotations

from postlake.operators import detail, ledger, reports, topic

ALL = {
    "topic_partition_offsets": topic.TOPIC_PARTITION_OFFSETS_SQL,
    "seen_ledger_audit": ledger.SEEN_LEDGER_AUDIT_SQL,
    "ledger_growth_by_run": ledger.LEDGER_GROWTH_BY_RUN_SQL,
    "export_seen_ledger": ledger.DISTINCT_LEDGER_IDS_SQL,
    "import_seen_ledger": ledger.DISTINCT_LEDGER_IDS_SQL,
    "read_topic": topic.READ_TOPIC_SQL,
    "topic_replay_duplicates": topic.TOPIC_REPLAY_DUPLICATES_SQL,
    "late_messages": topic.LATE_MESSAGES_SQL,
    "fetch_status_summary": reports.FETCH_STATUS_SUMMARY_SQL,
    "classify_api_responses": detail.CLASSIFY_API_RESPONSES_SQL,
}
