"""Event fields, categorical values and explicit schemas for all input tables.

All timestamps are ``timestamp_ntz`` values interpreted as UTC, so no result depends on the session time zone.
"""

# Maps each event column name to its field name in JSON and CSV.
EVENT_KEYS = {
    "event_type": "EventType",
    "event_time": "Timestamp",
    "event_location": "Location",
    "severity": "Severity",
    "details": "Details",
}
LABEL_KEY = "Is_Anomaly"

EVENT_COLUMNS = tuple(EVENT_KEYS)
CATEGORY_COLUMNS = ("event_type", "event_location", "severity")

# Severity levels in ascending order.
SEVERITIES = ("low", "medium", "high")

# Event types with a dedicated topic, and all event types with a dedicated crosstab column.
TYPE_TOPICS = ("hospital_admission", "emergency_incident", "vaccination")
EVENT_TYPES = (*TYPE_TOPICS, "health_mention", "general_health_report", "pharmacy_sale")

GENERAL_TOPIC = "general_events"
DEAD_LETTER_TOPIC = "__dead_letter"
CATEGORY_TOPICS = (*TYPE_TOPICS, *SEVERITIES, GENERAL_TOPIC)

EVENT_SCHEMA = "event_type string, event_time timestamp_ntz, event_location string, severity string, details string"
TEXT_EVENT_SCHEMA = "event_type string, event_time string, event_location string, severity string, details string"
MESSAGE_SCHEMA = "message_id bigint, arrived_at timestamp_ntz, payload string"

TABLE_SCHEMAS = {
    "labelled_events": f"row_no bigint, {EVENT_SCHEMA}, is_anomaly int",
    "history_csv_lines": "line_id bigint, file_name string, line_text string",
    "event_file_lines": "file_name string, line_text string",
    "feed_messages": MESSAGE_SCHEMA,
    "topic_messages": f"{MESSAGE_SCHEMA}, topic string",
    "outcome_messages": MESSAGE_SCHEMA,
    "stored_events": f"row_id bigint, {TEXT_EVENT_SCHEMA}",
    "past_anomaly_flags": f"{EVENT_SCHEMA}, is_anomaly double",
    "past_outbreak_flags": (
        "event_type string, unix_seconds bigint, event_location string, severity string, is_anomaly string"
    ),
    "past_model_scores": "case_id bigint, model_version int, is_anomaly int, score double",
}
