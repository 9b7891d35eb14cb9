"""Configuration data for extraction, grouping and reports.

Values here are the rules' data, kept apart from the code that applies them.
"""

from __future__ import annotations

# Defaults of the parsed alert row.
UNKNOWN_OPERATION = "Unknown"
UNKNOWN_SERVICE = "Unknown Service"
UNKNOWN_PAGE = "unknown"
DEFAULT_SEVERITY = "P3"

# Operation names too vague to act on (case-sensitive).
VAGUE_OPERATIONS = ("Unknown", "Commerce", "Checkout", "Parse Error")
# Services whose name starts with this are vague too.
VAGUE_SERVICE_PREFIX = "Unknown"

# Cue words before a known operation name in the last-resort name rule.
OPERATION_CUE_WORDS = ("Alert", "API", "GraphQL", "REST", "D365", "Operation", "Duration")
# First Path segments that only replace an 'Unknown' operation.
GENERIC_PATH_SEGMENTS = ("unknown", "cart", "checkout")

# The row stored when a mail cannot be parsed (here: a count beyond 64 bits, or no text).
PARSE_ERROR_ROW = {
    "operation": "Parse Error",
    "service": "Unknown",
    "alert_type": "Unknown",
    "severity": "P3",
    "condition": "Parse failed",
    "occurrence_count": 0,
    "time_window": "Unknown",
    "affected_pages": [],
    "status": "UNKNOWN",
    "related_logs_url": "",
    "subject": "",
}

# Trend rule: a change beyond this many alerts is DEGRADING or IMPROVING.
TREND_THRESHOLD = 5
TREND_ICONS = {"NEW": "\U0001f195", "IMPROVING": "✅", "STABLE": "➡️", "DEGRADING": "⚠️"}

# Report header zones: label and IANA zone. Labels stay fixed across daylight saving.
REPORT_ZONES = (("EST", "America/New_York"), ("CST", "America/Chicago"), ("UTC", "UTC"))

DEFAULT_PERIOD = "1h"
DEFAULT_RETENTION_DAYS = 7
SUBJECT_CELL_CHARS = 100
SERVICE_CELL_CHARS = 30
SNIPPET_CHARS = 1800
MODEL_INPUT_CHARS = 2500
MODEL_OPERATION_MAX_CHARS = 80
MODEL_NARRATIVE_MAX_CHARS = 300
TOP_OPERATIONS = 20
UNKNOWN_ALERT_LIMIT = 50

# Webhook delivery: attempts, and waits in seconds between them.
WEBHOOK_ATTEMPTS = 3
WEBHOOK_RETRY_WAITS = (1.0, 2.0)
WEBHOOK_TIMEOUT_SECONDS = 10.0
# Message card fields of the chat webhook.
CARD_CONTEXT = "http://schema.org/extensions"
CARD_THEME_COLOR = "0078D4"
CARD_SUMMARY = "Alert Summary"
ALERT_CARD_THEME_COLOR = "FF0000"
ALERT_CARD_SUMMARY = "Alert"
