"""Explicit schemas for the input tables. All timestamps are timezone-naive UTC values."""

CITY_CENTRES = "city string, latitude double, longitude double"

INCIDENT_REPORTS = """
    report_id bigint, date_reported timestamp_ntz, date_of_occurrence timestamp_ntz, city string,
    crime_description string, weapon_used string, remarks string
"""

REPORT_CSV_LINES = "file_name string, line_no bigint, line_text string"

TOPIC_MESSAGES = (
    "log_partition bigint, log_offset bigint, log_time timestamp_ntz, payload binary"
)

INCIDENT_EVENTS = """
    event_id bigint, received_at timestamp_ntz, event_time timestamp_ntz, source_id string,
    city string, latitude double, longitude double, crime_description string, weapon_used string,
    report_id bigint, original_date string
"""

# Output of the streaming archive job: events with their log offsets, and quarantined messages.
ARCHIVED_MESSAGES = f"""
    {INCIDENT_EVENTS}, log_partition bigint, log_offset bigint, bad_field boolean, reason string,
    payload binary, outcome string, event_date date
"""

TABLES = {
    "city_centres": CITY_CENTRES,
    "incident_reports": INCIDENT_REPORTS,
    "report_csv_lines": REPORT_CSV_LINES,
    "topic_messages": TOPIC_MESSAGES,
    "incident_events": INCIDENT_EVENTS,
}
