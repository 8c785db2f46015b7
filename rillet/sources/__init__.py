"""Readers: message-log shaped tables, line files, CSV, JSON and JDBC."""

from rillet.sources.tables import read_table, topic_records, record_text, record_id

__all__ = ["read_table", "topic_records", "record_text", "record_id"]
