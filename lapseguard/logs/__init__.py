"""Parsing and analysis of the legacy reminder job logs that predate the outbox."""
