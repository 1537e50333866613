"""Spark jobs for a research office: expiry reminders, legacy migration and compliance reports."""

__version__ = "0.1.0"
