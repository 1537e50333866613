"""Escalations for expiring approvals and reminders for expiring certificates.

Spark may run a task more than once, so this package never sends email directly. Messages are
written to an outbox table, and a mail relay may report delivery status through a receipts table.
"""
