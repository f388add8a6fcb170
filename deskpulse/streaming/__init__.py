"""Continuous application of the ticket change feed and the notification outbox."""
