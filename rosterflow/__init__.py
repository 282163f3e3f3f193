"""Reconcile overlapping and redelivered roster reports into one record per person and month."""

__version__ = "0.1.0"
