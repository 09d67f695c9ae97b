"""Readers for the raw invoice-line exports and the clean table."""
