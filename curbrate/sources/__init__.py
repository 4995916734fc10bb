"""Readers and writers for input tables, CSV files, inboxes and output tables."""
