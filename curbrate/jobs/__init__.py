"""Batch jobs that write or maintain tables in a caller-specified directory."""
