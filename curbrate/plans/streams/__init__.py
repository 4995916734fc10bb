"""Streaming jobs replayed over the stored tables."""
