"""Restartable Structured Streaming jobs, each taking an input stream and an output folder."""
