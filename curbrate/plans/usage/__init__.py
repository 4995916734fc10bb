"""Parking lot usage analytics."""
