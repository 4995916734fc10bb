"""Demand price queries."""
