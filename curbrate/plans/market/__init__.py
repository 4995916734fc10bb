"""Lot proximity and competition."""
