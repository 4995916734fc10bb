"""Running price queries."""
