"""Models trained on historical readings."""
