"""Models trained on request data."""
