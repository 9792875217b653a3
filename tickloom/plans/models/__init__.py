"""Models trained on ticks and scores."""
