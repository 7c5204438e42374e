"""Training, scoring and persistence of next-day return models."""
