"""Training, validation, tuning and persistence of the MLlib lead scoring models."""
