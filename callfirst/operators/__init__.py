"""DataFrame-to-DataFrame operators: features, profiles, metrics and time-based splits."""
