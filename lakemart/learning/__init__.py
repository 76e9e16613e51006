"""Models that impute missing catalog data, each evaluated against a simple baseline on held-out data."""
