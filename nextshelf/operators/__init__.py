"""DataFrame transformations for candidate generation, sampling, feature engineering and exploration."""
