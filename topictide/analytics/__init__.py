"""DataFrame transformations that report on models, saved state and update feeds."""
