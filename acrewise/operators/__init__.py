"""DataFrame transformations parameterized by column names, schemas and thresholds."""
