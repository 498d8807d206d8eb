"""Feature encoding and regression model training, tuning, scoring and persistence.

Every fitted model is an MLlib `PipelineModel` that includes its own feature encoding. Its
`transform` adds `prediction` to the batch or streaming rows whose numeric features are finite.
"""
