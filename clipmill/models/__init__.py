"""Machine learning models, each trained on Spark, persisted and evaluated."""
