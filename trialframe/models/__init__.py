"""Statistical estimators. Spark aggregates the subject-level data; linear algebra runs only on the aggregates."""
