"""tillroll: household receipt analytics on Spark.

Turns receipt headers, item lines, payments and venues into per-trip and
per-week spending features for many households at once, tags item lines with
keyword rules, fits reusable encoders, selects features, trains and evaluates
models of trip frequency and basket spend, scores planned baskets against
recent history, and measures drift and model quality.  Every step is a
DataFrame plan or a ``pyspark.ml`` stage, so it runs unchanged from a laptop
to a large cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
