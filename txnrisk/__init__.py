"""Transaction risk analytics on Spark.

Cleans card-payment tables, derives per-transaction and per-card features,
profiles and rebalances the data, trains and evaluates MLlib classifiers,
chooses decision thresholds and scores tables and message streams into
approve, review or block decisions. Every step is a DataFrame plan, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
