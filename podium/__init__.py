"""podium: Spark-native cleaning, enrichment and statistics for athlete result data.

The same DataFrame operators drive a batch lake refresh (landing CSV to bronze,
silver and gold Parquet layers) and Structured Streaming jobs that enrich each
micro-batch of result messages and deliver group statistics to a topic and a
results table.
"""

from podium.schema import GROUP_KEYS, MEASURES

__all__ = ["GROUP_KEYS", "MEASURES"]
