"""sparkwright: Spark-native retail analytics, table maintenance, streaming, data quality,
privacy, vector search and forecasting, written as DataFrame jobs.

Every public function takes DataFrames (or a SparkSession and paths) and returns a lazy
DataFrame, so Catalyst sees whole plans and pushes filters and column pruning to the scans.
"""

__version__ = "0.1.0"
