"""clickpulse: real-time shop analytics on Spark.

Ingests click, payment and server-health topics, validates them against
their record contracts, aggregates them into 5-minute event-time windows,
joins them into one record of activity, spend and checkout latency per user
and window, keeps those records in an hour-partitioned serving table with
retention, and answers the dashboard queries over it. The same DataFrame
transforms run as batch jobs and under Structured Streaming.
"""

__version__ = "0.2.0"
