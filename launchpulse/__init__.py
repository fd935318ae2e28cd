"""launchpulse: launch and engagement analytics for video games on Spark.

The package turns polled store, streaming, search and community data about
games into a snapshot history, derives pre-release features and post-launch
outcomes around each title's release date, reports retention, trends,
seasonality, anomalies and data quality, and trains forecast models for peak
audience.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["schemas", "session"]
