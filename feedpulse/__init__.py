"""feedpulse: product analytics for a news-feed and messenger app, on Apache Spark.

The library turns two raw event logs (``feed_actions`` and ``message_actions``)
into the tables a product team watches every day:

* a per-user daily activity table with gender, OS and age breakdowns,
* daily KPIs (active users, views, likes, conversion rate, messages) beside
  their values a week earlier, with seven-day trends,
* 15-minute metrics checked against smoothed rolling interquartile bands,
  in batch and with Structured Streaming.

Every operator is a function from DataFrames to DataFrames; jobs in
:mod:`feedpulse.plans` bind them to tables and sinks, and
:mod:`feedpulse.streaming` runs the incremental forms.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
