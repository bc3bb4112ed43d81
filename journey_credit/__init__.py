"""Customer-journey cleaning and multi-touch attribution on Spark.

The package turns landed marketing touchpoints into clean touches, journey
summaries, per-touch attribution credit under five rule-based models and the
channel, campaign, device, path and monthly reports built on them.  Every
operator is a lazy ``DataFrame -> DataFrame`` function; jobs in
:mod:`journey_credit.plans` wire them to tables and validate before writing.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
