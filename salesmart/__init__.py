"""Multi-channel sales analytics on Spark.

The package turns raw marketplace exports into one warehouse of "real orders"
(one row per channel, customer and shipping day, in EUR), publishes marts on
top of it, and offers the ad-hoc incident and staff queries of the same
project. Every function maps DataFrames to DataFrames so that Catalyst plans
the whole job; nothing is collected to the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
