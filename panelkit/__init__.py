"""panelkit: entity-by-period panels on Spark.

Turns landed JSON payloads of fantasy-football leagues into typed tables,
derives lagged, trailing and team features per athlete and round, forecasts
points and prices by least squares, and picks the best lineup under a budget
and per-role quotas for many leagues and scenarios at once.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
