"""Spark-native engine for a daily retail price index.

Raw daily price quotes are cleaned, attached to a weighted three-level
category tree and rolled up into fixed-base product, category and market
indices with day-over-day change.  On top of the index table sit anomaly
rules, dashboard queries, daily reports and data-quality checks.  Every
operator is a DataFrame transformation that Spark plans and distributes.
"""

__all__ = ["config"]
