"""cartwright: a Spark-native retail order warehouse.

Raw order, line, customer and product feeds are cleaned into staging tables,
joined into a star schema (order and line facts, customer and product
dimensions), kept current by incremental loads and type-2 history, checked by
declarative data-quality rules and summarised into revenue and dashboard
reports. Every operator is a plain function from DataFrames to a DataFrame, so
Catalyst plans each job end to end.
"""

from datetime import date

AS_OF = date(2026, 7, 1)
"""Default reporting date for everything that would otherwise read the clock."""

__all__ = ["AS_OF"]
