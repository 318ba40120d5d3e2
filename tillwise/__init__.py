"""Retail analytics on Apache Spark.

Turns regional retail feeds (customers, orders, order lines, returns,
products, vendors) into validated silver tables with a quarantine, a star
schema of sales and returns with refund allocation, revenue, vendor,
inventory and returns marts, returns-fraud scores, retrieval over table rows
and batch-generated reports. Every operator is a DataFrame function.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
