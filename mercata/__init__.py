"""Marketplace analytics on Spark.

Typed ingest, profiling, data-quality checks, business reports and dashboard
measures for an online marketplace (orders, items, payments, reviews,
customers, products, sellers, geolocations and a category translation),
written as DataFrame functions that Catalyst plans and Spark runs at scale.
"""

from mercata.tables import Tables

__all__ = ["Tables"]
__version__ = "0.1.0"
