"""A property-transaction warehouse on Spark, from CSV exports to a validated star schema and KPIs."""

__version__ = "0.2.0"
