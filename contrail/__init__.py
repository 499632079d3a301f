"""contrail: a Spark-native analytics engine for flight-booking feeds.

Raw landed feeds (orders, trips, customers, customer groups, planes, model
specifications and a city gazetteer) are staged, turned into a star schema
with hashed surrogate keys, kept current through upserts, guarded by
data-quality checks and summarised by business metrics.  Every step is a
DataFrame function that Spark plans and runs; nothing is gathered on the
driver beyond single aggregates.
"""

__version__ = "0.1.0"
