"""otiflake: a Spark-native delivery-performance (OTIF) warehouse.

Loads daily staging drops of orders, promises, shipments and tracking events
into a star schema, computes on-time in-full results per order line, and
derives roll-ups, data-quality checks and dashboard tables -- all as lazy
DataFrame plans that Spark optimises and distributes.
"""

__version__ = "0.1.0"
