"""Dimension builders: calendar, master-data seeds and the lane network."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otiflake.functions import CALENDAR_END, CALENDAR_START, calendar_attributes, date_id


def build_dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day of the inclusive range with its yyyymmdd id and attributes.

    Generated with ``spark.range`` over the day offsets, so the calendar is
    built in parallel and never passes through the driver.
    """
    n_days = (date.fromisoformat(str(end)) - date.fromisoformat(str(start))).days + 1
    d = F.date_add(F.lit(str(start)).cast("date"), F.col("id").cast("int"))
    cal = spark.range(0, max(n_days, 0)).select(d.alias("calendar_date"))
    return cal.select(
        date_id("calendar_date").alias("date_id"),
        "calendar_date",
        *[c for c in calendar_attributes("calendar_date")],
    )


def build_lane_network(warehouse_master: DataFrame, destination_cities: DataFrame) -> DataFrame:
    """Every lane from a warehouse location to a delivery city, except a city to itself.

    Origins are the distinct (country, region, city) of the warehouse master.
    Both inputs are master tables of a few dozen rows, so every pair is the
    definition of the network and its size is that of the masters, not of
    the facts; Spark picks the product strategy from their sizes.
    distance_km is ``80 + crc32(utf8(origin_city + '->' + dest_city)) mod 371``.
    """
    origins = warehouse_master.select(
        F.col("country").alias("origin_country"),
        F.col("region").alias("origin_region"),
        F.col("city").alias("origin_city"),
    ).distinct()
    dests = destination_cities.select(
        F.col("country").alias("dest_country"),
        F.col("region").alias("dest_region"),
        F.col("city").alias("dest_city"),
    )
    pairs = origins.crossJoin(dests).where(
        ~((F.col("origin_country") == F.col("dest_country")) & (F.col("origin_city") == F.col("dest_city")))
    )
    crc = F.crc32(F.concat(F.col("origin_city"), F.lit("->"), F.col("dest_city")).cast("binary"))
    distance = (F.lit(80) + crc % F.lit(371)).cast("decimal(8,2)")
    return pairs.select(
        "origin_country", "origin_region", "origin_city", "dest_country", "dest_region", "dest_city",
        distance.alias("distance_km"),
    )


def seed_customers(customer_master: DataFrame) -> DataFrame:
    """Customer attributes exactly as in the master, one row per code."""
    return customer_master.select("customer_code", "customer_name", "customer_segment", "country", "region")


def seed_products(product_master: DataFrame) -> DataFrame:
    """Product attributes exactly as in the master, one row per SKU."""
    return product_master.select("sku", "product_name", "product_category", "uom")


def seed_master_data(service_level_master: DataFrame, carrier_master: DataFrame, warehouse_master: DataFrame) -> DataFrame:
    """Service levels, carriers and warehouses as one listing of (dimension, code, name, attribute).

    The attribute is the promised days (as text) of a service level, the
    type of a carrier and the city of a warehouse.
    """
    sl = service_level_master.select(
        F.lit("service_level").alias("dimension"),
        F.col("service_level_code").alias("code"),
        F.col("service_level_name").alias("name"),
        F.col("promised_days").cast("string").alias("attribute"),
    )
    ca = carrier_master.select(
        F.lit("carrier").alias("dimension"),
        F.col("carrier_code").alias("code"),
        F.col("carrier_name").alias("name"),
        F.col("carrier_type").alias("attribute"),
    )
    wh = warehouse_master.select(
        F.lit("warehouse").alias("dimension"),
        F.col("warehouse_code").alias("code"),
        F.col("warehouse_name").alias("name"),
        F.col("city").alias("attribute"),
    )
    return sl.unionByName(ca).unionByName(wh)
