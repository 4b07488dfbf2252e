"""Shipping lanes between states: how far items travel, what freight costs, how often they are late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.measures import ratio

EARTH_RADIUS_KM = 6371


def zip_places(geolocation: DataFrame) -> DataFrame:
    """Each zip prefix's place: the mean of its distinct points, without impossible or partial ones."""
    points = geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"),
                                F.col("geolocation_lng").alias("lng"))
    valid = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180) & F.col("zip").isNotNull()
    return points.where(valid).distinct().groupBy("zip").agg(
        F.avg(F.col("lat").cast("double")).alias("lat"), F.avg(F.col("lng").cast("double")).alias("lng"))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance of two places, in degrees, on a sphere (haversine formula)."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def shipping_lanes(staging, geolocation: DataFrame) -> DataFrame:
    """One row per seller state and customer state, NULL being a state of its own.

    ``located_items`` have a known place at both ends, over which ``avg_distance_km`` is taken;
    ``late_rate_pct`` covers items with a delivery and an estimate.
    """
    places = zip_places(geolocation)

    def located(people: DataFrame, side: str) -> DataFrame:
        found = people.select(f"{side}_id", f"{side}_state", F.col(f"{side}_zip_code_prefix").alias("zip"))
        return found.join(places, "zip", "left").drop("zip").withColumnsRenamed({"lat": f"{side}_lat", "lng": f"{side}_lng"})

    late = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")) > 0
    orders = staging.orders.select("order_id", "customer_id", late.alias("late")).join(
        located(staging.customers, "customer"), "customer_id")
    rows = staging.order_items.select("order_id", "seller_id", "freight_value").join(orders, "order_id").join(
        located(staging.sellers, "seller"), "seller_id")
    distance = great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    rows = rows.withColumn("distance", distance)
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("items"), F.count("distance").alias("located_items"),
        F.avg("distance").alias("avg_distance_km"),
        ratio(F.sum("freight_value"), F.count("freight_value"), 2, num_scale=2).alias("avg_freight"),
        ratio(F.count_if("late") * 100, F.count("late"), 2, precision=10).alias("late_rate_pct"))
