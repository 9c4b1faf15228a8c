"""Delivery-zone jobs: which postal zones near a depot order the most.

Tables: ``shop_customers(customer_id, postal_code)``, ``zip_zones(zip, place,
lng, lat)``, ``shop_orders(order_id, customer_id)``, ``order_details(order_id,
line_no, product_id, quantity_ordered)`` and ``depots(depot_id, lng, lat,
radius_m)``.

Plan shape: the radius filter runs on the small zone table before it meets the
customers; order lines are de-duplicated and summed per order, then per
customer, before any geography join, so the large tables are reduced by
partial aggregation instead of being joined row by row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.geo import sphere_distance
from meridian.operators.coverage import greedy_cover
from meridian.operators.nearby import nearest_centre, within_reach
from meridian.operators.ordering import carried_forward, dense_sequence
from meridian.operators.relational import (
    bounded_broadcast,
    customer_line_totals,
    geocode,
    order_line_totals,
    ranked_top_k,
    strictly_within,
    with_distance,
)
from meridian.session import read_table, unique_table_name
from meridian.sources.sinks import create_table_as

log = logging.getLogger(__name__)

# The default depot (longitude, latitude) and its service radius in metres.
DEPOT_LNG = -71.10253
DEPOT_LAT = 42.36224
RADIUS_M = 100000.0
TOP_K = 3
# Depot tables are dimension tables; broadcasting them is allowed up to this size.
MAX_BROADCAST_DEPOTS = 100000


def _customers(spark, base):
    return read_table(spark, base, "shop_customers").select("customer_id", "postal_code")


def _zones(spark, base):
    return read_table(spark, base, "zip_zones").select("zip", "place", "lng", "lat")


def _orders(spark, base):
    return read_table(spark, base, "shop_orders").select("order_id", "customer_id")


def _details(spark, base):
    return read_table(spark, base, "order_details").select(
        "order_id", "line_no", "product_id", "quantity_ordered")


def _depots(spark, base):
    return read_table(spark, base, "depots").select(
        "depot_id", F.col("lng").alias("c_lng"), F.col("lat").alias("c_lat"), "radius_m")


def _customer_demand(spark, base) -> DataFrame:
    return customer_line_totals(_orders(spark, base), order_line_totals(_details(spark, base)))


def geocode_customers(spark: SparkSession, base: str) -> DataFrame:
    """Each customer with the coordinates of every zone listing of its postal code."""
    return (geocode(_customers(spark, base), _zones(spark, base))
            .select("customer_id", "postal_code", "place", "lng", "lat"))


def delivery_radius_rows(spark: SparkSession, base: str, origin_lng: float = DEPOT_LNG,
                         origin_lat: float = DEPOT_LAT, meters: float = RADIUS_M) -> DataFrame:
    """Customers whose zone listing lies strictly within ``meters`` of the origin."""
    zones = strictly_within(with_distance(_zones(spark, base), "lng", "lat", origin_lng, origin_lat), meters)
    return (geocode(_customers(spark, base), zones)
            .select("customer_id", "lng", "lat", "zip", "distance"))


def delivery_radius_table(spark: SparkSession, base: str, table_name: str | None = None) -> DataFrame:
    """Store the within-radius customer table as a new named table and return it.

    The write fails if ``table_name`` already exists; without a name a
    run-unique one is chosen.  The number of rows written is logged.
    """
    name = table_name or unique_table_name("delivery_radius")
    written = create_table_as(delivery_radius_rows(spark, base), name)
    log.info("delivery radius table %s holds %d rows", name, written)
    return spark.table(name)


def _zone_totals(radius_rows: DataFrame, demand: DataFrame, keys=("zip",)) -> DataFrame:
    return (radius_rows.join(demand, "customer_id", "inner")
            .groupBy(*keys)
            .agg(F.min("distance").alias("min_distance"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum("lines").cast("bigint").alias("lines")))


def top_delivery_zones(spark: SparkSession, base: str, table_name: str | None = None) -> DataFrame:
    """The three zones with the most units ordered by customers within 100 km.

    The within-radius customer table is stored first, then joined to the
    per-customer demand, grouped per zip and ranked by total quantity
    (descending, nulls last) then nearest distance.
    """
    radius = delivery_radius_table(spark, base, table_name)
    totals = _zone_totals(radius, _customer_demand(spark, base))
    order = [F.col("total_quantity").desc_nulls_last(), F.col("min_distance").asc_nulls_last(),
             F.col("zip").asc()]
    return (ranked_top_k(totals, order, TOP_K)
            .select("rank", "zip", "min_distance", "total_quantity"))


BAND_M = 25000.0


def delivery_distance_bands(spark: SparkSession, base: str, band_m: float = BAND_M) -> DataFrame:
    """Demand by distance band (25 km wide) within the 100 km radius of the depot:
    customer listings, distinct zones, joined lines and units per band, to
    see how demand falls off with distance when choosing a service radius."""
    rows = delivery_radius_rows(spark, base)
    demand = _customer_demand(spark, base)
    band = F.floor(F.col("distance") / F.lit(band_m)).cast("int")
    return (rows.join(demand, "customer_id", "left")
            .groupBy((band * F.lit(int(band_m))).alias("band_start_m"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_distinct("zip").alias("zones"),
                 F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
                 F.sum("quantity").cast("bigint").alias("total_quantity")))


def zone_demand(spark: SparkSession, base: str) -> DataFrame:
    """Per zip, over all geocoded customers: nearest distance to the depot,
    total quantity and joined line count."""
    rows = with_distance(geocode(_customers(spark, base), _zones(spark, base)),
                         "lng", "lat", DEPOT_LNG, DEPOT_LAT)
    return _zone_totals(rows, _customer_demand(spark, base)).select(
        "zip", "min_distance", "total_quantity", "lines")


def customer_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Customers joined to their orders and the orders to every line."""
    c = read_table(spark, base, "shop_customers").select("customer_id", "postal_code")
    o = read_table(spark, base, "shop_orders").select("order_id", "customer_id", "ordered_at")
    d = _details(spark, base)
    return (c.join(o, "customer_id", "inner").join(d, "order_id", "inner")
            .select("customer_id", "postal_code", "order_id", "ordered_at",
                    "line_no", "product_id", "quantity_ordered"))


def zone_depot_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distance from every zone listing to every depot, and whether it is in range."""
    depots = bounded_broadcast(_depots(spark, base), MAX_BROADCAST_DEPOTS, required=True)
    pairs = _zones(spark, base).crossJoin(depots)
    dist = sphere_distance(F.col("lng"), F.col("lat"), F.col("c_lng"), F.col("c_lat"))
    return (pairs.withColumn("distance", dist)
            .withColumn("in_range", F.col("distance") < F.col("radius_m"))
            .select("zip", "place", "depot_id", "distance", "in_range"))


def _zones_in_depot_range(spark: SparkSession, base: str) -> DataFrame:
    """(depot, zone listing, distance) pairs strictly inside the depot radius."""
    return within_reach(_zones(spark, base), _depots(spark, base), "radius_m").select("depot_id", "zip", "distance")


def customers_in_depot_range(spark: SparkSession, base: str) -> DataFrame:
    """For every depot, the customer listings strictly inside its own radius."""
    in_range = _zones_in_depot_range(spark, base)
    return (_customers(spark, base).join(in_range, F.col("postal_code") == F.col("zip"), "inner")
            .select("depot_id", "customer_id", "zip", "distance"))


def top_zones_per_depot(spark: SparkSession, base: str) -> DataFrame:
    """The three busiest zones inside each depot's own radius."""
    rows = customers_in_depot_range(spark, base)
    totals = _zone_totals(rows, _customer_demand(spark, base), keys=("depot_id", "zip"))
    order = [F.col("total_quantity").desc_nulls_last(), F.col("min_distance").asc_nulls_last(),
             F.col("zip").asc()]
    return (ranked_top_k(totals, order, TOP_K, partition_by=["depot_id"])
            .select("depot_id", "rank", "zip", "min_distance", "total_quantity"))


def nearest_depot(spark: SparkSession, base: str) -> DataFrame:
    """Each geocoded customer listing with its nearest depot (ties: smaller id).

    The search runs over the zone listings, before they meet the customers."""
    best = nearest_centre(_zones(spark, base), _depots(spark, base), "depot_id").select(
        "zip", "depot_id", "distance", (F.col("distance") < F.col("radius_m")).alias("in_range"))
    return (_customers(spark, base).join(best, F.col("postal_code") == F.col("zip"), "inner")
            .select("customer_id", "zip", "depot_id", "distance", "in_range"))


def depot_site_plan(spark: SparkSession, base: str, radius_m: float = RADIUS_M) -> DataFrame:
    """New depot sites, each reaching the most ordered units that neither a depot nor an earlier site reaches.

    Any zone listing can be a site.  ``added_zips`` and ``added_quantity`` tell what a site adds, so the plan can be
    cut off where another depot is no longer worth its cost.
    """
    zones = _zones(spark, base).filter(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    demand = (_customers(spark, base).join(_customer_demand(spark, base), "customer_id")
              .groupBy(F.col("postal_code").alias("zip")).agg(F.sum("quantity").cast("bigint").alias("weight"))
              .filter("weight > 0"))
    served = _zones_in_depot_range(spark, base).select("zip")
    wanted = zones.select("zip", "lng", "lat").join(demand.join(served, "zip", "left_anti"), "zip")
    sites = dense_sequence(zones, [F.col(c) for c in ("zip", "place", "lng", "lat")], "site")
    centres = sites.select("site", F.col("lng").alias("c_lng"), F.col("lat").alias("c_lat"), F.lit(radius_m).alias("_reach"))
    reach = (within_reach(wanted, centres, "_reach")
             .select("site", F.col("zip").alias("item"), "weight").distinct())
    return greedy_cover(reach).join(sites, "site").select(
        F.col("pick").cast("int").alias("site_rank"), "zip", "place", "lng", "lat",
        F.col("added_items").alias("added_zips"), F.col("added_weight").alias("added_quantity"))


SPEED_M_S = 20.0  # of a drone, out and back


def drone_fleet_plan(spark: SparkSession, base: str) -> DataFrame:
    """How many drones each depot needs so that every order in its reach leaves at once, and when it needs them all.

    Every order is one flight from the nearest depot in range.  Departures and returns of a moment are counted
    together, and the number of drones away is carried over sorted ranges of moments, so a depot with
    most of the flights fills many tasks.
    """
    nearest = (customers_in_depot_range(spark, base).groupBy("customer_id")
               .agg(F.min(F.struct("distance", "depot_id")).alias("_from"))
               .select("customer_id", "_from.*"))
    away = F.round(F.col("distance") * 2 / SPEED_M_S).cast("bigint") * 1_000_000
    leaves = F.unix_micros("ordered_at")
    flights = (read_table(spark, base, "shop_orders").select("customer_id", "ordered_at").join(nearest, "customer_id")
               .select("depot_id", F.explode(F.array(F.struct(leaves.alias("at"), F.lit(1).alias("out"), F.lit(0).alias("back")),
                                                     F.struct((leaves + away).alias("at"), F.lit(0).alias("out"),
                                                              F.lit(1).alias("back")))).alias("_event"))
               .select("depot_id", "_event.*"))
    moments = (flights.groupBy("depot_id", "at").agg(F.sum("out").alias("out"), F.sum("back").alias("back"))
               .withColumn("change", F.col("out") - F.col("back")))
    # a drone that returns at this moment still counts as away
    in_use = F.coalesce("sum_change", F.lit(0)) + F.col("out")
    busiest = (carried_forward(moments, ["depot_id"], ["at"], total=["change"]).groupBy("depot_id")
               .agg(F.sum("out").alias("flights"), F.max(F.struct(in_use.alias("drones"), (-F.col("at")).alias("_at"))).alias("_most")))
    return _depots(spark, base).select("depot_id").join(busiest, "depot_id", "left").select(
        "depot_id", F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("_most.drones", F.lit(0)).cast("bigint").alias("drones"),
        F.timestamp_micros(-F.col("_most._at")).alias("busiest_at"))


def depot_demand_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per depot: distinct customers, their orders and units within its radius."""
    in_range = customers_in_depot_range(spark, base).select("depot_id", "customer_id").distinct()
    orders = _orders(spark, base)
    per_customer = (orders.join(order_line_totals(_details(spark, base)), "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count("order_id").alias("orders"),
                         F.sum("quantity").cast("bigint").alias("quantity")))
    agg = (in_range.join(per_customer, "customer_id", "left")
           .groupBy("depot_id")
           .agg(F.count("customer_id").alias("customers"),
                F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
                F.sum("quantity").cast("bigint").alias("total_quantity")))
    return (_depots(spark, base).select("depot_id").join(agg, "depot_id", "left")
            .select("depot_id",
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "total_quantity"))


# DuckDB SQL stating the same results over views named after the tables.
_HAVERSINE = "(2 * 6370986.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


def _haversine_sql(lng1, lat1, lng2, lat2):
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))")
    return _HAVERSINE.format(h=h)


GEOCODE_CUSTOMERS_SQL = """
SELECT c.customer_id, c.postal_code, z.place, z.lng, z.lat
FROM shop_customers c JOIN zip_zones z ON c.postal_code = z.zip
"""

DELIVERY_RADIUS_SQL = f"""
SELECT * FROM (
  SELECT c.customer_id, z.lng, z.lat, z.zip,
         {_haversine_sql('z.lng', 'z.lat', DEPOT_LNG, DEPOT_LAT)} AS distance
  FROM shop_customers c JOIN zip_zones z ON c.postal_code = z.zip) t
WHERE distance < {RADIUS_M}
"""

_DISTINCT_DETAILS = "(SELECT DISTINCT order_id, line_no, product_id, quantity_ordered FROM order_details)"

TOP_DELIVERY_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, min_distance, zip) AS INTEGER) AS rank,
       zip, min_distance, total_quantity
FROM (SELECT d.zip, min(d.distance) AS min_distance, CAST(sum(q.quantity_ordered) AS BIGINT) AS total_quantity
      FROM ({DELIVERY_RADIUS_SQL}) d
      JOIN shop_orders o ON d.customer_id = o.customer_id
      JOIN {_DISTINCT_DETAILS} q ON o.order_id = q.order_id
      GROUP BY d.zip) t
ORDER BY rank LIMIT 3
"""

ZONE_DEMAND_SQL = f"""
SELECT d.zip, min(d.distance) AS min_distance, CAST(sum(q.quantity_ordered) AS BIGINT) AS total_quantity,
       count(*) AS lines
FROM (SELECT c.customer_id, z.zip, {_haversine_sql('z.lng', 'z.lat', DEPOT_LNG, DEPOT_LAT)} AS distance
      FROM shop_customers c JOIN zip_zones z ON c.postal_code = z.zip) d
JOIN shop_orders o ON d.customer_id = o.customer_id
JOIN {_DISTINCT_DETAILS} q ON o.order_id = q.order_id
GROUP BY d.zip
"""

CUSTOMER_ORDER_LINES_SQL = """
SELECT c.customer_id, c.postal_code, o.order_id, o.ordered_at, q.line_no, q.product_id, q.quantity_ordered
FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_details q ON o.order_id = q.order_id
"""

ZONE_DEPOT_DISTANCES_SQL = f"""
SELECT zip, place, depot_id, distance, distance < radius_m AS in_range FROM (
  SELECT z.zip, z.place, d.depot_id, d.radius_m,
         {_haversine_sql('z.lng', 'z.lat', 'd.lng', 'd.lat')} AS distance
  FROM zip_zones z CROSS JOIN depots d) t
"""

CUSTOMERS_IN_DEPOT_RANGE_SQL = f"""
SELECT depot_id, customer_id, zip, distance FROM (
  SELECT d.depot_id, c.customer_id, z.zip, d.radius_m,
         {_haversine_sql('z.lng', 'z.lat', 'd.lng', 'd.lat')} AS distance
  FROM shop_customers c JOIN zip_zones z ON c.postal_code = z.zip CROSS JOIN depots d) t
WHERE distance < radius_m
"""

TOP_ZONES_PER_DEPOT_SQL = f"""
SELECT depot_id, rank, zip, min_distance, total_quantity FROM (
  SELECT depot_id, zip, min_distance, total_quantity,
         CAST(row_number() OVER (PARTITION BY depot_id
              ORDER BY total_quantity DESC NULLS LAST, min_distance, zip) AS INTEGER) AS rank
  FROM (SELECT r.depot_id, r.zip, min(r.distance) AS min_distance,
               CAST(sum(q.quantity_ordered) AS BIGINT) AS total_quantity
        FROM ({CUSTOMERS_IN_DEPOT_RANGE_SQL}) r
        JOIN shop_orders o ON r.customer_id = o.customer_id
        JOIN {_DISTINCT_DETAILS} q ON o.order_id = q.order_id
        GROUP BY r.depot_id, r.zip) t) u
WHERE rank <= 3
"""

NEAREST_DEPOT_SQL = f"""
SELECT c.customer_id, b.zip, b.depot_id, b.distance, b.in_range
FROM shop_customers c JOIN (
  SELECT zip, place, lng, lat, depot_id, distance, distance < radius_m AS in_range FROM (
    SELECT z.zip, z.place, z.lng, z.lat, d.depot_id, d.radius_m,
           {_haversine_sql('z.lng', 'z.lat', 'd.lng', 'd.lat')} AS distance,
           row_number() OVER (PARTITION BY z.zip, z.place, z.lng, z.lat
                              ORDER BY {_haversine_sql('z.lng', 'z.lat', 'd.lng', 'd.lat')}, d.depot_id) AS rn
    FROM zip_zones z CROSS JOIN depots d WHERE z.lng IS NOT NULL AND z.lat IS NOT NULL) t
  WHERE rn = 1) b ON c.postal_code = b.zip
"""

DEPOT_DEMAND_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT depot_id, customer_id FROM ({CUSTOMERS_IN_DEPOT_RANGE_SQL}) x),
     co AS (SELECT r.depot_id, count(DISTINCT o.order_id) AS orders
            FROM r JOIN shop_orders o ON r.customer_id = o.customer_id GROUP BY r.depot_id),
     cq AS (SELECT r.depot_id, CAST(sum(q.quantity_ordered) AS BIGINT) AS total_quantity
            FROM r JOIN shop_orders o ON r.customer_id = o.customer_id
            JOIN {_DISTINCT_DETAILS} q ON o.order_id = q.order_id GROUP BY r.depot_id),
     cc AS (SELECT depot_id, count(*) AS customers FROM r GROUP BY depot_id)
SELECT d.depot_id, coalesce(cc.customers, 0) AS customers, coalesce(co.orders, 0) AS orders,
       cq.total_quantity
FROM depots d LEFT JOIN cc ON d.depot_id = cc.depot_id LEFT JOIN co ON d.depot_id = co.depot_id
LEFT JOIN cq ON d.depot_id = cq.depot_id
"""

DELIVERY_DISTANCE_BANDS_SQL = f"""
WITH r AS ({DELIVERY_RADIUS_SQL}),
q AS (SELECT o.customer_id, CAST(sum(d.quantity_ordered) AS BIGINT) AS qty, count(*) AS lines
      FROM shop_orders o JOIN {_DISTINCT_DETAILS} d ON o.order_id = d.order_id GROUP BY o.customer_id)
SELECT CAST(floor(r.distance / 25000.0) AS INTEGER) * 25000 AS band_start_m, count(*) AS customers,
       count(DISTINCT r.zip) AS zones, CAST(coalesce(sum(q.lines), 0) AS BIGINT) AS lines,
       CAST(sum(q.qty) AS BIGINT) AS total_quantity
FROM r LEFT JOIN q ON r.customer_id = q.customer_id
GROUP BY 1
"""
