import pytest

from meridian.plans import delivery
from oracle import assert_same_rows, duck

from helpers import write_tables

CASES = [
    (delivery.geocode_customers, delivery.GEOCODE_CUSTOMERS_SQL),
    (delivery.delivery_radius_table, delivery.DELIVERY_RADIUS_SQL),
    (delivery.top_delivery_zones, delivery.TOP_DELIVERY_ZONES_SQL),
    (delivery.zone_demand, delivery.ZONE_DEMAND_SQL),
    (delivery.customer_order_lines, delivery.CUSTOMER_ORDER_LINES_SQL),
    (delivery.zone_depot_distances, delivery.ZONE_DEPOT_DISTANCES_SQL),
    (delivery.customers_in_depot_range, delivery.CUSTOMERS_IN_DEPOT_RANGE_SQL),
    (delivery.top_zones_per_depot, delivery.TOP_ZONES_PER_DEPOT_SQL),
    (delivery.nearest_depot, delivery.NEAREST_DEPOT_SQL),
    (delivery.depot_demand_summary, delivery.DEPOT_DEMAND_SUMMARY_SQL),
    (delivery.delivery_distance_bands, delivery.DELIVERY_DISTANCE_BANDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, sf001, odd, fn, sql, which):
    base = sf001 if which == "sf0.01" else odd
    assert_same_rows(fn(spark, base), duck(base), sql)


def test_top_zones_in_rank_order(spark, sf001):
    rows = delivery.top_delivery_zones(spark, sf001).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    q = [r["total_quantity"] for r in rows]
    assert q == sorted(q, reverse=True)


def test_radius_table_refuses_overwrite(spark, sf001):
    delivery.delivery_radius_table(spark, sf001, table_name="radius_once")
    with pytest.raises(Exception):
        delivery.delivery_radius_table(spark, sf001, table_name="radius_once")


def _tiny(spark, root):
    north = delivery.DEPOT_LAT + 0.5
    return write_tables(spark, root, {
        "shop_customers": ([(1, 10, None), (2, 11, None), (3, None, None), (4, 99, None), (5, 12, None)],
                           "customer_id bigint, postal_code int, signup_at timestamp"),
        "zip_zones": ([(10, "a", delivery.DEPOT_LNG, delivery.DEPOT_LAT + 0.1),
                       (10, "a2", delivery.DEPOT_LNG, delivery.DEPOT_LAT + 0.2),
                       (11, "b", delivery.DEPOT_LNG, north), (12, "c", None, None)],
                      "zip int, place string, lng double, lat double"),
        "shop_orders": ([(100, 1, None), (101, 2, None), (102, 77, None)],
                        "order_id bigint, customer_id bigint, ordered_at timestamp"),
        "order_details": ([(100, 1, 5, 3), (100, 1, 5, 3), (100, 2, 6, None), (101, 1, 5, 4), (999, 1, 1, 50)],
                          "order_id bigint, line_no int, product_id bigint, quantity_ordered int"),
        "depots": ([(1, "d1", delivery.DEPOT_LNG, delivery.DEPOT_LAT, 100000.0),
                    (2, "far", 10.0, 10.0, 1000.0)],
                   "depot_id int, depot_name string, lng double, lat double, radius_m double"),
    })


def test_edge_cases(spark, tmp_base):
    base = _tiny(spark, tmp_base)
    radius = delivery.delivery_radius_table(spark, base).collect()
    # customer 1 fans out over both listings of zip 10; null, unknown and
    # coordinate-less postal codes drop out
    assert sorted((r.customer_id, r.zip) for r in radius) == [(1, 10), (1, 10), (2, 11)]
    # a row exactly on the radius is dropped
    bound = [r.distance for r in radius if r.zip == 11][0]
    strict = delivery.delivery_radius_rows(spark, base, meters=bound).collect()
    assert sorted(r.zip for r in strict) == [10, 10]
    top = delivery.top_delivery_zones(spark, base).collect()
    # duplicate line counted once, null ignored, counted once per listing
    assert [(r["rank"], r.zip, r.total_quantity) for r in top] == [(1, 10, 6), (2, 11, 4)]
    summary = {r.depot_id: r for r in delivery.depot_demand_summary(spark, base).collect()}
    assert (summary[1].customers, summary[1].orders, summary[1].total_quantity) == (2, 2, 7)
    assert (summary[2].customers, summary[2].orders, summary[2].total_quantity) == (0, 0, None)
    demand = {r.zip: r for r in delivery.zone_demand(spark, base).collect()}
    assert demand[10].lines == 4 and demand[11].total_quantity == 4


def test_empty_inputs_keep_schema(spark, tmp_base):
    base = write_tables(spark, tmp_base, {
        "shop_customers": ([], "customer_id bigint, postal_code int, signup_at timestamp"),
        "zip_zones": ([], "zip int, place string, lng double, lat double"),
        "shop_orders": ([], "order_id bigint, customer_id bigint, ordered_at timestamp"),
        "order_details": ([], "order_id bigint, line_no int, product_id bigint, quantity_ordered int"),
        "depots": ([], "depot_id int, depot_name string, lng double, lat double, radius_m double"),
    })
    df = delivery.top_delivery_zones(spark, base)
    assert df.collect() == []
    assert df.columns == ["rank", "zip", "min_distance", "total_quantity"]
    assert delivery.depot_demand_summary(spark, base).collect() == []
