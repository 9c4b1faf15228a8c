"""Radius joins, nearest centres and greedy coverage against comparisons of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from meridian.operators.coverage import greedy_cover
from meridian.operators.nearby import nearest_centre, within_reach
from meridian.plans import delivery
from oracle import duck

RADIUS = 6370986.0


def distance(lng1, lat1, lng2, lat2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * RADIUS * math.asin(math.sqrt(min(1.0, h)))


def places(rng, count):
    spots = [(rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))) for _ in range(count)]
    return spots + [(179.9, 10.0), (-179.9, 10.1), (0.0, 90.0), (120.0, 89.5), (-60.0, 89.5), (0.0, -90.0), (5.0, -89.9)]


def frames(spark, seed=1):
    rng = random.Random(seed)
    points = [(i, *spot) for i, spot in enumerate(places(rng, 300))]
    centres = [(i, *spot, rng.choice([1e3, 3e4, 4e5, 3e6, 2.1e7])) for i, spot in enumerate(places(rng, 60) + places(rng, 0))]
    odd = [(900, None, 1.0), (901, 1.0, None)], [(900, None, 1.0, 5e5), (901, 1.0, 1.0, None), (902, 1.0, 1.0, -5.0)]
    return (points, centres, spark.createDataFrame(points + odd[0], "id int, lng double, lat double"),
            spark.createDataFrame(centres + odd[1], "centre int, c_lng double, c_lat double, radius double"))


def test_radius_join_finds_every_pair(spark):
    points, centres, p, c = frames(spark)
    got = sorted((r.id, r.centre) for r in within_reach(p, c, "radius").collect())
    assert got == sorted((i, j) for i, x, y in points for j, u, v, r in centres if distance(x, y, u, v) < r)


def test_nearest_centre_also_far_away(spark):
    points, centres, p, c = frames(spark, 2)
    few = c.filter("centre < 4").drop("radius")
    got = {r.id: r.centre for r in nearest_centre(p, few, "centre").collect()}
    assert got == {i: min((distance(x, y, u, v), j) for j, u, v, _ in centres[:4])[1] for i, x, y in points}
    assert nearest_centre(p, few.limit(0), "centre").collect() == []


def one_by_one(reach):
    """Greedy coverage as defined: the best site is looked for anew after every pick."""
    picks, covered = [], set()
    while True:
        gains = {}
        for site, item, weight in reach:
            if item not in covered:
                gains.setdefault(site, []).append(weight)
        if not gains:
            return picks
        best = min(gains, key=lambda s: (-sum(gains[s]), s))
        picks.append((len(picks) + 1, best, len(gains[best]), sum(gains[best])))
        covered |= {item for site, item, _ in reach if site == best}


def test_picks_equal_those_made_one_by_one(spark):
    for seed in range(3):
        rng = random.Random(seed)
        weight = [rng.randint(1, 4) for _ in range(80)]
        reach = sorted({(s, i) for s in range(60) for i in rng.sample(range(80), rng.randint(1, 9))})
        reach = [(s, i, weight[i]) for s, i in reach]
        got = greedy_cover(spark.createDataFrame(reach, "site bigint, item int, weight bigint")).collect()
        assert sorted(map(tuple, got)) == one_by_one(reach)


def test_site_plan(spark, sf001):
    con = duck(sf001)
    zones = con.execute("SELECT zip, place, lng, lat FROM zip_zones WHERE lng IS NOT NULL AND lat IS NOT NULL ORDER BY ALL").fetchall()
    demand = dict(con.execute("""SELECT postal_code, sum(quantity_ordered) FROM shop_customers JOIN shop_orders USING (customer_id)
        JOIN (SELECT DISTINCT * FROM order_details) USING (order_id) WHERE postal_code IS NOT NULL GROUP BY 1
        HAVING sum(quantity_ordered) > 0""").fetchall())
    depots = con.execute("SELECT lng, lat, radius_m FROM depots").fetchall()
    served = {z for z, _, x, y in zones for u, v, r in depots if distance(x, y, u, v) < r}
    open_zones = [(z, x, y) for z, _, x, y in zones if z in demand and z not in served]
    reach = {(s, z, demand[z]) for s, (_, _, u, v) in enumerate(zones) for z, x, y in open_zones if distance(x, y, u, v) < 1e5}
    expected = [(rank, *zones[site], items, weight) for rank, site, items, weight in one_by_one(sorted(reach))]
    got = sorted(map(tuple, delivery.depot_site_plan(spark, sf001).collect()))
    assert len(got) > 5 and got == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_fleet_plan(spark, tables, request):
    con = duck(request.getfixturevalue(tables))
    nearest = {}
    for depot, customer, _, far in con.execute(delivery.CUSTOMERS_IN_DEPOT_RANGE_SQL).fetchall():
        nearest[customer] = min(nearest.get(customer, (far, depot)), (far, depot))
    flights = {d: [] for d, in con.execute("SELECT depot_id FROM depots").fetchall()}
    for customer, at in con.execute("SELECT customer_id, epoch_us(ordered_at) FROM shop_orders").fetchall():
        if customer in nearest:
            far, depot = nearest[customer]
            flights[depot].append((at, at + round(far / 10) * 1_000_000))
    expected = []
    for depot, trips in flights.items():
        away = [(sum(s <= at <= e for s, e in trips), -at) for at, _ in trips]
        most, at = max(away, default=(0, None))
        expected.append((depot, len(trips), most, at and -at))
    got = delivery.drone_fleet_plan(spark, request.getfixturevalue(tables)).withColumn("busiest_at", F.unix_micros("busiest_at"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
