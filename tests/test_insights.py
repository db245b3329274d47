"""Sales insights and forecasts, checked against plain Python on small invented orders."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from storefold import schemas
from storefold.operators import forecast, insights, marts

D, UTC = dt.date, dt.timezone.utc
STAGED = "order_id long, currency_code string, order_date timestamp, quantity long, unit_price_local double"
RATES = "currency_code string, rate_date date, rate_to_usd double, fetched_at timestamp"


def test_orders_take_the_last_rate_known_on_their_day(spark):
    draw, start = random.Random(1), dt.datetime(2025, 3, 1, 5, tzinfo=UTC)
    rates = [(draw.choice(["AAA", "BBB"]), (start + dt.timedelta(days=draw.randrange(40))).date(),
              draw.choice([None, 0.0, -1.0, float("nan"), 2.0, 3.5, 4.25]),
              start + dt.timedelta(hours=draw.randrange(3))) for _ in range(60)]
    orders = [(i, draw.choice(["AAA", "BBB", "CCC", None]), start + dt.timedelta(days=draw.randrange(-5, 50)),
               draw.choice([1, 3, None]), 2.5) for i in range(200)]
    found = insights.orders_at_last_rate(spark.createDataFrame(orders, STAGED),
                                         spark.createDataFrame(rates, RATES), D(2025, 4, 25)).collect()
    assert len(found) == 200
    for r in found:
        _, code, at, quantity, price = orders[r.order_id]
        known = [(day, fetched, rate) for c, day, rate, fetched in rates
                 if c == code and day <= at.date() and rate is not None and rate > 0]
        day, _, rate = max(known, default=(None, None, 1.0))
        age = (at.date() - day).days if day else None
        total = None if quantity is None else quantity * price * rate
        assert (r.order_date, r.rate_date, r.rate_to_usd, r.rate_age_days) == (at.date(), day, rate, age)
        assert (r.rate_is_stale, r.total_amount_usd) == (age is None or age > 1, total)


@pytest.mark.parametrize("large_basket", [1000, 6])
def test_pairs_bought_by_enough_customers(spark, large_basket):
    draw = random.Random(2)
    baskets = {c: set(draw.choices(range(1, 13), k=draw.randrange(1, 6))) for c in range(60)}
    baskets[99] = set(range(1, 30))
    rows = [(c, p) for c, held in baskets.items() for p in held]
    found = insights.also_bought(spark.createDataFrame(rows, "customer_id long, product_id long"),
                                 one_in=20, large_basket=large_basket).collect()
    buyers = {p: {c for c, held in baskets.items() if p in held} for p in range(1, 30)}
    n = len(baskets)
    expected = {(a, b): len(buyers[a] & buyers[b]) for a in buyers for b in buyers
                if a != b and len(buyers[a] & buyers[b]) >= n / 20}
    assert {(r.product_id, r.other_product_id): r.customers_both for r in found} == expected
    assert len(found) == len(expected) > 20
    for r in found:
        share = r.customers_both / len(buyers[r.product_id])
        assert r.confidence == pytest.approx(share)
        assert r.lift == pytest.approx(share / (len(buyers[r.other_product_id]) / n))


def fact(spark, rows):
    """Fact rows from (customer, store, product, day, US dollars)."""
    return spark.createDataFrame(
        [(i, c, s, p, None, "USD", 1, 1.0, 1.0, 1.0, usd, False, day, "r")
         for i, (c, s, p, day, usd) in enumerate(rows)], schemas.FACT_ORDERS)


def test_retention_has_a_row_for_every_month_since(spark):
    rows = [(1, "S", 1, D(2026, 1, 5), 10.0), (1, "S", 1, D(2026, 1, 9), 1.005), (1, "S", 1, D(2026, 3, 1), 5.0),
            (2, "S", 1, D(2026, 1, 31), None), (3, "S", 1, D(2026, 3, 2), float("nan")),
            (None, "S", 1, D(2025, 1, 1), 7.0)]
    found = sorted(map(tuple, insights.customer_retention(fact(spark, rows), D(2026, 3, 20)).collect()))
    assert found == [(D(2026, 1, 1), 0, 2, 2, 1.0, 12.01), (D(2026, 1, 1), 1, 2, 0, 0.0, 0.0),
                     (D(2026, 1, 1), 2, 2, 1, 0.5, 5.0), (D(2026, 3, 1), 0, 1, 1, 1.0, 0.0)]


def test_every_total_of_the_cube_equals_its_own_sum(spark):
    draw = random.Random(3)
    rows = [(draw.choice([1, 2, 3, None]), draw.choice(["S-1", "S-2", "", None]), draw.choice([1, 2, 3, None]),
             D(2026, draw.randrange(1, 4), 9), draw.choice([1.25, 2.5, None])) for _ in range(150)]
    products = spark.createDataFrame([(1, "Toys"), (2, None)], "product_id long, category string")
    sales = fact(spark, rows)
    regions = {r.store_key: r.region for r in marts.dim_store(sales).collect()} | {None: "Unknown"}
    cells = defaultdict(list)
    for row in rows:
        kept = (row[3].replace(day=1), regions[row[1]], "Toys" if row[2] == 1 else "Uncategorized")
        for mask in range(8):
            cells[tuple(None if mask >> i & 1 else v for i, v in enumerate(kept))].append(row)
    expected = {k: (len(v), len({r[0] for r in v} - {None}), sum(1.0 if r[4] is None else r[4] for r in v))
                for k, v in cells.items()}
    found = insights.revenue_cube(sales, products).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)
    assert insights.revenue_cube(sales.limit(0), products).count() == 0


def test_forecast_follows_season_weekday_and_growth(spark):
    """Demand that doubles on Sundays, grows by half each year and peaks in November."""
    last, rows = D(2026, 11, 30), []
    for back in range(760):
        day = last - dt.timedelta(days=back)
        level = 10 * (2 if day.weekday() == 6 else 1) * (1.5 if day > D(2025, 11, 30) else 1) \
            * (3 if day.month == 11 else 1)
        rows += [(day, "a", int(2 * level)), (day, "b", int(level))]
    demand = spark.createDataFrame(rows + [(last, "new", 4)], "day date, category string, orders long")
    found = forecast.tested_forecast(demand, last).collect()
    assert len(found) == 2 * 56 and {r.category for r in found} == {"a", "b"}
    past = [r for r in found if r.actual_orders is not None]
    assert len(past) == 56 and all(r.day <= last for r in past)
    assert sum(abs(r.actual_orders - r.forecast_orders) for r in past) < 0.1 * sum(r.actual_orders for r in past)
    changed = demand.where(demand.day < D(2026, 11, 3))
    again = {(r.day, r.category): r.forecast_orders for r in forecast.tested_forecast(changed, last).collect()}
    assert all(again[r.day, r.category] == r.forecast_orders for r in past)
    few = spark.createDataFrame([(D(2026, 10, 1), "a", 3)], demand.schema)
    assert all(r.forecast_orders >= 0 for r in forecast.tested_forecast(few, last).collect())
    assert forecast.tested_forecast(demand.limit(0), last).count() == 0
