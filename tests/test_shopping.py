"""Jobs that help a household shop, against DuckDB check queries and plain loops."""

import datetime as dt
from collections import defaultdict

import pytest

from tillroll.plans import check_sql
from tillroll.plans import shopping as sh

from .oracle import assert_matches, duck
from .test_handmade import D, TS, _item, _receipt, _tables

CASES = [
    (sh.fill_item_gaps, "fill_item_gaps", ["item_id"]),
    (sh.price_shopping_lists, "price_shopping_lists", ["basket_id", "venue_id"]),
    (sh.shopping_list_reminders, "shopping_list_reminders", ["basket_id", "product"]),
    (sh.similar_trip_spread, "similar_trip_spread", ["receipt_id"]),
]


def _combined(data_dir: str) -> dict:
    """Each trip's earlier trip that could have taken it in, trip by trip."""
    rows = duck(data_dir, "WITH " + check_sql("shopping_common") + """
        SELECT t.receipt_id, t.household_id, t.week, t.receipt_date, t.venue_id,
               (SELECT list(b.product) FROM bought b WHERE b.receipt_id = t.receipt_id) AS products
        FROM base t ORDER BY t.receipt_date, t.receipt_id""")
    rows = rows.astype(object).where(rows.notna(), None)
    since, kept, into = {}, defaultdict(list), {}
    for r in rows.itertuples():
        for p in r.products if r.products is not None else []:
            since.setdefault((r.venue_id, p), r.receipt_date)
    for r in rows.itertuples():
        products = [] if r.products is None else list(r.products)
        able = lambda o: o.venue_id is not None and all(p is not None and since.get((o.venue_id, p), dt.datetime.max) <= o.receipt_date for p in products)
        found = [o.receipt_id for o in kept[r.household_id, r.week] if products and able(o)]
        into[r.receipt_id] = found[0] if found else None
        if not found:
            kept[r.household_id, r.week].append(r)
    return into


def test_a_week_of_bread_and_fish(spark):
    """Made-up week: Tuesday's bread could have been bought on Monday, Wednesday's fish not."""
    monday = dt.date(2021, 3, 1)
    t = _tables(spark, receipts=[_receipt(1, monday, "1.00", venue=1), _receipt(2, monday + dt.timedelta(1), "1.00", venue=2), _receipt(3, monday + dt.timedelta(2), "5.00", venue=2)],
                receipt_items=[_item(1, 1, "Bread", "1.00"), _item(2, 2, "bread ", "1.00"), _item(3, 3, "Fish", "5.00")])
    got = {r.receipt_id: (r.into_receipt_id, r.trips_needed) for r in sh.combinable_trips(spark, t.data_dir).collect()}
    assert got == {1: (None, 2), 2: (1, 2), 3: (None, 2)}


def test_products_fall_due_by_habit(spark):
    """Made-up purchases on days 1, 5 and 9: due from day 13 to 16, unless the list names the product."""
    day = lambda n: dt.date(2021, 3, n)
    basket = lambda n, items: (n, 1, 1, 1, D("1.00"), day(n), "10:00:00", "Card", "Pin", items, TS)
    t = _tables(spark, receipts=[_receipt(n, day(n), "1.00") for n in (1, 5, 9)], receipt_items=[_item(n, n, "Milk", "1.00") for n in (1, 5, 9)],
                baskets=[basket(n, None) for n in (12, 13, 16, 17)] + [basket(14, [(" MILK", None)])])
    got = sh.shopping_list_reminders(spark, t.data_dir).collect()
    assert sorted((r.basket_id, r.buying_days, r.usual_gap, r.days_since) for r in got) == [(13, 3, 4.0, 4), (16, 3, 4.0, 7)]
