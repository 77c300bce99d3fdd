"""Small hand-built tables with known answers.

All rows here are made up for the test: one household's week across New
Year (with a refund, a same-day tie and a receipt without lines) and planned
baskets of one household on the same day.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from tillroll.plans.features import receipt_features_frame
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Tables

D = Decimal
TS = dt.datetime(2021, 1, 10, 12, 0)


def _tables(spark, **rows):
    root = tempfile.mkdtemp(prefix="tillroll-handmade-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return Tables(spark, root)


def _receipt(rid, day, total, hh=1, venue=1, items=1):
    return (rid, hh, "n", "t", "b", venue, items, D(total), day, "0 days 10:00:00", TS)


def _item(iid, rid, name, price):
    return (iid, rid, name, D(price), None, 1, TS)


RULES = [("bread", ["bread"], ["garlic"], [], [], True)] + [
    (c, [], [], [], [], True) for c in ("cooked_meats", "raw_meats", "snacks", "drinks", "vegetables", "fruit",
                                         "cooking_base", "dairy_produce", "seasoning", "breakfast", "education",
                                         "cosmetics_and_selfcare", "house_and_kitchen")]
VENUES = [(1, "Corner Shop")]


def test_new_year_week(spark):
    t = _tables(
        spark,
        receipts=[_receipt(1, dt.date(2020, 12, 31), "5.00", items=2), _receipt(2, dt.date(2021, 1, 2), "4.00"),
                  _receipt(3, dt.date(2021, 1, 2), "1.00", items=0), _receipt(4, dt.date(2021, 1, 3), "-2.00"),
                  _receipt(5, dt.date(2021, 1, 4), "1.50")],
        receipt_items=[_item(10, 1, "Rye BREAD", "2.00"), _item(11, 1, "Milk", "3.00"),
                       _item(12, 2, "Garlic bread", "4.00"), _item(13, 4, "Rye bread", "-2.00"),
                       _item(14, 5, "Flatbread", "1.50")],
        venue_details=VENUES, category_rules=RULES)
    got = {r["receipt_id"]: r for r in receipt_features_frame(t).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    want = {1: ("2020_53", 0, 3, 0.5, 1, 1, D("2.00")), 2: ("2020_53", 2, 3, 0.4, 0, 1, D("0")),
            3: ("2020_53", 0, 3, 0.1, 0, 1, D("0")), 5: ("2021_1", 2, 1, 1.0, 1, 1, D("1.50"))}
    for rid, (week, gap, trips, share, bread, bread_wk, bread_exp_wk) in want.items():
        r = got[rid]
        assert (r["week"], r["date_diff"], r["nbr_trips_per_wk"]) == (week, gap, trips)
        assert r["total_exp_wk_perc"] == pytest.approx(share)
        assert (r["bread"], r["bread_wk"], r["bread_exp_wk"]) == (bread, bread_wk, bread_exp_wk)


def _basket(bid, hh, day, items, submitted=TS):
    return (bid, hh, 1, len(items or []), D("9.99"), day, "10:00:00", "Card", "Pin", items, submitted)
