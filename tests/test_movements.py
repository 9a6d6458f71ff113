"""Stock, fill-rate and price-change reports against day-by-day and unit-by-unit calculations."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from profitmart import jobs

FIRST, LAST = dt.date(2016, 1, 1), dt.date(2016, 12, 31)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    path = f"{data_root}/{request.param}"
    return path, lambda name: [row.asDict() for row in spark.read.parquet(f"{path}/{name}.parquet").collect()]


def in_year(day) -> bool:
    return day is not None and FIRST <= day <= LAST


def close(a, b) -> bool:
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-3))


def is_sale(row) -> bool:
    """A line in the year that is known not to have a zero price by mistake."""
    price, units = row["SalesPrice"], row["SalesQuantity"]
    zero = False if (price is not None and price != 0) or (units is not None and units <= 0) else None if None in (price, units) else True
    return in_year(row["SalesDate"]) and zero is False


def net(row) -> float:
    return 0.0 if None in (row["SalesDollars"], row["ExciseTax"]) else row["SalesDollars"] - row["ExciseTax"]


def test_stockout_days(spark, tables):
    path, read = tables
    moves, start = defaultdict(Counter), {}
    for row in read("opening_stock"):
        if row["InventoryId"] is not None:
            item = row["InventoryId"].strip()
            start[item] = FIRST
            moves[item][FIRST] += row["onHand"] or 0
    for name, day, units, sign in (("purchase_lines", "ReceivingDate", "Quantity", 1), ("store_sales", "SalesDate", "SalesQuantity", -1)):
        for row in read(name):
            if row["InventoryId"] is not None and in_year(row[day]) and row[units] is not None and (sign < 0 or row[units] > 0):
                item = row["InventoryId"].strip()
                moves[item][row[day]] += sign * row[units]
    got = {r.InventoryId: tuple(r)[1:] for r in jobs.stockout_days_by_item(spark, path).collect()}
    assert set(got) == set(moves)
    for item, by_day in moves.items():
        day, stock, out, run, longest, first, tracked = start.get(item, min(by_day)), 0, 0, 0, 0, None, 0
        while day <= LAST:
            stock += by_day[day]
            tracked += 1
            run = run + 1 if stock <= 0 else 0
            out, longest, first = out + (stock <= 0), max(longest, run), first or (day if stock <= 0 else None)
            day += dt.timedelta(days=1)
        assert got[item] == (tracked, out, longest, first, stock), item


def test_fifo_profit(spark, tables):
    path, read = tables
    lists = defaultdict(list)
    for row in read("price_catalog"):
        if row["PurchasePrice"] is not None:
            lists[row["Brand"]].append(row["PurchasePrice"])
    supply, sold, revenue = defaultdict(list), Counter(), Counter()
    for row in read("opening_stock"):
        costs = lists.get(row["Brand"]) if row["Brand"] is not None else None
        if row["InventoryId"] is not None and (row["onHand"] or 0) > 0 and costs:
            supply[row["InventoryId"].strip()].append((dt.date.min, sum(costs) / len(costs), row["onHand"]))
    for row in read("purchase_lines"):
        if row["InventoryId"] is not None and (row["Quantity"] or 0) > 0 and in_year(row["ReceivingDate"]) and row["PurchasePrice"] is not None:
            supply[row["InventoryId"].strip()].append((row["ReceivingDate"], row["PurchasePrice"], row["Quantity"]))
    for row in read("store_sales"):
        if row["InventoryId"] is not None and is_sale(row):
            item = row["InventoryId"].strip()
            sold[item] += row["SalesQuantity"] or 0
            revenue[item] += net(row)
    got = {r.InventoryId: r for r in jobs.fifo_profit_by_item(spark, path).collect()}
    assert set(got) == set(sold)
    for item, units in sold.items():
        left, cost = max(units, 0), 0.0
        for _, price, there in sorted(supply[item]):
            used = min(left, there)
            left, cost = left - used, cost + used * price
        row = got[item]
        assert (row.units_sold, row.uncosted_units) == (units, left), item
        assert close(row.fifo_cost, cost) and close(row.revenue_net, revenue[item])
        assert close(row.profit_fifo, None if left else revenue[item] - cost)


def test_vendor_fill_rate(spark, tables):
    path, read = tables
    orders, received = defaultdict(list), defaultdict(list)
    for row in {tuple(r.items()) for r in read("order_lines")}:
        orders[dict(row)["PONumber"]].append(dict(row))
    for row in {tuple(r.items()) for r in read("purchase_lines")}:
        if (dict(row)["Quantity"] or 0) > 0:
            received[dict(row)["PONumber"]].append(dict(row))
    want, by_vendor = {}, defaultdict(lambda: [0, 0])
    for order, lines in orders.items():
        if order is None:
            continue
        vendor = min((r["VendorNumber"] for r in lines if r["VendorNumber"] is not None), default=None)
        ordered = sum(r["OrderedQuantity"] or 0 for r in lines)
        got = sum(r["Quantity"] for r in received[order])
        days = {r["ReceivingDate"] for r in received[order]} - {None}
        want[order] = (vendor, ordered, got, len(days), got / ordered if ordered > 0 else None)
        by_vendor[vendor][0] += got
        by_vendor[vendor][1] += ordered
    rows = jobs.vendor_fill_rate(spark, path).collect()
    assert len(rows) == len(want) > 0
    for row in rows:
        got, ordered = by_vendor[row.VendorNumber]
        assert tuple(row)[1:6] == want[row.PONumber]
        assert close(row.vendor_fill_rate, got / ordered if ordered > 0 and row.VendorNumber is not None else None)


def test_price_change_impact(spark, tables):
    path, read = tables
    lines = defaultdict(list)
    for row in read("store_sales"):
        if row["Brand"] is not None and is_sale(row):
            lines[row["Brand"]].append(row)
    want = {}
    for brand, own in lines.items():
        prices = defaultdict(Counter)
        for row in own:
            if (row["SalesPrice"] or 0) > 0 and (row["SalesQuantity"] or 0) > 0:
                prices[row["SalesDate"]][row["SalesPrice"]] += 1
        shelf = [(day, max((n, price) for price, n in prices[day].items())[1]) for day in sorted(prices)]
        changes = [(day, old, new) for (_, old), (day, new) in zip(shelf, shelf[1:]) if old != new]
        edges = [FIRST, *(day for day, _, _ in changes), LAST + dt.timedelta(days=1)]
        for k, (day, old, new) in enumerate(changes):
            for row in own:
                side = 0 if edges[k] <= row["SalesDate"] < day else 1 if day <= row["SalesDate"] < edges[k + 2] else None
                if side is not None:
                    sums = want.setdefault((brand, day, row["SalesDate"].month), [old, new, 0, 0.0, 0, 0.0])
                    sums[2 + 2 * side] += row["SalesQuantity"] or 0
                    sums[3 + 2 * side] += net(row)
    rows = jobs.price_change_impact(spark, path).collect()
    assert len(rows) == len(want) > 0
    for row in rows:
        old, new, units_before, before, units_after, after = want[row.Brand, row.change_date, row.month]
        assert (row.old_price, row.new_price, row.units_before, row.units_after) == (old, new, units_before, units_after)
        assert close(row.revenue_before, before) and close(row.revenue_after, after) and row.year == 2016
