"""Costs, stock and demand over time against plain loops over all rows."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from profitmart import jobs
from profitmart.operators import demand_levels
from test_movements import FIRST, LAST, close, in_year, is_sale, tables  # noqa: F401

DAY = dt.timedelta(days=1)
RECENT = dt.date(2016, 12, 4)


def catalog_means(read):
    prices = defaultdict(list)
    for row in read("price_catalog"):
        if row["Brand"] is not None and row["PurchasePrice"] is not None:
            prices[row["Brand"]].append(row["PurchasePrice"])
    return {brand: sum(p) / len(p) for brand, p in prices.items()}


def average(lots):
    return sum((price or 0) * units for price, units in lots) / sum(units for _, units in lots)


def test_profit_at_daily_cost(spark, tables):
    path, read = tables
    lots, listed = defaultdict(list), catalog_means(read)
    for row in read("purchase_lines"):
        if row["InventoryId"] is not None and (row["Quantity"] or 0) > 0 and row["ReceivingDate"]:
            lots[row["InventoryId"].strip()].append((row["ReceivingDate"], row["PurchasePrice"], row["Quantity"]))
    want = Counter()
    for row in read("store_sales"):
        item, day = row["InventoryId"] and row["InventoryId"].strip(), row["SalesDate"]
        known = [(price, units) for at, price, units in lots.get(item, ()) if day and at <= day]
        cost, source = (average(known), "purchases_avg") if known else (listed.get(row["Brand"]), "catalog_brand")
        source = None if item is None else source if cost is not None else "missing"
        cost = None if item is None else cost
        net = None if None in (row["SalesDollars"], row["ExciseTax"]) else row["SalesDollars"] - row["ExciseTax"]
        profit = None if None in (net, cost, row["SalesQuantity"]) else net - cost * row["SalesQuantity"]
        want[(item, row["Store"], row["Brand"], day, row["SalesQuantity"], source, *(x if x is None else round(x, 3) for x in (cost, net, profit)))] += 1
    got = jobs.profit_at_daily_cost(spark, path).collect()
    have = Counter(
        (r.InventoryId, r.Store, r.Brand, r.SalesDate, r.SalesQuantity, r.cost_source, *(x if x is None else round(x, 3) for x in (r.cost_unit, r.revenue_net, r.profit_net)))
        for r in got
    )
    # Values that lie between two roundings may fall on either side.
    assert sum(want.values()) == len(got) and sum((want - have).values()) <= len(got) // 500


def test_month_close_restatement(spark, tables):
    path, read = tables
    sales, purchases, listed = read("store_sales"), read("purchase_lines"), catalog_means(read)

    def totals(month, cut):
        lots, products = defaultdict(list), defaultdict(set)
        for row in purchases:
            if row["InventoryId"] is not None and (row["Quantity"] or 0) > 0 and row["ArrivedAt"] < cut:
                lots[row["InventoryId"].strip()].append((row["PurchasePrice"], row["Quantity"]))
        lines = [row for row in sales if row["ArrivedAt"] < cut and row["InventoryId"] is not None]
        for row in lines:
            products[row["InventoryId"].strip()].add(row["Brand"])
        revenue = profit = late = 0.0
        for row in lines:
            if not is_sale(row) or row["SalesDate"].month != month:
                continue
            item = row["InventoryId"].strip()
            for brand in products[item]:
                cost = average(lots[item]) if item in lots else listed.get(brand)
                if cost is not None and None not in (row["SalesDollars"], row["ExciseTax"]):
                    net = row["SalesDollars"] - row["ExciseTax"]
                    revenue += net
                    if row["SalesQuantity"] is not None:
                        profit += net - cost * row["SalesQuantity"]
                        late += (net - cost * row["SalesQuantity"]) * (row["ArrivedAt"] >= closes[month])
        return revenue, profit, late

    closes = {m: dt.datetime(2016 + m // 12, m % 12 + 1, 1) for m in range(1, 13)}
    got = {r.month: r for r in jobs.month_close_restatement(spark, path).collect()}
    assert sorted(got) == list(range(1, 13))
    for month in (1, 6, 12):
        then, now = totals(month, closes[month]), totals(month, dt.datetime(2100, 1, 1))
        row = got[month]
        pairs = zip((*then[:2], *now), (row.revenue_reported, row.profit_reported, row.revenue_current, row.profit_current, row.profit_late))
        assert all(abs(a - b) <= 1e-2 + 1e-6 * abs(a) for a, b in pairs)
        assert row.late_lines == sum(in_year(r["SalesDate"]) and r["SalesDate"].month == month and r["ArrivedAt"] >= closes[month] for r in sales)


def test_stockouts_during_orders(spark, tables):
    path, read = tables
    moves, start = defaultdict(Counter), {}
    for row in read("opening_stock"):
        if row["InventoryId"] is not None:
            start[row["InventoryId"].strip()] = FIRST
            moves[row["InventoryId"].strip()][FIRST] += row["onHand"] or 0
    received, ordered = {}, {}
    for row in read("purchase_lines"):
        if row["InventoryId"] is not None and (row["Quantity"] or 0) > 0 and row["ReceivingDate"]:
            item = row["InventoryId"].strip()
            received[item, row["PONumber"]] = min(row["ReceivingDate"], received.get((item, row["PONumber"]), dt.date.max))
            if in_year(row["ReceivingDate"]):
                moves[item][row["ReceivingDate"]] += row["Quantity"]
    for row in read("store_sales"):
        if row["InventoryId"] is not None and row["SalesQuantity"] is not None and in_year(row["SalesDate"]):
            moves[row["InventoryId"].strip()][row["SalesDate"]] -= row["SalesQuantity"]
    for row in read("order_lines"):
        if None not in (row["InventoryId"], row["PONumber"], row["PODate"]) and (row["OrderedQuantity"] or 0) > 0:
            key = row["InventoryId"].strip(), row["PONumber"]
            ordered[key] = min(row["PODate"], ordered.get(key, dt.date.max))
    of_item = defaultdict(list)
    for (item, order), day in ordered.items():
        of_item[item].append((order, day, received.get((item, order))))
    want = {}
    for item, by_day in moves.items():
        stock, out, day = 0, [], start.get(item, min(by_day))
        while day <= LAST:
            stock += by_day[day]
            if stock <= 0 and out and out[-1][1] == day - DAY:
                out[-1][1] = day
            elif stock <= 0:
                out.append([day, day])
            day += DAY
        for (a, b), (order, since, until) in itertools.product(out, of_item[item]):
            days = (min(b, until - DAY if until else LAST) - max(a, since)).days + 1
            if days > 0:
                want[item, a, order] = (b, since, until, days)
    got = jobs.stockouts_during_orders(spark, path).collect()
    assert len(got) == len(want)
    assert {(r.InventoryId, r.out_from, r.PONumber): (r.out_to, r.ordered_on, r.received_on, r.overlap_days) for r in got} == want


def stock_and_sales(read):
    stock, sold = Counter(), Counter()
    rows = read("closing_stock")
    for row in rows:
        if None not in (row["Store"], row["Brand"]):
            stock[row["Store"], row["Brand"]] += row["onHand"] or 0
    stores = {row["Store"] for row in rows} - {None}
    for row in read("store_sales"):
        if row["Store"] in stores and row["Brand"] is not None and row["SalesDate"] and RECENT <= row["SalesDate"] <= LAST:
            sold[row["Store"], row["Brand"]] += row["SalesQuantity"] or 0
    return stock, sold


def test_stock_transfer_plan(spark, tables):
    path, read = tables
    stock, sold = stock_and_sales(read)
    gives, takes = defaultdict(list), defaultdict(list)
    for store, brand in {*stock, *sold}:
        left = max(stock[store, brand], 0) - max(sold[store, brand], 0)
        if left:
            (gives if left > 0 else takes)[brand].append((-abs(left), store))
    want = Counter()
    for brand in gives:
        lines = [[store for n, store in sorted(side[brand]) for _ in range(-n)] for side in (gives, takes)]
        want.update((brand, a, b) for a, b in zip(*lines))
    got = jobs.stock_transfer_plan(spark, path).collect()
    assert len(got) == len(want) and {(r.Brand, r.from_store, r.to_store): r.units for r in got} == dict(want)


def test_purchase_plan(spark, tables):
    path, read = tables
    stock, sold = stock_and_sales(read)
    distinct = lambda name: [dict(x) for x in {tuple(row.items()) for row in read(name)}]
    open_, received, leads, vendors = Counter(), Counter(), defaultdict(list), {}
    for row in distinct("purchase_lines"):
        if (row["Quantity"] or 0) > 0 and row["ReceivingDate"] and row["ReceivingDate"] <= LAST:
            received[row["PONumber"], row["Store"], row["Brand"]] += row["Quantity"]
    for row in distinct("order_lines"):
        if row["PONumber"] is not None and row["PODate"] and RECENT <= row["PODate"] <= LAST:
            open_[row["PONumber"], row["Store"], row["Brand"]] += row["OrderedQuantity"] or 0
    due = Counter()
    for key, units in open_.items():
        due[key[1:]] += max(units - received[key], 0)
    for row in read("purchase_lines"):
        if None not in (row["VendorNumber"], row["PODate"], row["ReceivingDate"]):
            leads[row["VendorNumber"]].append((row["ReceivingDate"] - row["PODate"]).days)
    for row in read("price_catalog"):
        if None not in (row["Brand"], row["VendorNumber"]):
            vendors[row["Brand"]] = min(row["VendorNumber"], vendors.get(row["Brand"], row["VendorNumber"]))
    listed, want = catalog_means(read), {}
    for key in {*stock, *sold}:
        lead = leads.get(vendors.get(key[1]))
        lead = max(-(-sum(lead) // len(lead)), 0) if lead else 0
        units = -int(-Fraction(sold[key] * (lead + 28), 28) // 1) - stock[key] - due[key]
        if units >= 1:
            want[key] = (vendors.get(key[1]), sold[key], stock[key], due[key], lead, units)
    got = {(r.Store, r.Brand): r for r in jobs.purchase_plan(spark, path).collect()}
    assert {key: tuple(r)[2:8] for key, r in got.items()} == want
    assert all(close(r.order_cost, listed[r.Brand] * r.order_units if r.Brand in listed else None) for r in got.values())


def test_best_cuts_equal_trying_all(monkeypatch):
    monkeypatch.setattr(demand_levels, "LEAST_DAYS", 3)
    monkeypatch.setattr(demand_levels, "CUT_PRICE", 2)
    random = np.random.default_rng(5)
    for _ in range(60):
        n = int(random.integers(3, 15))
        units = random.integers(0, 3, n) + 4 * (np.arange(n) > n // 2) * int(random.integers(0, 2))
        spread = sum((Fraction(int(u)) - Fraction(int(units.sum()), n)) ** 2 for u in units) / n

        def price(cuts):
            edges = [0, *cuts, n]
            levels = [[Fraction(int(u)) for u in units[a:b]] for a, b in zip(edges, edges[1:])]
            return sum(sum(x * x for x in level) - sum(level) ** 2 / len(level) for level in levels) + 2 * spread * len(cuts)

        every = [
            cuts
            for size in range(n // 3)
            for cuts in itertools.combinations(range(3, n - 2), size)
            if all(b - a >= 3 for a, b in zip((0, *cuts), (*cuts, n)))
        ]
        assert tuple(demand_levels.best_cuts(units)) == min(every, key=lambda cuts: (price(cuts), len(cuts), cuts))


def test_product_demand_levels(spark, tables):
    path, read = tables
    totals = Counter()
    for row in read("store_sales"):
        if row["Brand"] is not None and in_year(row["SalesDate"]):
            totals[row["Brand"]] += row["SalesQuantity"] or 0
    levels = defaultdict(list)
    for row in jobs.product_demand_levels(spark, path).orderBy("Brand", "from_date").collect():
        levels[row.Brand].append(row)
    assert set(levels) == set(totals)
    for brand, rows in levels.items():
        assert rows[0].from_date == FIRST and rows[-1].to_date == LAST
        assert all(a.to_date + DAY == b.from_date for a, b in zip(rows, rows[1:]))
        assert all((r.to_date - r.from_date).days >= 27 for r in rows)
        assert close(sum(r.units_per_day * ((r.to_date - r.from_date).days + 1) for r in rows), totals[brand])
