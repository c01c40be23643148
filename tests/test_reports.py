"""Reports over the hand-computed shop in ``shop.py``."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kassa.operators import audit, catalog, documents, fx, reports
from shop import build, rows

JAN = ("2025-01-01 00:00:00", "2025-01-31 00:00:00")


@pytest.fixture(scope="module")
def store(spark):
    return build(spark)


def test_total_income(store):
    got = rows(reports.total_income(store, *JAN, company_id="co1", branch_id="br1"),
               "payment_method", "total_price")
    assert got == [("usd", D("31.00")), ("uzs", D("40000.00"))]


def test_end_bound_is_a_moment_not_a_day(store):
    got = rows(reports.total_income(store, JAN[0], "2025-01-07 00:00:00", branch_id="br1"),
               "payment_method", "total_price")
    assert got == [("usd", D("31.00")), ("uzs", D("30000.00"))]


def test_sale_list_compares_whole_days(store):
    got = documents.list_sales(store, start="2025-01-01", end="2025-01-07", limit=10, page=1)
    assert [r["id"] for r in got.orderBy("position").collect()] == ["s3", "s2", "s1"]


def test_expense_and_purchased_value(store):
    want = [("usd", D("60.00")), ("uzs", D("40000.00"))]
    assert rows(reports.total_expense(store, *JAN), "payment_method", "total_price") == want
    assert rows(reports.purchased_value(store, *JAN), "payment_method", "total_price") == want


def test_net_profit(store):
    got = rows(reports.net_profit(store, *JAN, branch_id="br1"), "payment_method", "total_price")
    assert got == [("usd", D("-29.00")), ("uzs", D("0.00"))]


def test_branch_income_with_company_total(store):
    got = rows(reports.branch_income(store, *JAN), "branch_id", "payment_method", "total_price",
               "grand_total")
    assert got == [("br1", "usd", D("31.00"), D("40731.00")), ("br1", "uzs", D("40000.00"), D("40731.00")),
                   ("br2", "card", D("700.00"), D("40731.00"))]


def test_inventory_value(store):
    got = rows(reports.inventory_value(store, *JAN), "branch_id", "total_price")
    assert ("br1", D("100062.00")) in got


def test_sold_value_reads_lines(store):
    got = rows(reports.sold_value(store, *JAN), "payment_method", "total_price")
    assert got == [("usd", D("31.00")), ("uzs", D("40000.00"))]


def test_sale_statistics_by_month(store):
    got = rows(reports.sale_statistics(store, "month", *JAN), "bucket_date", "payment_method",
               "total_price", "grand_total")
    assert [(m, t, g) for _, m, t, g in got] == [
        ("card", D("500.00"), D("40531.00")), ("usd", D("31.00"), D("40531.00")),
        ("uzs", D("40000.00"), D("40531.00"))]
    assert {str(d) for d, *_ in got} == {"2025-01-01"}


@pytest.mark.parametrize("period,first", [
    ("week", "2025-01-06"), ("hour", "2025-01-06"), ("quarter", "2025-01-01"),
    ("decade", "2020-01-01"), ("century", "2001-01-01"), ("millennium", "2001-01-01"),
])
def test_period_buckets(store, period, first):
    got = reports.sale_statistics(store, period, *JAN).where(F.col("payment_method") == "uzs")
    assert min(str(r["bucket_date"]) for r in got.collect()) == first


def test_unknown_period_is_refused(store):
    with pytest.raises(ValueError):
        reports.sale_statistics(store, "fortnight", *JAN)


def test_sales_by_weekday(store):
    got = rows(reports.sales_by_weekday(store, *JAN), "position", "day", "product_name",
               "total_quantity")
    assert got == [(1, "Monday   ", "Green Tea", 12), (2, "Tuesday  ", "Kettle", 2),
                   (3, "Tuesday  ", "Green Tea", 1)]


def test_top_clients(store):
    got = rows(reports.top_clients(store), "position", "client_id", "total_value")
    assert got == [(1, "c1", D("30531.00")), (2, "c2", D("10000.00"))]


def test_client_dashboard(store):
    r = reports.client_dashboard(store, client_id="c1").collect()[0]
    assert (r["visit_count"], r["total_purchase_sum"], r["top_transaction"]) == (3, D("30531.00"), D("30000.00"))
    assert round(r["average_receipt"]) == 10177
    assert r["average_product_count"] == 7.0


def test_product_dashboard(store):
    got = {r["target"]: r for r in reports.product_dashboard(store, 12850, ["UZS", "usd"],
                                                             branch_id="br1").collect()}
    assert (got["UZS"]["product_items"], got["UZS"]["product_units"]) == (3, 14)
    assert (got["UZS"]["amount_delivery_price"], got["UZS"]["amount_sale_price"]) == (
        D("594000.00"), D("896700.00"))
    assert (got["USD"]["amount_delivery_price"], got["USD"]["amount_sale_price"]) == (
        D("46.23"), D("69.78"))


def test_product_dashboard_refuses_other_targets(store):
    with pytest.raises(ValueError):
        reports.product_dashboard(store, 12850, ["EUR"])


def test_stock_by_currency_keeps_raw_formats(store):
    got = rows(reports.stock_by_currency(store, branch_id="br1"), "currency", "product_items",
               "product_units")
    assert got == [("USD", 3, 14), ("pcs", 3, 14), ("uzs", 3, 14)]


def test_document_total_mismatch_finds_sale_without_lines(store):
    assert [r["sale_id"] for r in audit.document_total_mismatch(store).collect()] == ["s4"]


def test_list_products_low_stock(store):
    page = catalog.list_products(store, low_stock=4, limit=10, page=1, branch_id="br1")
    assert [r["id"] for r in page.orderBy("position").collect()] == ["p3", "p2"]
    assert {r["total_matches"] for r in page.collect()} == {2}


def test_usd_rate_from_feed(spark):
    # Payloads are made up for the test, in the shape the rate service uses.
    feeds = spark.createDataFrame([
        ("2025-01-01", '[{"Ccy":"EUR","Rate":"13400.10"},{"Ccy":"USD","Rate":"12845.00"}]'),
        ("2025-01-02", '[{"Ccy":"usd","Rate":"1"},{"Ccy":"USD","Rate":"12855"},{"Ccy":"USD","Rate":"9"}]'),
        ("2025-01-03", '[{"Ccy":"USD","Rate":"12 845,00"}]'),
        ("2025-01-04", '[{"Ccy":"USD","Rate":"0"}]'),
        ("2025-01-05", '[]'),
        ("2025-01-06", '[{"Ccy":"USD","Rate":"128'),
        ("2025-01-07", None),
        ("2025-01-08", '{"Ccy":"USD","Rate":"12845"}'),
    ], "d string, payload string").select(F.col("d").cast("date").alias("feed_date"), "payload")
    got = [(str(r["feed_date"]), r["ok"], r["usd_rate"]) for r in fx.usd_rate(feeds).orderBy("feed_date").collect()]
    assert got == [("2025-01-01", True, 12850), ("2025-01-02", True, 12860),
                   ("2025-01-03", False, None), ("2025-01-04", False, None),
                   ("2025-01-05", False, None), ("2025-01-06", False, None),
                   ("2025-01-07", False, None), ("2025-01-08", False, None)]
    daily = fx.daily_usd_rate(feeds).orderBy("day").collect()
    assert [(str(r["day"]), r["usd_rate"], r["fresh"]) for r in daily] == [
        ("2025-01-01", 12850, True), ("2025-01-02", 12860, True)] + [
        (f"2025-01-0{d}", 12860, False) for d in range(3, 9)]


def test_client_debts_sum_what_is_still_owed(spark, store):
    from kassa.sources import schemas as S
    from shop import t
    # A made-up credit sale: 500.00 of 800.00 still owed.
    credit = spark.createDataFrame(
        [("s9", "c1", "u1", D("800.00"), True, D("300.00"), "uzs", "br1", "co1", t(9, 9))], S.SALES)
    got = reports.client_debts(store.replace(sales=store.sales.unionByName(credit))).collect()
    assert [(r["client_id"], r["debt_sales"], r["outstanding"], r["oldest_unpaid_at"]) for r in got] == [
        ("c1", 1, D("500.00"), t(9, 9))]


def test_dead_stock_lists_unsold_products_with_stock(store):
    got = rows(reports.dead_stock(store, "2025-01-07 00:00:00", branch_id="br1"), "product_id",
               "total_count", "stock_cost")
    # p1 sold on the 7th; p2 last sold at midnight on the 7th (not before it); p3 has no stock.
    assert got == []
    got = rows(reports.dead_stock(store, "2025-01-08 00:00:00", branch_id="br1"), "product_id",
               "stock_cost")
    assert got == [("p1", D("80000.00")), ("p2", D("40.00"))]


def test_named_empty_tenant_and_client_give_zeros(store):
    inv = reports.inventory_value(store, "2025-01-01 00:00:00", "2025-01-31 00:00:00",
                                  company_id="co1", branch_id="br-empty").collect()
    assert [(r["branch_id"], r["payment_method"], r["total_price"]) for r in inv] == [
        ("br-empty", "N/A", D("0.00"))]
    dash = reports.client_dashboard(store, company_id="co1", branch_id="br1", client_id="nobody").collect()
    assert [(r["visit_count"], r["total_purchase_sum"], r["average_product_count"]) for r in dash] == [
        (0, D("0.00"), 0.0)]
    fx_dash = reports.product_dashboard(store, 12850, ["USD", "UZS"], company_id="co1",
                                        branch_id="br-empty").collect()
    assert sorted((r["target"], r["product_items"], r["amount_sale_price"]) for r in fx_dash) == [
        ("USD", 0, D("0.00")), ("UZS", 0, D("0.00"))]


def test_match_counts_survive_a_page_past_the_end(store):
    page = catalog.list_products(store, low_stock=4, limit=10, page=5, branch_id="br1")
    assert page.count() == 0
    counts = catalog.list_products(store, low_stock=4, branch_id="br1", counts_only=True).collect()
    assert [(r["branch_id"], r["total_matches"]) for r in counts] == [("br1", 2)]
    sales_counts = documents.list_sales(store, start="2025-01-01", end="2025-01-07", counts_only=True)
    assert [r["total_matches"] for r in sales_counts.collect()] == [3]


def test_bought_together(spark, store):
    sales = spark.createDataFrame([("s1", "co1"), ("s2", "co1"), ("s3", "co1"), ("s4", "co2"), ("s5", "co1")],
                                  "id string, company_id string")
    lines = spark.createDataFrame(
        [("s1", "tea", 1), ("s1", "cup", 2), ("s1", "cup", 1), ("s2", "cup", 1), ("s2", "tea", 5), ("s3", "tea", 1),
         ("s3", "cup", 0), ("s4", "tea", 1), ("s5", "cup", -1), ("gone", "tea", 1), ("gone", "cup", 1)],
        "sale_id string, product_id string, quantity int")
    got = reports.bought_together(store.replace(sales=sales, sales_items=lines)).collect()
    assert [tuple(r) for r in got] == [("co1", "cup", "tea", 2, 2, 3, 1.0)]


def test_product_margin_uses_the_cost_at_the_time_of_sale(spark, store):
    from kassa.sources import schemas as S
    from shop import t
    # Made-up purchases: p1 gets dearer at the very moment of s3, p3 is only bought after its sale.
    later = spark.createDataFrame(
        [("b3", "v1", "u1", D("0.00"), "uzs", "", "br1", "co1", t(7, 15)),
         ("b4", "v1", "u1", D("0.00"), "uzs", "", "br1", "co1", t(8, 9))], S.PURCHASES)
    lines = spark.createDataFrame(
        [("pl3", "b3", "p1", 1, D("9000.00"), D("9000.00"), "br1", "co1"),
         ("pl4", "b3", "p1", 1, D("8500.00"), D("8500.00"), "br1", "co1"),
         ("pl5", "b3", "p1", -1, D("9900.00"), D("-9900.00"), "br1", "co1"),
         ("pl6", "b4", "p3", 1, D("700.00"), D("700.00"), "br1", "co1")], S.PURCHASE_ITEMS)
    got = reports.product_margin(store.replace(
        purchases=store.purchases.unionByName(later), purchase_items=store.purchase_items.unionByName(lines)))
    assert rows(got, "product_id", "units", "revenue", "cost", "margin") == [
        ("p1", 3, D("30000.00"), D("25000.00"), D("5000.00")),
        ("p2", 2, D("31.00"), D("20.00"), D("11.00")),
        ("p3", 10, D("10000.00"), D("5000.00"), D("5000.00"))]
