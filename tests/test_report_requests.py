"""Answers to report calls, computed by hand for the small shop."""

from __future__ import annotations

from decimal import Decimal as D

from kassa.operators.report_requests import answer_report_requests
from kassa.sources import schemas as S
from shop import BR, CO, build, t


def answers(spark, *calls, store=None):
    """(request, method, total) for calls of (report, start, end)."""
    rows = [(f"r{n}", report, CO, BR, start, end) for n, (report, start, end) in enumerate(calls)]
    found = answer_report_requests(store or build(spark), spark.createDataFrame(rows, S.REPORT_REQUESTS)).collect()
    return sorted((r.request_id, r.payment_method, r.total_price) for r in found)


def test_each_report_adds_up_its_own_range(spark):
    found = answers(
        spark, ("total_income", t(6, 10), t(7, 0)), ("total_expense", t(5, 8), t(5, 8)), ("net_profit", None, None),
        ("sold_value", t(7, 0), None), ("purchased_value", None, t(5, 8, 59)), ("inventory_value", t(2, 9), t(3, 9)), ("unheard", None, None))
    assert found == [
        ("r0", "usd", D("31.00")), ("r0", "uzs", D("30000.00")), ("r1", "uzs", D("40000.00")),
        ("r2", "usd", D("-29.00")), ("r2", "uzs", D("0.00")), ("r3", "usd", D("31.00")), ("r3", "uzs", D("10000.00")),
        ("r4", "uzs", D("40000.00")), ("r5", "N/A", D("62.00"))]


def test_bounds_are_moments_and_reversed_ranges_are_empty(spark):
    found = answers(
        spark, ("total_income", t(6, 10, 1), t(6, 23)), ("total_income", t(8, 0), t(6, 0)), ("inventory_value", t(8, 0), t(6, 0)),
        ("total_income", t(6, 11), t(7, 15)), ("total_income", t(8, 0), None))
    assert found == [("r2", "N/A", D("0.00")), ("r3", "usd", D("31.00")), ("r3", "uzs", D("10000.00"))]


def test_undated_amounts_count_only_in_open_ranges(spark):
    store = build(spark)
    undated = spark.createDataFrame([("e9", "u1", None, D("5.00"), "income", "manual", BR, CO, None)], S.CASH_FLOW)
    store = store.replace(cash_flow=store.cash_flow.unionByName(undated))
    found = answers(spark, ("total_income", None, None), ("total_income", None, t(31, 0)), ("total_income", t(1, 0), None), store=store)
    assert [row for row in found if row[1] == "uzs"] == [("r0", "uzs", D("40005.00")), ("r1", "uzs", D("40000.00")), ("r2", "uzs", D("40000.00"))]
