"""Monthly profit: dollar goods, running costs and days without a rate."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from kassa.operators import reports
from kassa.sources import schemas as S
from shop import BR, CO, build, rows, t

SUMS = ("branch_id", "month", "revenue", "goods_cost", "running_costs", "profit")


def feeds(spark, *rates):
    return spark.createDataFrame([(day, f'[{{"Ccy": "USD", "Rate": "{rate}"}}]') for day, rate in rates], S.RATE_FEEDS)


def test_profit_is_in_uzs_after_all_costs(spark):
    """The kettles of 7 January are sold before the first rate, so that one counts."""
    spent = [("x1", "u1", t(9, 9), D(700), "expense", None, "br2", CO, "usd"), ("x2", "u1", t(9, 9), D(50), "expense", "Rent", BR, CO, None),
             ("x3", "u1", None, D(9), "expense", "Rent", BR, CO, None), ("x4", "u1", t(9, 9), D(9), "expense", "Refund for sale ID s9", BR, CO, None)]
    store = build(spark)
    store = store.replace(cash_flow=store.cash_flow.unionByName(spark.createDataFrame(spent, S.CASH_FLOW)))
    found = reports.profit_and_loss(store, feeds(spark, (date(2025, 1, 8), 12000), (date(2025, 1, 9), 13000)))
    january = date(2025, 1, 1)
    assert rows(found, *SUMS) == [
        (BR, january, 40000 + 31 * 12000, 29000 + 20 * 12000, 50, 142950), ("br2", january, 0, 0, 700, -700)]


def test_dollars_need_a_rate(spark):
    with pytest.raises(Exception, match="no exchange rate"):
        reports.profit_and_loss(build(spark), feeds(spark)).collect()
