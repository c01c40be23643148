"""Cases in which rows could be lost, misread or stop a whole batch."""

from __future__ import annotations

import datetime
from decimal import Decimal

from kassa.operators.fx import usd_rate
from kassa.operators.sales import price_sales
from kassa.sources import schemas as S
from kassa.sources.store import publish, read_published
from kassa.sources.workspace import job_folder
from kassa.streaming.batches import batch_folder, read_batches
from pyspark.sql import types as T


def test_feed_must_be_one_json_array(spark):
    good = '[{"Ccy":"USD","Rate":"12654"}]'
    rows = [good, "\n" + good, good + " x", good + " []", f"{good},{good}", '{"Ccy":"USD","Rate":"1"}', None]
    feeds = spark.createDataFrame([(i, row) for i, row in enumerate(rows)], "n int, payload string")
    assert [r.usd_rate for r in usd_rate(feeds).orderBy("n").collect()] == [12650, 12650] + [None] * 5


def test_half_written_attempt_is_not_read(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType())])
    whole, part = sorted(batch_folder(str(tmp_path), "t", 0) for _ in range(2))[::-1]
    spark.range(5).write.parquet(whole)
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(part)
    assert read_batches(spark, str(tmp_path), "t", schema).count() == 5


def test_one_huge_basket_does_not_stop_the_others(spark):
    item = "array<struct<product_id: string, quantity: int, sale_price: decimal(19,6)>>"
    rows = [("a", [("p", 2_000_000_000, Decimal("9999999999"))]), ("b", [("p", 2, Decimal("1.5"))])]
    found = {r.request_id: r for r in price_sales(spark.createDataFrame(rows, f"request_id string, items {item}")).collect()}
    assert not found["a"].accepted and found["b"].total_sale_price == 3


def test_company_ids_of_digits_stay_strings(spark, tmp_path):
    schema = S.STORE_SCHEMAS["cash_flow"]
    row = {f.name: {"amount": Decimal(5), "company_id": "0017"}.get(
        f.name, datetime.datetime(2025, 1, 1) if isinstance(f.dataType, T.TimestampNTZType) else "x") for f in schema}
    folder = publish(spark, str(tmp_path), {"cash_flow": spark.createDataFrame([tuple(row.values())], schema)})
    assert [r.company_id for r in read_published(spark, f"{folder}/cash_flow", schema).collect()] == ["0017"]


def test_refreshed_export_gets_a_new_folder(spark, tmp_path):
    (tmp_path / "a.parquet").write_bytes(b"1")
    before = job_folder(spark, "x", str(tmp_path)), job_folder(spark, "x", str(tmp_path), grows=True)
    assert before[0] == job_folder(spark, "x", str(tmp_path))
    (tmp_path / "a.parquet").write_bytes(b"22")
    assert before[0] != job_folder(spark, "x", str(tmp_path))
    assert before[1] == job_folder(spark, "x", str(tmp_path), grows=True)
