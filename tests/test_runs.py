"""Published snapshots, reruns, streaming restarts and plan shape."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kassa.operators import reports, sales
from kassa.plans import changes
from kassa.sources.store import current_snapshot, open_snapshot, open_store, read_raw
from kassa.sources.workspace import job_folder
from kassa.streaming import postings, totals
from shop import data_root


def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_rerun_posts_nothing_twice(spark):
    root = tempfile.mkdtemp(prefix="kassa-rerun-")
    requests = read_raw(spark, small_dir(), "sale_requests")
    columns = ["request_id", "accepted", "sale_id", "total_sale_price", "line_count", "stock_applied"]
    first = changes.run_batch(spark, small_dir(), "post_sales", requests, sales.post_sales, columns,
                              root=root)
    first_rows = sorted(first.collect())
    snapshot = current_snapshot(spark, root)
    again = changes.run_batch(spark, small_dir(), "post_sales", requests, sales.post_sales, columns,
                              root=root)
    assert sorted(again.collect()) == first_rows
    assert current_snapshot(spark, root) == snapshot
    store = open_snapshot(spark, snapshot)
    posted = sum(1 for r in first_rows if r["accepted"])
    raw = open_store(spark, small_dir())
    assert store.sales.count() == raw.sales.count() + posted
    assert store.sales.select("id").distinct().count() == store.sales.count()


def test_stopped_stream_resumes_without_double_counting(spark):
    # Split the ledger into several files so the stream sees many micro-batches.
    table = pq.read_table(os.path.join(small_dir(), "cash_flow.parquet"))
    source = tempfile.mkdtemp(prefix="kassa-cash-src-")
    step = max(1, table.num_rows // 5)
    for n, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(source, f"part-{n:03d}.parquet"))
    work = tempfile.mkdtemp(prefix="kassa-cash-work-")
    # First run sees only the first two files; the rest arrive before the restart.
    first_files = sorted(os.listdir(source))[:2]
    staged = tempfile.mkdtemp(prefix="kassa-cash-live-")
    for name in first_files:
        os.link(os.path.join(source, name), os.path.join(staged, name))
    totals.stream_cash_totals(spark, staged, work, max_files_per_trigger=1).collect()
    for name in sorted(os.listdir(source))[2:]:
        os.link(os.path.join(source, name), os.path.join(staged, name))
    got = totals.stream_cash_totals(spark, staged, work, max_files_per_trigger=1)
    whole = totals.merge_cash(totals.cash_partial(read_raw(spark, small_dir(), "cash_flow")))
    assert sorted(got.collect()) == sorted(whole.collect())


def test_stream_posting_matches_batch_across_micro_batches(spark):
    table = pq.read_table(os.path.join(small_dir(), "sale_requests.parquet"))
    table = table.sort_by("seq")
    source = tempfile.mkdtemp(prefix="kassa-req-src-")
    step = max(1, table.num_rows // 4)
    for n, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(source, f"part-{n:03d}.parquet"))
    # A request delivered again in a later file is posted once.
    pq.write_table(table.slice(0, 1), os.path.join(source, "part-999.parquet"))
    work = tempfile.mkdtemp(prefix="kassa-req-work-")
    streamed = postings.stream_post_sales(spark, source, small_dir(), work, max_files_per_trigger=1)
    _, batch = sales.post_sales(open_store(spark, small_dir()),
                                read_raw(spark, small_dir(), "sale_requests"))
    cols = ["request_id", "accepted", "total_sale_price", "line_count", "stock_applied"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_read_refuses_a_retyped_column(spark):
    folder = tempfile.mkdtemp(prefix="kassa-bad-")
    bad = pa.table({"feed_date": pa.array(["2025-01-01"]), "payload": pa.array(["[]"])})
    pq.write_table(bad, os.path.join(folder, "rate_feeds.parquet"))
    with pytest.raises(ValueError):
        read_raw(spark, folder, "rate_feeds")


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_filters_reach_the_scan(spark):
    plan = _plan(reports.total_income(open_store(spark, small_dir()), "2025-01-01 00:00:00",
                                      "2025-12-31 00:00:00"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(transaction_date" in line and "LessThanOrEqual(transaction_date"
               in line and "EqualTo(transaction_type,income)" in line for line in pushed)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_line_reports_read_only_needed_columns(spark):
    plan = _plan(reports.sold_value(open_store(spark, small_dir()), None, None))
    schemas = [line for line in plan.splitlines()
               if line.startswith("ReadSchema") and "total_price" in line]
    assert schemas and all("product_id" not in line for line in schemas)


def test_no_report_windows_over_all_rows(spark):
    store = open_store(spark, small_dir())
    for df in (reports.sale_statistics(store, "month", None, None), reports.top_clients(store),
               reports.branch_income(store, None, None), reports.sales_by_weekday(store, None, None)):
        assert "SinglePartition" not in _plan(df)


def test_work_folder_follows_the_session(spark):
    assert job_folder(spark, "x", "/data/a") != job_folder(spark, "x", "/data/b")
    assert job_folder(spark, "x", "/data/a").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_stock_never_goes_negative_after_posting(spark):
    new, out = sales.post_sales(open_store(spark, small_dir()), read_raw(spark, small_dir(), "sale_requests"))
    taken = new.products.join(open_store(spark, small_dir()).products.select(
        "id", F.col("total_count").alias("before")), "id")
    bad = taken.where((F.col("total_count") < 0) & (F.col("total_count") < F.col("before")))
    assert bad.count() == 0
    assert out.where("accepted AND total_sale_price < 0").count() == 0
    assert D("0") <= (out.agg(F.min("total_sale_price")).collect()[0][0] or D("0"))


def test_ingest_lands_good_lines_once_and_quarantines_bad_ones_once(spark):
    from kassa.streaming import ingest

    table = pq.read_table(os.path.join(small_dir(), "sales_items.parquet"))
    source = tempfile.mkdtemp(prefix="kassa-lines-src-")
    step = max(1, table.num_rows // 3)
    for n, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(source, f"part-{n:03d}.parquet"))
    # The first file is delivered again, later.
    pq.write_table(table.slice(0, step), os.path.join(source, "part-999.parquet"))
    work = tempfile.mkdtemp(prefix="kassa-lines-work-")
    store = open_store(spark, small_dir())
    landed = ingest.stream_ingest_sales_items(spark, source, store.sales, store.products, work,
                                              max_files_per_trigger=1)
    landed_ids = [r["id"] for r in landed.select("id").collect()]
    bad = ingest.quarantined_lines(spark, work)
    bad_ids = [r["id"] for r in bad.select("id").collect()]
    assert len(landed_ids) == len(set(landed_ids)) and len(bad_ids) == len(set(bad_ids))
    assert not set(landed_ids) & set(bad_ids)
    all_ids = set(table.column("id").to_pylist())
    assert set(landed_ids) | set(bad_ids) == all_ids
    assert all(len(r["broken_rules"]) > 0 for r in bad.collect())
