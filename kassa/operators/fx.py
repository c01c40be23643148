"""USD rates from saved exchange-rate feeds.

A feed payload is a JSON array of ``{"Ccy": code, "Rate": text}`` giving the
UZS price of one unit. The USD rate of a feed is its *first* entry whose code
is exactly ``USD``; the text must be a plain decimal number, and the value is
rounded to the nearest 10 (half away from zero). A missing, zero or
unparsable rate makes the feed invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_SCHEMA = "array<struct<Ccy:string,Rate:string>>"
PLAIN_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def usd_rate(feeds: DataFrame) -> DataFrame:
    """Add ``ok`` and ``usd_rate`` (bigint) to every feed row."""
    payload = F.col("payload")
    entries = F.from_json(payload, FEED_SCHEMA)
    usd = F.filter(entries, lambda e: e["Ccy"] == F.lit("USD"))
    first_text = F.try_element_at(usd, F.lit(1))["Rate"]
    staged = feeds.withColumn("_text", F.when(_is_json_array(payload), first_text))
    staged = staged.withColumn(
        "_value", F.when(F.col("_text").rlike(PLAIN_DECIMAL),
                         F.col("_text").try_cast("decimal(38,6)")))
    rounded = F.round(F.col("_value") / F.lit(10), 0) * F.lit(10)
    staged = staged.withColumn("_rate", F.when(F.col("_value") > 0, rounded).try_cast("bigint"))
    return staged.select(
        *feeds.columns,
        F.col("_rate").isNotNull().alias("ok"),
        F.col("_rate").alias("usd_rate"),
    )


def _is_json_array(payload: Column) -> Column:
    """Whether the text is one valid JSON array and nothing else.

    The JSON functions ignore what follows the first value, so the text is
    also parsed as a member of an object and of an array."""
    inside = [F.try_parse_json(F.concat(F.lit(before), payload, F.lit(after))).isNotNull()
              for before, after in (('{"a":', "}"), ("[", "]"))]
    return payload.rlike(r"^\s*\[") & inside[0] & inside[1]


def valid_rates_by_date(feeds: DataFrame) -> DataFrame:
    """One row per feed date with a valid feed; the larger rate on ties."""
    return (
        usd_rate(feeds).where("ok")
        .groupBy("feed_date").agg(F.max("usd_rate").alias("usd_rate"))
    )


def latest_rate(feeds: DataFrame, on_or_before: str | None = None) -> DataFrame:
    """One-row DataFrame (``rate``, ``source_date``): the latest valid rate."""
    valid = valid_rates_by_date(feeds)
    if on_or_before:
        valid = valid.where(F.col("feed_date") <= F.lit(on_or_before).cast("date"))
    best = valid.agg(F.max_by(F.struct("usd_rate", "feed_date"), "feed_date").alias("b"))
    return best.select(F.col("b.usd_rate").alias("rate"), F.col("b.feed_date").alias("source_date"))


def daily_usd_rate(feeds: DataFrame) -> DataFrame:
    """The rate in force on every calendar day, carried forward over gaps.

    The day table is bounded by the calendar span of the feeds, not by data
    volume, so ordering it in one window is cheap.
    """
    valid = valid_rates_by_date(feeds)
    span = feeds.agg(F.max("feed_date").alias("last")).crossJoin(
        valid.agg(F.min("feed_date").alias("first")))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    joined = days.join(valid, days["day"] == valid["feed_date"], "left")
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = joined.select(
        "day",
        F.last("usd_rate", ignorenulls=True).over(upto).alias("usd_rate"),
        F.last("feed_date", ignorenulls=True).over(upto).alias("source_date"),
    )
    return carried.select(
        "day", "usd_rate", "source_date", (F.col("source_date") == F.col("day")).alias("fresh"))


USD_RATE_SQL = r"""
WITH f AS (
  SELECT feed_date, payload,
         CASE WHEN json_valid(payload) AND ltrim(payload) LIKE '[%' THEN
           list_filter(from_json(payload, '[{"Ccy":"VARCHAR","Rate":"VARCHAR"}]'),
                       lambda e: e.Ccy = 'USD')[1].Rate END AS txt
  FROM rate_feeds),
v AS (
  SELECT feed_date, payload,
         CASE WHEN regexp_full_match(txt, '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(txt AS DECIMAL(38,6)) END AS val
  FROM f)
SELECT feed_date, payload,
       coalesce(val > 0, false) AS ok,
       CASE WHEN val > 0 THEN CAST(round(val / 10, 0) * 10 AS BIGINT) END AS usd_rate
FROM v
"""

DAILY_USD_RATE_SQL = f"""
WITH r AS ({USD_RATE_SQL}),
v AS (SELECT feed_date, max(usd_rate) AS usd_rate FROM r WHERE ok GROUP BY 1),
span AS (SELECT (SELECT min(feed_date) FROM v) AS a, (SELECT max(feed_date) FROM rate_feeds) AS b),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT d.day, v.usd_rate, v.feed_date AS source_date, v.feed_date = d.day AS fresh
FROM days d ASOF LEFT JOIN v ON d.day >= v.feed_date
"""
