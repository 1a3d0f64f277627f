"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``quotes.parquet``, ``price_history.parquet``, ...) and returns the job's
result as a DataFrame. Jobs that publish tables write them under a fresh
folder in the session's shared folder (``spark.checkpoint.dir``) and return
the written result; those that take a ``place`` write there instead.

The parameters below are the defaults of the daily job: history starts on
2000-01-01 and the run date is 2026-01-31. ``refresh`` is the job to run every
day: its run date is today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions.parsing import is_usable_number
from aurum.functions.pricing import PRICES_DDL, gram_price
from aurum.operators import approx, calendar, composite, fx, history, investing, measures, provenance, quality, quotes as q, spikes
from aurum.operators.forecast import price_forecast as forecast_prices
from aurum.operators.rollups import monthly_average as monthly, published_row_counts as row_counts
from aurum.operators.rollups import yearly_average as yearly
from aurum.plans import backfill, backtest, publication, rebuild, refresh as refreshing, replay
from aurum.sources.storage import new_run_dir, write_new_version
from aurum.sources.tables import read_stored_history, read_table, table_path

START = dt.date(2000, 1, 1)
AS_OF = dt.date(2026, 1, 31)
# Run dates of the example of two refreshes, and of the earlier of two compared publications.
EARLIER_AS_OF = dt.date(2025, 12, 31)
BACKTEST_CUTS = (dt.date(2018, 3, 31), dt.date(2022, 12, 31), dt.date(2024, 6, 30), dt.date(2025, 12, 31))
JUMP_THRESHOLD = 0.10
MAX_AGE_DAYS = 30
# Symbols and range of the example window scan: the four benchmark futures in 2020.
SCAN_SYMBOLS = ("AUF1", "AGF1", "PTF1", "PDF1")
SCAN_START = dt.date(2020, 1, 1)
SCAN_END = dt.date(2021, 1, 1)


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quotes")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily table as the refresh loads it."""
    raw = read_stored_history(spark, table_path(tables_dir, "price_history"))
    return history.load_history(raw, AS_OF)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.build_daily(_quotes(spark, tables_dir), START, AS_OF)


# ---- quotes -------------------------------------------------------------------------------

def daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One closing price per symbol and day, with its time and distinct quote count."""
    return q.daily_close(_quotes(spark, tables_dir))


def distinct_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per quote sequence number, the first copy received."""
    return q.distinct_quotes(_quotes(spark, tables_dir))


def daily_close_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each daily close has had, with the time from and to which it held."""
    return provenance.close_versions(_quotes(spark, tables_dir))


def scan_quotes_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quotes of the benchmark futures in 2020, with filters pushed to the scan."""
    return q.scan_quotes(_quotes(spark, tables_dir), SCAN_SYMBOLS, SCAN_START, SCAN_END)


def wide_close_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider frames with one close field per ticker, as long rows.

    The tickers are those the table has, so it is read with its own schema.
    """
    return q.wide_close_unpivot(spark.read.parquet(table_path(tables_dir, "basket_bars")))


def series_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last usable quoted day of each symbol within the job's range."""
    return q.series_start(_quotes(spark, tables_dir), START, AS_OF)


def quote_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote with the reason the daily job cannot use it; writes both outputs."""
    checked = q.quote_quarantine(_quotes(spark, tables_dir),
                                 read_table(spark, tables_dir, "instruments"), START, AS_OF)
    run = new_run_dir(spark, "quote_quarantine")
    # One pass writes both tables: table=usable and table=quarantined.
    target = F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("quarantined"))
    checked.withColumn("table", target).write.mode("overwrite").partitionBy("table").parquet(run)
    ddl = "seq BIGINT, batch_id BIGINT, symbol STRING, ts TIMESTAMP_NTZ, reason STRING, table STRING"
    # Either table may be empty; reading the run folder sees whichever exists.
    return spark.read.schema(ddl).parquet(run).drop("table")


# ---- calendar -----------------------------------------------------------------------------

def calendar_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day of each symbol's series."""
    return calendar.calendar_spine(_quotes(spark, tables_dir), START, AS_OF)


def align_to_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spine day with its own close, empty when unquoted."""
    return calendar.align_to_calendar(_quotes(spark, tables_dir), START, AS_OF)


def forward_fill_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spine day with the close carried from its latest quoted day."""
    return calendar.forward_fill_closes(_quotes(spark, tables_dir), START, AS_OF)


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spine day with a linearly interpolated close."""
    return calendar.interpolate_gaps(_quotes(spark, tables_dir), START, AS_OF)


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: carried versus quoted days and the longest gap."""
    return calendar.gap_report(_quotes(spark, tables_dir), START, AS_OF)


# ---- backfill and rollups -----------------------------------------------------------------

def full_backfill(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, start: dt.date = START,
                  place: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Build and publish daily, monthly and yearly tables from every quote."""
    daily = backfill.build_daily(_quotes(spark, tables_dir), start, as_of)
    published = publication.publish(spark, daily, place or new_run_dir(spark, "full_backfill"), fmt, (tables_dir,))
    return backfill.read_published(spark, published.daily_path)


def publish_validated_prices(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, start: dt.date = START,
                             place: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Backfill without non-positive closes and spikes; closes left out are published as ``rejected``."""
    run = new_run_dir(spark, "publish_validated_prices")
    backfill.write_parquet(spikes.checked_closes(q.in_day_range(_quotes(spark, tables_dir), start, as_of)), f"{run}/closes")
    closes = spark.read.schema("symbol STRING, date DATE, close DOUBLE, reason STRING").parquet(f"{run}/closes")
    daily = backfill.price_rows(calendar.fill_forward(closes.where("reason IS NULL"), as_of))
    published = publication.publish(spark, daily, place or f"{run}/tables", fmt, (tables_dir,), {"rejected": closes.where("reason IS NOT NULL")})
    return backfill.read_published(spark, published.daily_path)


def price_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every backfilled price with the quote, delivery and provider it rests on."""
    return provenance.price_lineage(_quotes(spark, tables_dir), read_table(spark, tables_dir, "load_batches"), START, AS_OF)


def published_tables_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between the tables published at the end of 2025, from the quotes known then, and today's."""
    quotes, new_year = _quotes(spark, tables_dir), dt.datetime.combine(EARLIER_AS_OF, dt.time()) + dt.timedelta(days=1)
    old, new = (backfill.read_all_tables(spark, publication.publish(spark, backfill.build_daily(seen, START, as_of), new_run_dir(spark, "published_tables_diff")))
                for seen, as_of in ((q.known_before(quotes, new_year), EARLIER_AS_OF), (quotes, AS_OF)))
    return publication.published_diff(old, new)


def karat_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Karat prices of each quoted daily close, without filling days."""
    closes = q.daily_last_close(q.in_day_range(_quotes(spark, tables_dir), START, AS_OF))
    return backfill.karat_prices(closes)


def interpolated_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily prices with gaps interpolated instead of carried."""
    return backfill.interpolated_daily(_quotes(spark, tables_dir), START, AS_OF)


def _rollups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    closes = calendar.quoted_closes(_quotes(spark, tables_dir), START, AS_OF)
    return backfill.rollups_from_closes(closes, AS_OF)


def monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly averages of the backfilled daily table (summed per carried segment)."""
    return _rollups(spark, tables_dir)[0]


def yearly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly averages of the backfilled daily table (summed per carried segment)."""
    return _rollups(spark, tables_dir)[1]


def published_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three published tables, per symbol and in total."""
    published = backfill.publish_tables(spark, _daily(spark, tables_dir),
                                        new_run_dir(spark, "published_row_counts"))
    daily, monthly_rows, yearly_rows = (backfill.read_published(spark, p) for p in (
        published.daily_path, published.monthly_path, published.yearly_path))
    return row_counts(daily, monthly_rows, yearly_rows)


# ---- stored history -----------------------------------------------------------------------

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored_history(spark, table_path(tables_dir, "price_history"))


def parse_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row typed, bad values NULL beside their text."""
    return history.parse_history(_history(spark, tables_dir))


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history as a clean typed daily table."""
    return history.clean_history(_history(spark, tables_dir), AS_OF)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table as the refresh loads it."""
    return _stored(spark, tables_dir)


def history_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row cleaning drops, with its reason; written beside the clean table."""
    raw = _history(spark, tables_dir)
    run = new_run_dir(spark, "history_quarantine")
    history.clean_history(raw, AS_OF).write.mode("overwrite").parquet(f"{run}/clean")
    history.history_quarantine(raw, AS_OF).write.mode("overwrite").parquet(f"{run}/quarantine")
    return spark.read.schema("row_no BIGINT, symbol STRING, date_text STRING, reason STRING").parquet(
        f"{run}/quarantine")


def history_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows numbered from zero in date order per symbol."""
    return history.history_positions(clean_history(spark, tables_dir))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest stored day, where the next refresh starts."""
    return history.high_water_mark(_stored(spark, tables_dir))


def history_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly averages of the stored daily table, holes and all."""
    return monthly(_stored(spark, tables_dir))


def history_yearly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly averages of the stored daily table, holes and all, as a refresh republishes them."""
    return yearly(_stored(spark, tables_dir))


# ---- refresh ------------------------------------------------------------------------------

def refresh_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: where the next refresh starts and whether it has work."""
    raw = _history(spark, tables_dir)
    return refreshing.refresh_plan(_quotes(spark, tables_dir), raw.select("symbol"),
                                history.load_history(raw, AS_OF), AS_OF, START)


def _incremental(spark: SparkSession, tables_dir: str, carry_in: bool, job: str) -> DataFrame:
    return refreshing.run_incremental_refresh(
        spark, _stored(spark, tables_dir), _quotes(spark, tables_dir), AS_OF,
        new_run_dir(spark, job), START, carry_in, reads=(tables_dir,))


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend the stored table with days after each symbol's mark and republish."""
    return _incremental(spark, tables_dir, False, "incremental_refresh")


def incremental_refresh_carry_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental refresh seeded with each symbol's last stored row."""
    return _incremental(spark, tables_dir, True, "incremental_refresh_carry_in")


def refresh(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, start: dt.date = START,
            place: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The daily job: extend the tables last published at ``place`` through today or ``as_of``.

    The first run continues from the stored history. Returns the rows of all
    three tables as published last, with their ``table_name``.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    place = place or new_run_dir(spark, "refresh")
    publication.refresh(spark, _quotes(spark, tables_dir), as_of, place, history.load_history(_history(spark, tables_dir), as_of),
                        start, fmt=fmt, reads=(tables_dir,))
    return publication.read_last_published(spark, place)


def refresh_from_published(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, start: dt.date = START,
                           place: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Two runs of the daily job, the second from the tables that the first, a month earlier, published."""
    place = place or new_run_dir(spark, "refresh_from_published")
    loaded = history.load_history(_history(spark, tables_dir), EARLIER_AS_OF)
    for day in (EARLIER_AS_OF, as_of):
        publication.refresh(spark, _quotes(spark, tables_dir), day, place, loaded, start, fmt=fmt, reads=(tables_dir,))
    return publication.read_last_published(spark, place)


def _replay(spark: SparkSession, tables_dir: str, carry_in: bool, place: str) -> DataFrame:
    return replay.replay(spark, _quotes(spark, tables_dir), read_table(spark, tables_dir, "load_batches"),
                         place, START, carry_in)


def scheduled_refresh_replay(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """The daily table after one refresh per delivered batch; a stopped replay goes on at its ``place``."""
    return _replay(spark, tables_dir, False, place or new_run_dir(spark, "scheduled_refresh_replay"))


def scheduled_refresh_replay_carry_in(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """The daily table after one carry-in refresh per delivered batch; a stopped replay goes on at its ``place``."""
    return _replay(spark, tables_dir, True, place or new_run_dir(spark, "scheduled_refresh_replay_carry_in"))


def ignored_quote_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: usable quotes dated on or before its stored mark."""
    marks = history.high_water_mark(_stored(spark, tables_dir))
    return quality.ignored_quote_audit(_quotes(spark, tables_dir), marks)


# ---- raw and clean layers -----------------------------------------------------------------

def raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every quote in a raw layer partitioned by batch."""
    raw_dir = f"{new_run_dir(spark, 'raw_ingest')}/raw"
    rebuild.land_raw(_quotes(spark, tables_dir), raw_dir)
    return rebuild.read_raw(spark, raw_dir)


def _rebuilt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild.rebuild_clean(_quotes(spark, tables_dir),
                                 read_table(spark, tables_dir, "load_batches"), START, AS_OF)


def rebuild_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the clean daily table from the raw layer; written as a new version."""
    path = write_new_version(spark, _rebuilt(spark, tables_dir),
                             f"{new_run_dir(spark, 'rebuild_clean')}/clean")
    return backfill.read_published(spark, path)


def daily_upsert_from_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the rebuilt daily rows into the stored table; one atomic new version."""
    merged = rebuild.daily_upsert(_stored(spark, tables_dir), _rebuilt(spark, tables_dir))
    path = write_new_version(spark, merged, f"{new_run_dir(spark, 'daily_upsert')}/daily")
    return spark.read.schema(f"{PRICES_DDL}, action STRING").parquet(path)


def history_rebuild_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days where the stored table and a full rebuild from quotes disagree."""
    return rebuild.history_rebuild_diff(_stored(spark, tables_dir), _daily(spark, tables_dir))


# ---- quality ------------------------------------------------------------------------------

def validate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned stored rows flagged when a price is zero or negative."""
    return quality.validate_prices(clean_history(spark, tables_dir))


def detect_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closes flagged when they jump more than 10% from the previous quoted day."""
    closes = q.daily_last_close(_quotes(spark, tables_dir)).select("symbol", "date", "close")
    return quality.detect_jumps(closes, JUMP_THRESHOLD)


def daily_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: whether the stored table has every day between its ends."""
    return quality.daily_completeness(_stored(spark, tables_dir))


def missing_history_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days missing inside each symbol's stored history."""
    return quality.missing_days(_stored(spark, tables_dir))


def history_gap_fill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored holes that quotes could fill, with the quoted day each would carry."""
    return quality.gap_fill_plan(missing_history_days(spark, tables_dir), _quotes(spark, tables_dir), START)


def duplicate_quote_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: repeated rows and quotes another batch also delivered."""
    return quality.duplicate_quote_report(_quotes(spark, tables_dir))


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's reported row count against the rows that landed."""
    return quality.batch_reconciliation(read_table(spark, tables_dir, "load_batches"),
                                        _quotes(spark, tables_dir))


def instrument_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument: usable history and days quoted outside its listing."""
    return quality.instrument_coverage(read_table(spark, tables_dir, "instruments"),
                                       _quotes(spark, tables_dir))


def stale_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose latest usable quote is more than 30 days old."""
    return quality.stale_series(q.series_start(_quotes(spark, tables_dir), START, AS_OF), AS_OF,
                                MAX_AGE_DAYS)


# ---- currencies ---------------------------------------------------------------------------

def fx_latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published rate per currency and day, with its revision count."""
    return fx.fx_latest_revision(read_table(spark, tables_dir, "fx_rates"))


def fx_asof_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rate for every currency and calendar day, carried from the latest business day."""
    return fx.fx_asof_rates(read_table(spark, tables_dir, "fx_rates"), START, AS_OF)


def fx_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays without a published rate."""
    return fx.fx_gap_report(read_table(spark, tables_dir, "fx_rates"))


def _normalized(spark: SparkSession, tables_dir: str, quotes: DataFrame) -> DataFrame:
    return fx.normalized_quotes(quotes, read_table(spark, tables_dir, "instruments"),
                                read_table(spark, tables_dir, "weight_units"),
                                read_table(spark, tables_dir, "fx_rates"))


def normalized_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct quote restated in USD per troy ounce of fine metal."""
    kept = q.distinct_quotes(_quotes(spark, tables_dir), ("seq", "symbol", "ts", "close"))
    out = _normalized(spark, tables_dir, kept)
    return out.select("seq", "symbol", "ts", "close", "rate_date", "usd_per_ozt")


def _restated_closes(spark: SparkSession, tables_dir: str, closes: DataFrame) -> DataFrame:
    """All quotes of a symbol and day are restated by one factor, so only the day's close needs it."""
    return _normalized(spark, tables_dir, closes.withColumn("ts", F.col("date").cast("timestamp_ntz")))


def normalized_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full backfill for instruments quoted in any currency, unit and fineness."""
    restated = _restated_closes(spark, tables_dir, calendar.quoted_closes(_quotes(spark, tables_dir), START, AS_OF))
    usable = restated.where(is_usable_number("usd_per_ozt")).select("symbol", "date", F.col("usd_per_ozt").alias("close"))
    return backfill.price_rows(calendar.fill_forward(usable, AS_OF))


def normalized_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly karat averages of the multi-currency backfill."""
    return monthly(normalized_backfill(spark, tables_dir))


def composite_commodity_prices(spark: SparkSession, tables_dir: str, place: str | None = None, fmt: str = "parquet") -> DataFrame:
    """One daily price per metal, the median of its listings; published with monthly and yearly averages."""
    instruments = read_table(spark, tables_dir, "instruments")
    positive = calendar.quoted_closes(_quotes(spark, tables_dir).where("close > 0"), START, AS_OF)
    restated = _restated_closes(spark, tables_dir, positive).withColumn("seq", F.lit(0))
    closes = spikes.checked_closes(restated, "usd_per_ozt").where("reason IS NULL")
    run = new_run_dir(spark, "composite_commodity_prices")
    backfill.write_parquet(composite.composite_prices(closes, instruments, AS_OF), f"{run}/daily")
    daily = spark.read.schema(PRICES_DDL.replace("symbol", "commodity") + ", n_symbols BIGINT").parquet(f"{run}/daily")
    publication.publish(spark, daily.withColumnRenamed("commodity", "symbol"), place or f"{run}/tables", fmt, (tables_dir,))
    return daily


# ---- measures -----------------------------------------------------------------------------

def currency_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily price in SAR and in USD per gram."""
    return measures.currency_view(_daily(spark, tables_dir))


def karat_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each karat's daily price and its gap to pure gold."""
    return measures.karat_comparison(_daily(spark, tables_dir))


def tax_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily row priced under each named tax scenario."""
    return measures.tax_scenarios(_daily(spark, tables_dir), read_table(spark, tables_dir, "tax_rates"))


def purity_grade_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filled day priced at every listed purity grade."""
    filled = calendar.fill_forward(calendar.quoted_closes(_quotes(spark, tables_dir), START, AS_OF), AS_OF)
    gram = filled.select("symbol", "date", gram_price(F.col("close")).alias("g"))
    return measures.purity_grade_prices(gram, read_table(spark, tables_dir, "purity_grades"))


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of the yearly 24 karat average, ranked."""
    return measures.yoy_growth(_rollups(spark, tables_dir)[1])


def price_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline 24 karat figures per symbol."""
    return measures.price_kpis(_daily(spark, tables_dir))


def trend_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's 24 karat price with its month, year and year-to-date averages."""
    return measures.trend_view(_daily(spark, tables_dir))


def _validated_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = spikes.checked_closes(q.in_day_range(_quotes(spark, tables_dir), START, AS_OF))
    return backfill.carried_segments(checked.where("reason IS NULL"), AS_OF)


def drawdown_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fall of a symbol's price from a record until it recovered, with depth and length."""
    return investing.drawdown_episodes(_validated_segments(spark, tables_dir), AS_OF)


def savings_plan_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buying metal for 100 SAR every month has returned, for each year in which one could have begun."""
    return investing.savings_plan_returns(_validated_segments(spark, tables_dir), AS_OF)


# ---- approximate aggregates ---------------------------------------------------------------

def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate yearly 5th, 50th and 95th percentiles of the 24 karat price."""
    return approx.price_quantiles(_daily(spark, tables_dir))


def approx_monthly_median_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median raw close per symbol and month."""
    return approx.monthly_median_close(_quotes(spark, tables_dir), START, AS_OF)


def approx_distinct_symbols_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct symbols quoted per month."""
    return approx.distinct_symbols_monthly(_quotes(spark, tables_dir), START, AS_OF)


def approx_heavy_hitter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols carrying at least 1% of all quote rows."""
    return approx.heavy_hitter_symbols(_quotes(spark, tables_dir))


# ---- forecast -----------------------------------------------------------------------------

def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day karat price forecasts from the refreshed daily history (stored rows plus quotes)."""
    closes = refreshing.closes_up_to(_quotes(spark, tables_dir), AS_OF)
    return forecast_prices(backtest.refreshed_history(closes, _stored(spark, tables_dir), AS_OF, START), AS_OF)


def price_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far 30-day forecasts missed at past dates, beside repeating the last price."""
    return backtest.price_forecast_backtest(spark, _quotes(spark, tables_dir), _history(spark, tables_dir), BACKTEST_CUTS, START)
