"""Fixed schemas of the input tables, as DDL strings.

Every table is read with its schema rather than inferred, so that a missing
column fails at read time and types never drift between runs.
"""

QUOTES = (
    "seq BIGINT, symbol STRING, ts TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, batch_id BIGINT, received_at TIMESTAMP_NTZ"
)
QUOTE_COLUMNS = ("seq", "symbol", "ts", "open", "high", "low", "close", "volume", "batch_id",
                 "received_at")

INSTRUMENTS = (
    "symbol STRING, instrument_name STRING, commodity STRING, quote_currency STRING, "
    "quote_unit STRING, fineness DOUBLE, venue STRING, listed_on DATE, delisted_on DATE, "
    "aliases ARRAY<STRING>"
)

LOAD_BATCHES = (
    "batch_id BIGINT, provider STRING, window_start DATE, window_end DATE, "
    "started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, status STRING, rows_reported BIGINT, "
    "retry_of BIGINT"
)

PRICE_HISTORY = (
    "row_no BIGINT, symbol STRING, date STRING, sar_24k STRING, sar_22k STRING, "
    "sar_21k STRING, sar_18k STRING, note STRING"
)

_BASKET_FIELDS = ("auf1", "agf1", "ptf1", "pdf1")
BASKET_BARS = (
    "request_id BIGINT, bar_date TIMESTAMP_NTZ, "
    f"close STRUCT<{', '.join(f + ': DOUBLE' for f in _BASKET_FIELDS)}>, "
    f"adj_close STRUCT<{', '.join(f + ': DOUBLE' for f in _BASKET_FIELDS)}>, "
    f"volume STRUCT<{', '.join(f + ': BIGINT' for f in _BASKET_FIELDS)}>"
)

FX_RATES = "currency STRING, rate_date DATE, units_per_usd DOUBLE, published_at TIMESTAMP_NTZ"
WEIGHT_UNITS = "unit STRING, grams DOUBLE"
PURITY_GRADES = "grade STRING, karats INT, fineness DOUBLE"
TAX_RATES = "scenario STRING, rate DOUBLE"

# Shared tables that can stand in for quotes (only the columns used).
ORDERS = "o_orderkey BIGINT, o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
LINEITEM = (
    "l_orderkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_extendedprice DOUBLE, "
    "l_shipdate TIMESTAMP_NTZ"
)
EVENTS = "event_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING, value DOUBLE"

BY_NAME = {
    "quotes": QUOTES,
    "instruments": INSTRUMENTS,
    "load_batches": LOAD_BATCHES,
    "price_history": PRICE_HISTORY,
    "basket_bars": BASKET_BARS,
    "fx_rates": FX_RATES,
    "weight_units": WEIGHT_UNITS,
    "purity_grades": PURITY_GRADES,
    "tax_rates": TAX_RATES,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "events": EVENTS,
}
