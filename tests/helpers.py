import datetime as dt

D = dt.date


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def rows(df, *cols):
    """Sorted list of tuples of ``cols`` (all columns when none given)."""
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


QUOTE_DDL = "symbol STRING, ts TIMESTAMP_NTZ, seq BIGINT, close DOUBLE"


def quotes_df(spark, data):
    """Quotes from (symbol, iso time, seq, close) tuples."""
    return spark.createDataFrame([(s, ts(t), q, c) for s, t, q, c in data], QUOTE_DDL)


# Made-up backfill example: symbol A with gaps and a NULL, symbol B at exactly 1 USD per gram.
BACKFILL_QUOTES = [
    ("A", "2024-01-25T00:00:00", 1, None),
    ("A", "2024-01-26T00:00:00", 2, 2000.00),
    ("A", "2024-01-29T00:00:00", 3, 2030.00),
    ("A", "2024-01-30T00:00:00", 4, None),
    ("A", "2024-01-31T00:00:00", 5, 2050.50),
    ("A", "2024-02-02T00:00:00", 6, 2040.25),
    ("A", "2024-02-05T00:00:00", 7, 2100.00),
    ("B", "2024-02-03T00:00:00", 8, 31.1034768),
]
BACKFILL_START = D(2024, 1, 24)
BACKFILL_AS_OF = D(2024, 2, 4)
