import os

from aurum.operators.history import (clean_history, high_water_mark, history_quarantine,
                                     load_history, parse_history)
from aurum.operators.quality import validate_prices
from aurum.sources.schemas import PRICE_HISTORY
from aurum.sources.tables import read_stored_history
from helpers import D, rows

AS_OF = D(2024, 2, 4)
# Made-up stored history with bad dates, bad prices, repeats and a future row.
DIRTY = [
    (1, "S", "2024-01-03", "240", "220", "210", "180", None),
    (2, "S", "2024-01-02", "238.5", "n/a", None, "178.88", None),
    (3, "S", "2024-01-03", "999", "999", "999", "999", "typed twice"),
    (4, "S", "junk", "240", "220", "210", "180", None),
    (5, "S", "2024-02-30", "240", "220", "210", "180", None),
    (6, "S", "2024-01-04", "abc", "NaN", "1d", None, None),
    (7, "S", "2024-01-04", "241", "221", "211", "181", None),
    (8, "S", "2024-01-05", "-1", "0", "210", "180", None),
    (9, "S", " 2024-02-04 00:00:00", "246", "225", "215", "184", None),
    (10, "S", "2024-02-05", "247", "226", "216", "185", None),
]


def dirty(spark):
    return spark.createDataFrame(DIRTY, PRICE_HISTORY)


def test_clean_history_keeps_valid_first_rows(spark):
    got = rows(clean_history(dirty(spark), AS_OF))
    assert got == [
        ("S", D(2024, 1, 2), 238.5, None, None, 178.88),
        ("S", D(2024, 1, 3), 240.0, 220.0, 210.0, 180.0),
        ("S", D(2024, 1, 4), 241.0, 221.0, 211.0, 181.0),
        ("S", D(2024, 1, 5), -1.0, 0.0, 210.0, 180.0),
        ("S", D(2024, 2, 4), 246.0, 225.0, 215.0, 184.0),
    ]


def test_cleaning_is_idempotent(spark):
    from aurum.operators.history import clean_typed_daily

    once = clean_history(dirty(spark), AS_OF)
    assert rows(clean_typed_daily(once, AS_OF)) == rows(once)


def test_load_history_dedupes_before_checking_prices(spark):
    dates = [r[1] for r in rows(load_history(dirty(spark), AS_OF))]
    assert dates == [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 5), D(2024, 2, 4)]


def test_high_water_mark_after_cleaning(spark):
    assert rows(high_water_mark(load_history(dirty(spark), AS_OF))) == [
        ("S", D(2024, 1, 2), D(2024, 2, 4), 4)]


def test_quarantine_accounts_for_every_row(spark):
    q = dict((r[0], r[3]) for r in rows(history_quarantine(dirty(spark), AS_OF)))
    assert q == {3: "duplicate", 4: "bad_date", 5: "bad_date", 6: "no_price", 10: "future"}
    kept = clean_history(dirty(spark), AS_OF).count()
    assert kept + len(q) == len(DIRTY)


def test_parse_history_keeps_every_row(spark):
    parsed = {r.row_no: r for r in parse_history(dirty(spark)).collect()}
    assert len(parsed) == len(DIRTY)
    assert parsed[5].date is None and parsed[5].date_ok is False
    assert parsed[9].date == D(2024, 2, 4) and parsed[9].date_ok is True
    assert parsed[6].sar_24k is None and parsed[6].sar_22k is None and parsed[6].sar_21k is None


def test_only_non_positive_rows_are_invalid(spark):
    flags = {r.date: r.is_valid for r in validate_prices(clean_history(dirty(spark), AS_OF)).collect()}
    assert [d for d, ok in flags.items() if not ok] == [D(2024, 1, 5)]


def test_missing_store_is_empty_and_corrupt_store_raises(spark, scratch):
    assert read_stored_history(spark, os.path.join(scratch, "absent")).count() == 0
    bad = os.path.join(scratch, "corrupt.parquet")
    os.makedirs(bad)
    # Made-up corrupt file: bytes that are not Parquet.
    with open(os.path.join(bad, "part-0.parquet"), "wb") as f:
        f.write(b"not a parquet file")
    try:
        read_stored_history(spark, bad)
    except Exception:
        pass
    else:
        raise AssertionError("a corrupt store must fail")
    assert read_stored_history(spark, bad, on_corrupt="empty").count() == 0
