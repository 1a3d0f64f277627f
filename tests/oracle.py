"""Comparing a Spark result with the library's expected SQL run by DuckDB.

The Spark result is written to Parquet and both sides are compared inside
DuckDB as multisets (EXCEPT ALL both ways), with doubles rounded to six
decimals, so large results never pass through Python rows.
"""

import glob
import os
import tempfile

import duckdb

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TABLES = ("quotes", "instruments", "load_batches", "price_history", "basket_bars", "fx_rates",
          "weight_units", "purity_grades", "tax_rates", "orders", "lineitem", "events")


def expected_sql(name: str) -> str:
    matches = glob.glob(os.path.join(ROOT, "aurum", "**", f"{name}.sql"), recursive=True)
    assert len(matches) == 1, f"no single expected SQL for {name}: {matches}"
    with open(matches[0]) as f:
        return f.read()


def connect(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_duckdb(tables_dir: str, sql: str):
    cur = connect(tables_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _rounded(con, relation: str) -> str:
    cols = con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()
    out = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT"):
            out.append(f"CASE WHEN isnan({q}) THEN 'NaN' ELSE CAST(round({q}, 6) + 0.0 AS VARCHAR) END AS {q}")
        else:
            out.append(f"CAST({q} AS VARCHAR) AS {q}")
    return f"SELECT {', '.join(out)} FROM {relation}"


def assert_same(spark_df, tables_dir: str, sql: str, max_show: int = 5):
    out = tempfile.mkdtemp(prefix="aurum-oracle-")
    spark_df.write.mode("overwrite").parquet(f"{out}/got")
    con = connect(tables_dir)
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/got/*.parquet')")
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert [c.lower() for c in want_cols] == [c.lower() for c in spark_df.columns], (want_cols, spark_df.columns)
    g, w = _rounded(con, "got"), _rounded(con, "want")
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    extra = con.execute(f"SELECT * FROM ({g} EXCEPT ALL {w}) LIMIT {max_show}").fetchall()
    missing = con.execute(f"SELECT * FROM ({w} EXCEPT ALL {g}) LIMIT {max_show}").fetchall()
    assert not extra and not missing and n_got == n_want, (
        f"{n_got} rows vs {n_want} expected; unexpected {extra}; missing {missing}")
