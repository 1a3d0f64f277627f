"""Replaying the incremental refresh once per delivered batch, as a scheduler runs it.

Runs follow the succeeded batches ordered by ``finished_at`` then
``batch_id``. Run k uses ``as_of`` = that batch's ``window_end`` and sees
the quotes of succeeded batches finished at or before it. A stored day is
never rewritten, so quotes that become visible after their day was stored
have no effect, and days skipped between runs stay missing (unless the runs
carry the last stored row in).

The runs are not worked out one after the other. A close matters to one run
only: the first that sees it and ends on or after its day. Either that run
stores the day, or the day was stored before. So every close is dealt to its
run, and what remains to be done in order is small: one step per symbol and run
with closes. The cost follows the quotes and the rows, not the number of
runs.

State lives under ``state_dir``, in folders named after the last run they cover:

- ``closes/run=k``: one close per symbol, day and run, NULL for days that no run
  has reached.
- ``pending/run=k``: the closes of those days, which a later run may use. A
  replay that goes on reads the batches delivered since and the pending
  closes, and none of the earlier batches.
- ``runs/run=k``: the rows added, each with the number of its run. The daily
  table after any run is the rows of the runs up to it.
- ``marks/run=k``: each symbol's latest stored day and its prices after run k.
  Runs count as finished once the marks after them are committed; a
  restarted replay continues after the last finished run, neither repeating
  nor skipping a batch.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aurum.functions.pricing import PRICE_COLUMNS, PRICES_DDL, gram_price, karat_columns
from aurum.operators.calendar import by_symbol, fill_forward
from aurum.operators.joins import BROADCAST_MAX_BYTES
from aurum.operators.quotes import usable
from aurum.plans.backfill import DEFAULT_START
from aurum.sources.storage import is_committed, list_children, write_parquet

# Runs worked out and committed together, at most.
RUNS_AT_ONCE = 5000
# Rough size of a reached day, and of each run that reaches it.
_DAY_BYTES, _RUN_BYTES = 40, 5

_PRICES = list(PRICE_COLUMNS)
_MARKS_DDL = ("symbol STRING, mark DATE, last STRUCT<sar_24k: DOUBLE, sar_22k: DOUBLE, "
              "sar_21k: DOUBLE, sar_18k: DOUBLE>")
_PENDING_DDL = "symbol STRING, date DATE, last STRUCT<ts: TIMESTAMP_NTZ, seq: BIGINT, close: DOUBLE>"
_CLOSES_DDL = f"{_PENDING_DDL}, due INT"
_ADDED_DDL = f"{PRICES_DDL}, added_by INT"
_ARRIVALS_DDL = "batch_id BIGINT, run INT, as_of DATE"
_RUNS_DDL = "run INT, as_of DATE, before DATE, furthest DATE"


def _small_table(spark: SparkSession, ddl: str, rows: Sequence[tuple] = ()) -> DataFrame:
    """A few rows as part of the query plan: no Python worker serves them, and joins with an empty table fall away."""
    schema = StructType.fromDDL(ddl)
    columns = zip(*rows) if rows else [()] * len(schema)
    return spark.createDataFrame(pa.table({name: pa.array(column) for name, column in zip(schema.names, columns)}), schema)


def schedule(batches: DataFrame) -> list:
    """The runs: succeeded batches in (finished_at, batch_id) order."""
    return (batches.where((F.col("status") == "succeeded") & F.col("finished_at").isNotNull())
            .select("batch_id", "finished_at", "window_end")
            .orderBy("finished_at", "batch_id").collect())


def _merge_marks(marks: DataFrame, added: DataFrame) -> DataFrame:
    # One price at a time, as Spark sorts all rows to aggregate structs.
    latest = added.groupBy("symbol").agg(F.max("date").alias("mark"), *[F.max_by(price, "date").alias(price) for price in _PRICES])
    both = marks.unionByName(latest.select("symbol", "mark", F.struct(*_PRICES).alias("last")))
    return both.groupBy("symbol").agg(F.max("mark").alias("mark"),
                                      F.max_by("last", "mark").alias("last"))


def _run_table(spark: SparkSession, ends: dict[int, dt.date]) -> DataFrame:
    """Each run with its end, the end of the run before, and the latest end from it on."""
    dates = list(ends.values())
    furthest = list(accumulate(reversed(dates), max))[::-1]
    return _small_table(spark, _RUNS_DDL, list(zip(ends, dates, [None, *dates], furthest)))


def _reached_days(runs: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Per day: the runs that reach it, in order, ending on or after it when the run before ended earlier.

    Marked for broadcast when it is small, which follows from the ``ends`` of the runs.
    """
    days = F.explode(F.sequence(F.date_add("before", 1), F.col("as_of")))
    reached = (runs.where(F.col("as_of") > F.col("before")).select("run", days.alias("date"))
               .groupBy("date").agg(F.sort_array(F.collect_list("run")).alias("reached_by")))
    n_reached = sum(max(0, (end - before).days) for before, end in pairwise(ends))
    n_days = (max(ends) - min(ends)).days if ends else 0
    return F.broadcast(reached) if _DAY_BYTES * n_days + _RUN_BYTES * n_reached <= BROADCAST_MAX_BYTES else reached


def _first_reaching(run: str, as_of: str) -> Column:
    """The first run, from ``run`` with its end ``as_of`` on, that ends on or after ``date``; NULL if none does."""
    first = F.get("reached_by", F.lit(0))
    later = F.filter("reached_by", lambda k: k > F.col(run))
    return (F.when(F.col("date") <= F.col(as_of), F.col(run)).when(first > F.col(run), first)
            .otherwise(F.array_min(later)))


def _dealt_closes(quotes: DataFrame, arrivals: DataFrame, pending: DataFrame, reached: DataFrame) -> DataFrame:
    """Per symbol, day and the run they are due in: the last usable quote.

    ``arrivals`` has each batch's first run that sees it, and ``pending`` the
    same for closes left by earlier runs.
    """
    arrived = usable(quotes).where("ts IS NOT NULL").join(F.broadcast(arrivals), "batch_id").select(
        "symbol", F.to_date("ts").alias("date"), F.struct("ts", "seq", "close").alias("last"), "run", "as_of")
    return (arrived.unionByName(pending).join(reached, "date", "left")
            .groupBy("symbol", "date", _first_reaching("run", "as_of").alias("due")).agg(F.max("last").alias("last")))


def _added_rows(closes: DataFrame, marks: DataFrame, runs: DataFrame, fallback: dt.date) -> DataFrame:
    """The rows that runs add when each series starts anew at its first close after the mark.

    A run adds rows of a symbol when its latest close is after the mark, and
    moves the mark to its end. That is followed run by run over one small step
    for each run with closes of the symbol.
    """
    start = F.coalesce(F.date_add("mark", 1), F.lit(fallback))
    steps = (closes.groupBy("symbol", F.col("due").alias("run")).agg(F.max("date").alias("latest"))
             .join(F.broadcast(runs), "run").groupBy("symbol")
             .agg(F.sort_array(F.collect_list(F.struct("run", "as_of", "latest"))).alias("steps")))

    def follow(done: Column, step: Column) -> Column:
        window = F.struct(step["run"].alias("due"), step["as_of"].alias("as_of"), done["start"].alias("start"))
        moved = F.struct(F.date_add(step["as_of"], 1).alias("start"), F.concat(done["windows"], F.array(window)).alias("windows"))
        return F.when(step["latest"] >= done["start"], moved).otherwise(done)

    none = F.array().cast("array<struct<due: int, as_of: date, start: date>>")
    windows = F.aggregate("steps", F.struct(start.alias("start"), none.alias("windows")), follow, lambda done: done["windows"])
    filled = steps.join(marks, "symbol", "left").select("symbol", F.inline(windows))
    in_window = closes.join(filled, ["symbol", "due"]).where(F.col("date") >= F.col("start"))
    return fill_forward(in_window, F.col("as_of"), carry=[*_PRICES, "due"], within=("symbol", "due")).select(
        "symbol", "date", *_PRICES, F.col("due").alias("added_by"))


def _carried_rows(closes: DataFrame, marks: DataFrame, runs: DataFrame, reached: DataFrame, first: int | None,
                  fallback: dt.date) -> DataFrame:
    """The rows that runs add when each carries the last stored row in.

    From a symbol's first run with a close on, every run stores all days
    through its end. So a day belongs to the first run from there on that
    reaches it, and a close due in a later run came too late. Symbols with a
    mark go on from it in the ``first`` run.
    """
    whole = by_symbol().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    mark, first_due = F.max("mark").over(whole), F.min(F.when(F.col("date") >= F.lit(fallback), F.col("due"))).over(whole)
    seeds = marks.select("symbol", F.col("mark").alias("date"), F.lit(None).cast("int").alias("due"), "last.*", "mark")
    begun = (closes.withColumn("mark", F.lit(None).cast("date")).unionByName(seeds)
             .withColumns({"run": F.when(mark.isNotNull(), F.lit(first).cast("int")).otherwise(first_due),
                           "start": F.coalesce(F.date_add(mark, 1), F.lit(fallback))})
             .join(F.broadcast(runs.drop("before")), "run").join(reached, "date", "left"))
    in_time = (F.col("date") >= F.col("start")) & (F.col("due") == _first_reaching("run", "as_of"))
    carried = begun.where(F.when(F.col("mark").isNotNull(), F.col("date") < F.col("furthest")).otherwise(in_time))
    filled = fill_forward(carried, F.col("furthest"), carry=[*_PRICES, "run", "as_of", "start"])
    return filled.where(F.col("date") >= F.col("start")).join(reached, "date", "left").select(
        "symbol", "date", *_PRICES, _first_reaching("run", "as_of").alias("added_by"))


def _finished(spark: SparkSession, state_dir: str) -> list[int]:
    """The last runs of all finished parts of a replay."""
    marks_dir = f"{state_dir}/marks"
    return [int(name[4:]) for name in list_children(spark, marks_dir)
            if name.startswith("run=") and name[4:].isdigit() and is_committed(spark, f"{marks_dir}/{name}")]


def replay(spark: SparkSession, quotes: DataFrame, batches: DataFrame, state_dir: str,
           fallback: dt.date = DEFAULT_START, carry_in: bool = False, runs_at_once: int = RUNS_AT_ONCE) -> DataFrame:
    """Run every scheduled refresh not yet finished and return the daily table after the last."""
    state_dir = state_dir.rstrip("/")
    runs = schedule(batches)
    done = max(_finished(spark, state_dir), default=0)
    while done < len(runs):
        marks, pending = _small_table(spark, _MARKS_DDL), _small_table(spark, _PENDING_DDL)
        if done:
            marks = spark.read.schema(_MARKS_DDL).parquet(f"{state_dir}/marks/run={done:06d}")
            pending = spark.read.schema(_PENDING_DDL).parquet(f"{state_dir}/pending/run={done:06d}")
        part = runs[done:done + runs_at_once]
        timed = [(k, run) for k, run in enumerate(part, start=done + 1) if run.window_end is not None]
        ends = {k: run.window_end for k, run in timed}
        first, first_end = next(iter(ends.items()), (None, None))
        # Batches that finished at the same time see each other's quotes.
        times, firsts = [run.finished_at for _, run in timed], [*ends.items(), (None, None)]
        seen = [(run.batch_id, *firsts[bisect_left(times, run.finished_at)])
                for run in runs if part[0].finished_at <= run.finished_at <= part[-1].finished_at]
        arrivals = _small_table(spark, _ARRIVALS_DDL, seen)
        done += len(part)
        closes_path, added_path = f"{state_dir}/closes/run={done:06d}", f"{state_dir}/runs/run={done:06d}"
        run_table = _run_table(spark, ends)
        reached = _reached_days(run_table, list(ends.values()))
        waiting = pending.withColumns({"run": F.lit(first).cast("int"), "as_of": F.lit(first_end).cast("date")})
        write_parquet(_dealt_closes(quotes, arrivals, waiting, reached), closes_path)
        closes = spark.read.schema(_CLOSES_DDL).parquet(closes_path)
        write_parquet(closes.where("due IS NULL").drop("due"), f"{state_dir}/pending/run={done:06d}")
        priced = closes.where("due IS NOT NULL").select("symbol", "date", "due", *karat_columns(gram_price("last.close")))
        write_parquet(_carried_rows(priced, marks, run_table, reached, first, fallback) if carry_in
                      else _added_rows(priced, marks, run_table, fallback), added_path)
        write_parquet(_merge_marks(marks, spark.read.schema(PRICES_DDL).parquet(added_path)), f"{state_dir}/marks/run={done:06d}")
    return read_replayed(spark, state_dir)


def read_replayed(spark: SparkSession, state_dir: str, run: int | None = None) -> DataFrame:
    """The daily table left by the finished runs of a replay, or as it was after one of them."""
    state_dir = state_dir.rstrip("/")
    finished = [f"{number:06d}" for number in _finished(spark, state_dir)]
    if not finished:
        return spark.createDataFrame([], PRICES_DDL)
    rows = spark.read.schema(f"{_ADDED_DDL}, run STRING").parquet(f"{state_dir}/runs").where(F.col("run").isin(finished))
    if run is not None:
        rows = rows.where(F.coalesce("added_by", F.col("run").cast("int")) <= run)
    return rows.select("symbol", "date", *_PRICES)
