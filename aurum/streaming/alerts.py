"""Price alerts: a symbol alerts each time its price has moved far enough since its last alert.

Comparing with the last alert, not with the last quote, finds slow drifts too. It also makes every alert
depend on the one before, so a symbol's quotes are walked in order, in one sorted pass that holds one Arrow
batch at a time. What a symbol's next micro-batch needs, its reference price and latest quote time, is one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions.parsing import is_usable_number
from aurum.streaming.changelog import epoch_path, read_all, write_epoch
from aurum.streaming.quotes import land_first_arrivals, run_available

MOVE = 0.05
# An alert, or, with no close, where a symbol stands: its latest quote time and its reference.
_WALKED = "seq BIGINT, symbol STRING, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, reference DOUBLE, close DOUBLE"
_ARROW = pa.schema([("seq", pa.int64()), ("symbol", pa.string()), ("ts", pa.timestamp("us")), ("received_at", pa.timestamp("us")),
                    ("reference", pa.float64()), ("close", pa.float64())])


def _plain(column: pa.Array) -> list:
    """Values as Python objects; times as microseconds, which compare fast."""
    return (column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column).to_pylist()


def _walk(move: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over rows sorted by symbol: where it stood before, if known, then its quotes in order."""
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(_ARROW)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if pa.types.is_timestamp(f.type) else f.type).cast(f.type)
                                           for c, f in zip(columns, _ARROW)], schema=_ARROW)

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = latest = reference = None
        for batch in batches:
            found = []
            for seq, symbol, ts, received_at, before, close in zip(*(_plain(batch.column(f.name)) for f in _ARROW)):
                if symbol != current:
                    if reference is not None:
                        found.append((None, current, latest, None, reference, None))
                    current, latest, reference = symbol, ts, before if close is None else close
                elif ts >= latest:
                    latest = ts
                    if abs((close - reference) / reference) >= move:
                        found.append((seq, symbol, ts, received_at, reference, close))
                        reference = close
            yield batch_of(found)
        if reference is not None:
            yield batch_of([(None, current, latest, None, reference, None)])

    return walk


def streaming_price_alerts(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str, move: float = MOVE) -> DataFrame:
    """Alert each time a price has moved by the share ``move`` since the symbol's last alert; returns all alerts.

    Quotes count once, in order of ``received_at, seq``. Those without a
    positive close, dated after their receipt, or older than the symbol's
    latest counted quote are ignored. The first counted quote sets the
    reference. Alerts and the symbols' new standings are written together, so
    a replayed micro-batch replaces both and raises no alert twice.
    """
    table = f"{out_dir}/price_alerts"

    def emit(batch: DataFrame, epoch: int) -> None:
        new = land_first_arrivals(spark, batch, f"{out_dir}/first_arrivals", epoch, ("seq", "symbol", "ts", "close", "received_at"))
        counted = new.where(is_usable_number("close") & (F.col("close") > 0) & (F.col("ts") <= F.col("received_at")))
        rows = counted.select("seq", "symbol", "ts", "received_at", F.lit(None).cast("double").alias("reference"), "close")
        if epoch > 0:
            rows = rows.unionByName(spark.read.schema(_WALKED).parquet(epoch_path(table, epoch - 1)).where("close IS NULL"))
        in_order = rows.repartition("symbol").sortWithinPartitions("symbol", F.col("received_at").asc_nulls_first(), "seq")
        write_epoch(in_order.mapInArrow(_walk(move), _WALKED), table, epoch)

    run_available(stream.writeStream.foreachBatch(emit), checkpoint)
    change = (F.col("close") - F.col("reference")) / F.col("reference")
    return read_all(spark, table, _WALKED).where("close IS NOT NULL").select(
        "seq", "symbol", "ts", "received_at", "reference", "close", change.alias("change"))
