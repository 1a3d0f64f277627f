"""Repair of conversations whose messages were lost, repeated, cut off or given to the wrong speaker.

A sound conversation has an optional system message, then user and assistant in turn, the assistant
last. The cheapest edits that make a conversation sound are found by iterative deepening A*: a
depth-first search that tries the edits of each message in alphabetical order and gives up where the
edits so far and the least that the rest must cost exceed a limit. The limit grows until the search
gets through, so the first way through is the cheapest and, among equals, alphabetically the first.

    edit     cost
    Delete   2      the only edit for blank and repeated messages
    Insert   5      an empty message
    Keep     0      5 if the message is cut off
    Rerole   1      to user or assistant; 5 more if the message is cut off
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF_COST = 5
# What a message suffers from; worthless ones (blank or repeated) can only be deleted.
SOUND, CUT_OFF, REPEATED, BLANK = range(4)
# Who spoke last in the repaired conversation.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}


def _next_speaker(last: int) -> int:
    return ASSISTANT if last == USER else USER


class EditSearch:
    """The search over one conversation, given the first letters of its roles and its faults."""

    def __init__(self, initials: str, faults: bytes):
        self.initials, self.faults = initials, faults
        self.alternating = self._alternating_costs()
        self.failed: dict[tuple[int, int], int] = {}

    def _alternating_costs(self) -> np.ndarray:
        """The cost of the messages from each one on, if user (0) or assistant (1) must come next.

        It leaves out that a system message may be kept, so one scan from the end gives it.
        """
        costs = np.empty((len(self.initials) + 1, 2), np.int64)
        user, assistant = costs[-1] = 0, COSTS[INSERT]
        for place in range(len(self.initials) - 1, -1, -1):
            deleted, used = (user + COSTS[DELETE], assistant + COSTS[DELETE]), (assistant, user)
            user, assistant = deleted
            if self.faults[place] <= CUT_OFF:
                extra, own = self.faults[place] * CUT_OFF_COST, self.initials[place]
                user = min(user, used[0] + extra + (own != "u"))
                assistant = min(assistant, used[1] + extra + (own != "a"))
            user, assistant = min(user, assistant + COSTS[INSERT]), min(assistant, user + COSTS[INSERT])
            costs[place] = user, assistant
        return costs

    def least(self, place: int, last: int) -> int:
        """What the messages from `place` on cost at least: by the scan, or by a search that failed there."""
        cost = int(self.alternating[place, int(last == USER)])
        if last == NOBODY:  # a kept system message spares its deletion
            cost = max(0, cost - COSTS[DELETE])
        return max(cost, self.failed.get((place, last), 0))

    def edits(self, place: int, last: int) -> Iterator[tuple[str, int, int, int]]:
        """(edit, cost, next place, who spoke last then), in alphabetical order."""
        speaker, inside = _next_speaker(last), place < len(self.initials)
        if inside:
            yield DELETE, COSTS[DELETE], place + 1, last
        yield INSERT, COSTS[INSERT], place, speaker
        if inside and self.faults[place] <= CUT_OFF:
            extra, own = self.faults[place] * CUT_OFF_COST, self.initials[place]
            if own == ROLES[speaker][0]:
                yield KEEP, extra, place + 1, speaker
                return
            if own == "s" and last == NOBODY:
                yield KEEP, extra, place + 1, SYSTEM
            yield REROLE, COSTS[REROLE] + extra, place + 1, speaker

    def cheapest(self) -> tuple[int, str]:
        """The least cost and the first letters of the edits."""
        limit = self.least(0, NOBODY)
        while (audit := self._within(limit)) is None:
            limit = self.failed[0, NOBODY]
        return limit, audit

    def _within(self, limit: int) -> str | None:
        """The alphabetically first edits that cost at most `limit`.

        Only the edits and speakers on the way are held, two bytes for each, so a conversation may
        be very long.
        """
        audit, speakers = bytearray(), bytearray()
        place, last, left, tried = 0, NOBODY, limit, ""
        while True:
            if place == len(self.initials) and last in (NOBODY, ASSISTANT):
                return audit.decode()
            for edit, cost, following, speaker in self.edits(place, last):
                if edit > tried and cost + self.least(following, speaker) <= left:
                    audit.append(ord(edit))
                    speakers.append(last)
                    place, last, left, tried = following, speaker, left - cost, ""
                    break
            else:
                self.failed[place, last] = min(
                    cost + self.least(following, speaker) for _, cost, following, speaker in self.edits(place, last))
                if not audit:
                    return None
                tried, last = chr(audit.pop()), speakers.pop()
                place -= tried != INSERT
                left += next(cost for edit, cost, _, _ in self.edits(place, last) if edit == tried)


def _keyed(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, null roles and texts as one space, and a digest of both."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return messages.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn(
        "digest", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.Table]]:
    """The rows of each conversation, from batches sorted by their first column, conv_id."""
    held, current = [], None
    for batch in batches:
        begin = 0
        for key, rows in groupby(batch.column(0).to_pylist()):
            size = sum(1 for _ in rows)
            if held and key != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(begin, size))
            begin += size
    if held:
        yield current, pa.Table.from_batches(held)


def find_repairs(messages: DataFrame) -> DataFrame:
    """For every conversation its faults and the cheapest edits that repair it.

    messages has conv_id, turn, role and text; other columns are ignored. Messages are taken by
    turn, null turns first, those of one turn in a fixed order. Null roles and texts count as one
    space, null conversation ids as one conversation. Returns, besides conv_id:

    gaps       turns missing between the first and last one
    blank, duplicate, truncated
               messages whose first fault is to hold only white space, to repeat an earlier one's
               role and text, or to end without . ! or ?
    illegal    neighbours that no sound conversation has, such as two user messages
    cost       of the edits
    audit      their first letters in order

    Of each message only its speaker, fault and turn travel to the search, so the text of a long
    conversation is never gathered.
    """
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE))
    copies = Window.partitionBy("conv_id", "digest").orderBy("turn")
    initial = F.substring("role", 1, 1)
    facts = _keyed(messages).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "digest",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        F.when(trimmed == "", BLANK).when(F.substring(trimmed, -1, 1).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF).alias("own"))
    facts = facts.withColumn("repeat", F.row_number().over(copies) > 1).select(
        "conv_id", "turn", "digest", "initial", F.when(F.col("repeat") & (F.col("own") != BLANK), REPEATED).otherwise(F.col("own")).cast("tinyint").alias("fault"))
    fields = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in _runs(batches):
            turns = np.unique(rows["turn"].drop_null().to_numpy())
            gaps = int(turns[-1] - turns[0]) + 1 - len(turns) if len(turns) else 0
            initials = "".join(rows["initial"].to_pylist())
            faults = rows["fault"].to_numpy().astype(np.uint8)
            legal = sum(a + b in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            counts = [int((faults == fault).sum()) for fault in (BLANK, REPEATED, CUT_OFF)]
            cost, audit = EditSearch(initials, faults.tobytes()).cheapest()
            values = [key, gaps, *counts, len(initials) - 1 - legal, cost, audit]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, [rows.schema.field(0).type, *[pa.int64()] * 6, pa.string()], strict=True)], fields)

    schema = facts.select("conv_id").schema
    for field in fields[1:]:
        schema = schema.add(field, "string" if field == "audit" else "long")
    return (facts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
            .select("conv_id", "turn", "initial", "fault").mapInArrow(search, schema))


def repair(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, role, text), places from 0.

    repairs comes from find_repairs(messages). The rows of a conversation leave one task in order,
    which reads them as a stream after their edits; conversations without a message left have none.
    """
    ordered = (repairs.select("conv_id", "audit").unionByName(_keyed(messages), allowMissingColumns=True).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "digest").select("conv_id", "audit", "role", "text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, audit, at, place, last = None, "", 0, 0, NOBODY

        def inserted() -> Iterator[tuple]:
            nonlocal at, place, last
            while at < len(audit) and audit[at] == INSERT:
                last = _next_speaker(last)
                yield key, place, ROLES[last], ""
                at, place = at + 1, place + 1

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                out.extend(inserted())
                if row["audit"] is not None:
                    key, audit, at, place, last = row["conv_id"], row["audit"], 0, 0, NOBODY
                    continue
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    system = edit == KEEP and row["role"][0] == "s"
                    last = SYSTEM if system else _next_speaker(last)
                    out.append((key, place, row["role"] if edit == KEEP else ROLES[last], row["text"]))
                    place += 1
            yield _as_batch(out, batch.schema.field(0).type)
        yield _as_batch(list(inserted()), pa.int64() if key is None else pa.scalar(key).type)

    schema = ordered.select("conv_id").schema.add("place", "long").add("role", "string").add("text", "string")
    return ordered.mapInArrow(apply, schema)


def _as_batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = [key_type, pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "place", "role", "text"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 over the lines `role:text` of each conversation of repair().

    It reads the rows as they leave repair(), in the same tasks, and holds none of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                line = f"{row['role']}:{row['text']}".encode()
                if row["place"] == 0:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = row["conv_id"], hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in done], batch.schema.field(0).type), pa.array([d for _, d in done], pa.string())], ["conv_id", "repaired_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], batch.schema.field(0).type), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, repaired.select("conv_id").schema.add("repaired_sha256", "string"))
