import hashlib
import random

from pyspark.sql import functions as F

from aurum.llm.conversations import (
    BLANK, CUT_OFF, REPEATED, SOUND, EditSearch, conversation_digests, find_repairs, repair,
)


def cheapest_by_table(initials, faults):
    """(cost, edits) by filling in a table from the end, with every edit allowed everywhere."""
    best = {}
    for place in range(len(initials), -1, -1):
        found = {last: [] for last in ("", "s", "u", "a")}
        for last, options in found.items():
            if place == len(initials):
                options += [(0, "")] if last in ("", "a") else []
                continue
            cost, edits = best[place + 1, last]
            options.append((cost + 2, "D" + edits))
            if faults[place] <= CUT_OFF:
                extra, own = 5 * faults[place], initials[place]
                nexts = "a" if last == "u" else "u"
                if own == nexts or (own == "s" and not last):
                    cost, edits = best[place + 1, own]
                    options.append((cost + extra, "K" + edits))
                cost, edits = best[place + 1, nexts]
                options.append((cost + extra + 1, "R" + edits))
        for _ in range(4):  # inserted messages lead to states of the same place
            for last, options in found.items():
                after = found["a" if last == "u" else "u"]
                if after:
                    cost, edits = min(after)
                    options.append((cost + 5, "I" + edits))
        best |= {(place, last): min(options) for last, options in found.items()}
    return best[0, ""]


def test_search_finds_the_cheapest_and_first_edits():
    rng = random.Random(5)
    for _ in range(4000):  # made-up conversations
        size = rng.randint(0, 12)
        initials = "".join(rng.choices("sua?", weights=[1, 4, 4, 1], k=size))
        faults = bytes(rng.choices([SOUND, CUT_OFF, REPEATED, BLANK], weights=[6, 2, 1, 1], k=size))
        assert EditSearch(initials, faults).cheapest() == cheapest_by_table(initials, faults), (initials, faults)


def test_search_of_a_very_long_conversation():
    rng = random.Random(6)
    initials = "".join(rng.choices("sua", weights=[1, 9, 9], k=60_000))
    cost, audit = EditSearch(initials, bytes(rng.choices([0, 1, 2], weights=[8, 1, 1], k=60_000))).cheapest()
    assert len(audit) >= 60_000 and cost > 0


def test_repair_of_made_up_chats(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),  # sound
        (2, 0, "user", "Why?"), (2, 3, "user", "Really why?"), (2, 4, "assistant", " \t"),  # lost turns, blank answer
        (3, None, "system", "Be kind."), (3, 1, "user", "Ok."), (3, 1, "user", "Ok."), (3, 2, "assistant", "cut o"),
        (4, 0, None, None), (4, 1, "", ""),
        (None, 0, "tool", "Yes."), (None, 1, "assistant", "No."),
    ]
    chats = spark.createDataFrame([(*r, "x", 7) for r in rows], "conv_id long, turn long, role string, text string, audit string, place int")
    found = find_repairs(chats)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 0, 0, 1, 3, "KRD"), 3: (0, 0, 1, 1, 1, 6, "RRDD"),
        4: (0, 2, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 1, 1, "RK")}
    fixed = repair(chats, found)
    texts = {}
    for r in sorted(fixed.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {
        1: ["user:Hello.", "assistant:Hi!"], 2: ["user:Why?", "assistant:Really why?"],
        3: ["user:Be kind.", "assistant:Ok."], None: ["user:Yes.", "assistant:No."]}
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(fixed).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}
    assert find_repairs(chats.limit(0)).count() == repair(chats.limit(0), found.limit(0)).count() == 0


def test_inserted_messages_are_written(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(9)]
    rows += [(2, 0, "user", "Anyone there?")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    # A repair by hand: keep all messages and add the missing answer.
    by_hand = spark.createDataFrame([(1, "K" * 9 + "I"), (2, "KI")], "conv_id long, audit string")
    got = repair(chats, by_hand).where(F.col("text") == "").select("conv_id", "place", "role").collect()
    assert sorted(map(tuple, got)) == [(1, 9, "assistant"), (2, 1, "assistant")]
