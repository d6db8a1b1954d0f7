"""Repair of chat conversations: the cheapest edits that give them a legal order of roles.

A legal conversation is an optional system turn, then pairs of a user turn and an
assistant turn, or nothing at all. Each conversation becomes a string with one
character a turn. The edits are found on that string by iterative-deepening A*:
depth-first search under a cost bound that rises until some path succeeds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.functions.ranking import rank_within_ranges
from travelbill.llm.common import cut_lineage

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5  # costs; keeping a turn is free

# One character for each turn: its role's initial (o: any other) if it may stay, in
# capitals if it is truncated, or a digit if it must go.
INITIALS, STAYS, CUT_OFF, GOES = "suao", "suao", "SUAO", "1234"

# What the turns so far end in. Each state but the first asks for one role.
START, SYSTEM, USER, ASSISTANT = range(4)
WANTED = ("u", "u", "a", "u")
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}

FRAGMENT = 4096  # turns of one conversation that are gathered at a time
WHITE = " \t\n\x0b\x0c\r"


def least_costs(symbols: str) -> list[tuple[int, int, int, int]]:
    """A lower bound of the cost from each turn on, by state: what it would cost if
    the conversation might end after any turn."""
    start = user = assistant = 0  # by the role wanted next
    bounds = [(0, 0, 0, 0)]
    for symbol in reversed(symbols):
        ways = {"s": [DELETE + start], "u": [DELETE + user], "a": [DELETE + assistant]}
        if symbol not in GOES:
            extra = TRUNCATED if symbol in CUT_OFF else 0
            initial = symbol.lower()
            ways["u"].append(extra + (initial != "u") * REROLE + assistant)
            ways["a"].append(extra + (initial != "a") * REROLE + user)
            ways["s"].append(extra + user if initial == "s" else ways["u"][1])
        next_user, next_assistant = min(ways["u"]), min(ways["a"])
        user, assistant = min(next_user, INSERT + next_assistant), min(next_assistant, INSERT + next_user)
        start = min(*ways["s"], user)
        bounds.append((start, user, assistant, user))
    return bounds[::-1]


def _edits(symbols: str, at: int, state: int) -> Iterator[tuple[str, str, int, int, int]]:
    """Every edit possible at a turn, in the order of their letters: letter, role
    given, cost, next turn and next state."""
    wanted = WANTED[state]
    symbol = symbols[at] if at < len(symbols) else None
    if symbol:
        yield "D", "", DELETE, at + 1, state
    yield "I", wanted, INSERT, at, AFTER[wanted]
    if symbol and symbol not in GOES:
        initial = symbol.lower()
        extra = TRUNCATED if symbol in CUT_OFF else 0
        if initial == wanted or (initial == "s" and state == START):
            yield "K", "", extra, at + 1, AFTER[initial]
        if initial != wanted:
            yield "R", wanted, REROLE + extra, at + 1, AFTER[wanted]


def cheapest_edits(symbols: str) -> tuple[int, list[tuple[str, str]]]:
    """The least cost, and the edits with their roles; of equally cheap ones those
    whose letters sort first.

    Under each bound the edits are tried in the order of their letters, so the first
    path to a legal end is the answer. ``failed`` keeps what was left to spend when a
    turn and state led nowhere, so none is searched again with as little.
    """
    ahead = least_costs(symbols)
    bound = ahead[0][0]
    failed: dict[tuple[int, int], int] = {}
    while True:
        path: list[tuple[str, str]] = []
        stack = [(0, START, bound, _edits(symbols, 0, START))]
        while stack:
            at, state, left, edits = stack[-1]
            if at == len(symbols) and state in (START, ASSISTANT):
                return bound - left, path
            for letter, role, cost, after, then in edits:
                rest = left - cost
                if rest >= ahead[after][then] and failed.get((after, then), -1) < rest:
                    path.append((letter, role))
                    stack.append((after, then, rest, _edits(symbols, after, then)))
                    break
            else:
                failed[at, state] = left
                stack.pop()
                if path:
                    path.pop()
        bound += 1


@lru_cache(1 << 16)
def _short_repair(symbols: str) -> tuple:
    return _repair(symbols)


def _repair(symbols: str) -> tuple:
    """Cost, letters of all edits, one letter for each given turn (D, K or its new
    role's initial) and the turns to insert as (turn that follows, order, role)."""
    cost, edits = cheapest_edits(symbols)
    fates, added = [], []
    for order, (letter, role) in enumerate(edits):
        if letter == "I":
            added.append({"place": len(fates) + 1, "part": order - len(edits), "role": ROLES[role]})
        else:
            fates.append(role or letter)
    return cost, "".join(letter for letter, _ in edits), "".join(fates), added


def _illegal(symbols: str) -> int:
    plain = symbols.lower().translate(str.maketrans(GOES, INITIALS))
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        found = [(_short_repair if len(text) <= 64 else _repair)(text) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([_illegal(text) for text in texts], pa.int64()),
                pa.array([f[0] for f in found], pa.int64()),
                *[pa.array([f[k] for f in found], pa.string()) for k in (1, 2)],
                pa.array([f[3] for f in found], pa.list_(pa.struct([("place", pa.int64()), ("part", pa.int32()), ("role", pa.string())]))),
            ],
            names=["conv_id", "illegal", "cost", "audit", "fates", "added"],
        )


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of (conv_id, turn, role, text).

    A turn is at fault if it is blank, or repeats the role and text of an earlier
    one, or is truncated (it does not end in ``.``, ``!`` or ``?``), whichever holds
    first. Blank and repeated turns are deleted. Edits cost 2 to delete a turn, 1 to
    give it another role, 5 to insert an empty one and 5 for each truncated turn that
    stays. Turns are taken by number, nulls first, then by role and text. A null role
    or text counts as one blank. Rows without conv_id take no part; other columns
    are ignored.

    Returns one row for each conversation (gaps: turn numbers missing between the
    first and the last; blank, duplicate, truncated: turns at fault; illegal: neighbours
    in a wrong order; cost; audit: the initials of all edits) and the repaired turns
    (conv_id, place and part, which give their order, role and text).
    """
    blank = F.lit(" ")
    given = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    )
    placed = rank_within_ranges(given, ["conv_id"], ["turn", "role", "text"], "place").withColumn(
        "said", F.sha2(F.concat(F.char_length("role").cast("string"), blank, "role", "text"), 256)
    )
    first = placed.groupBy("conv_id", "said").agg(F.min("place").alias("first_place"))
    end = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("place") > F.col("first_place"), "duplicate")
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    )
    kind = F.when(F.col("fault").isin("blank", "duplicate"), GOES).when(F.col("fault") == "truncated", CUT_OFF).otherwise(STAYS)
    initial = F.greatest(F.lit(1), F.instr(F.lit(INITIALS[:3]), F.substring("role", 1, 1)))
    known = F.substring("role", 1, 1).isin(*INITIALS[:3])
    judged = cut_lineage(
        placed.join(first, ["conv_id", "said"])
        .withColumn("fragment", F.floor((F.col("place") - 1) / FRAGMENT))
        .withColumn("fault", fault)
        .drop("said", "first_place")
        .withColumn("symbol", F.substring(kind, F.when(known, initial).otherwise(F.lit(len(INITIALS))), F.lit(1)))
    )

    strung = lambda by, what: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, what))), lambda s: s[what]), "")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    numbers = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"), *faults
    )
    strings = judged.groupBy("conv_id", "fragment").agg(strung("place", "symbol").alias("symbols"))
    whole = strings.groupBy("conv_id").agg(strung("fragment", "symbols").alias("symbols"))
    key = turns.schema["conv_id"].dataType.simpleString()
    added = "array<struct<place: long, part: int, role: string>>"
    found = cut_lineage(
        whole.mapInArrow(_search, f"conv_id {key}, illegal long, cost long, audit string, fates string, added {added}")
    )

    starts = F.sequence(F.lit(0), F.floor((F.char_length("fates") - 1) / FRAGMENT))
    cut = F.transform(starts, lambda f: F.substring("fates", (f * FRAGMENT + 1).cast("int"), F.lit(FRAGMENT)))
    fates = found.select("conv_id", F.posexplode(cut).alias("fragment", "fates"))
    fate = F.substring("fates", (F.col("place") - F.col("fragment") * FRAGMENT).cast("int"), F.lit(1))
    role = F.when(F.col("fate") == "u", ROLES["u"]).when(F.col("fate") == "a", ROLES["a"]).otherwise(F.col("role"))
    kept = (
        judged.join(fates, ["conv_id", "fragment"]).withColumn("fate", fate).filter("fate != 'D'")
        .select("conv_id", "place", F.lit(0).alias("part"), role.alias("role"), "text")
    )
    new = found.select("conv_id", F.inline("added")).select("*", F.lit("").alias("text"))
    summary = numbers.join(found.select("conv_id", "illegal", "cost", "audit"), "conv_id")
    return summary, kept.unionByName(new)


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and ``repaired_sha256``: the digest of each conversation's turns as
    lines ``role:text``. Texts stream through the digest, so that a conversation of
    any length needs no more memory than a short one."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, done = [], []
        current = digest = None
        for batch in batches:
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv_id != current:
                    if digest is not None:
                        ids.append(current)
                        done.append(digest.hexdigest())
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.types[0]), pa.array(done)], names=names)
                ids, done = [], []
            kind = batch.schema.types[0]
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names=names)

    names = ["conv_id", "repaired_sha256"]
    lines = (
        repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
        .select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    )
    key = repaired.schema["conv_id"].dataType.simpleString()
    return lines.mapInArrow(read, f"conv_id {key}, repaired_sha256 string")
