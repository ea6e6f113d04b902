"""The cheapest repair of conversations whose turns are damaged.

A sound conversation has an optional system turn, then user and assistant in turns, and ends with
the assistant. A turn can be kept, get the role user or assistant, or be deleted, and empty turns
can be inserted. What matters of a turn is one symbol, for its role and its fault; a conversation
is a short string of symbols, and most of these strings share long parts.

So the strings of a batch are compressed to a grammar by Re-Pair: the most frequent pair of
neighbours becomes a rule, again and again. For every rule there is one matrix: the least cost of
taking what the rule stands for from any state of the repaired conversation to any other, and the
edits that do so. The matrix of a rule is the min-plus product of those of its two parts, computed
once and shared by all conversations that hold the rule. The edits are ropes, which share their
parts likewise.

A conversation is cut into pieces of bounded length before that, and the matrices of its pieces
are joined in Spark. Texts are only read again to write the repaired turns, one after the other.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import ship_with_tasks
from eventide.llm.stored import stored

ship_with_tasks(__name__)

#: Turns in one piece of a conversation.
PIECE = 10_000
BLANKS = " \t\n\v\f\r"

#: What the repaired conversation ends with so far: nothing, system, user or assistant.
STATES = range(4)
NOTHING, SYSTEM, USER, ASSISTANT = STATES
#: States in which a user or an assistant turn may follow, and the state after it.
TURNS = {"u": ((NOTHING, USER), (SYSTEM, USER), (ASSISTANT, USER)), "a": ((USER, ASSISTANT),),
         "s": ((NOTHING, SYSTEM),)}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
IMPOSSIBLE = 1 << 40
#: Cost and edits that complete a conversation from each state.
ENDINGS = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))

MATRIX_SCHEMA = "conv_id string, piece long, costs array<long>, audits array<string>"


# ---------------------------------------------------------------- ropes and matrices


def join(a, b):
    """Two ropes, one after the other. A rope is a string or a pair of ropes."""
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) < 64:
        return a + b
    return (a, b)


def text_of(rope) -> str:
    """The letters of a rope."""
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += part[::-1]
    return "".join(parts)


def product(first: dict, second: dict) -> dict:
    """What two parts cost one after the other, from state to state. Among equal costs the edits
    that come first in ASCII order win. Every part ends with the edit of a turn, so no part's
    edits can begin another's, and the least whole consists of least parts."""
    found: dict = {}
    for (start, middle), (cost, audit) in first.items():
        for end in STATES:
            if (middle, end) not in second:
                continue
            more, after = second[middle, end]
            old = found.get((start, end))
            if old is None or cost + more < old[0]:
                found[start, end] = cost + more, join(audit, after)
            elif cost + more == old[0]:
                new = join(audit, after)
                if text_of(new) < text_of(old[1]):
                    found[start, end] = old[0], new
    return found


def turn_matrix(symbol: str) -> dict:
    """The matrix of one turn: insertions before it, then its own edit. ``d`` is a turn that must
    go; else the letter is the first of its role (``o`` for any other role), in capitals if its
    text is truncated."""
    before = {(s, s): (0, "") for s in STATES}
    before |= {step: (INSERT, "I") for role in "ua" for step in TURNS[role]}
    before |= {(s, ASSISTANT): (2 * INSERT, "II") for s in (NOTHING, SYSTEM)}
    edits = {(s, s): (DELETE, "D") for s in STATES}
    if symbol != "d":
        more = TRUNCATED if symbol.isupper() else 0
        edits |= {step: (REROLE + more, "R") for role in "ua" for step in TURNS[role]}
        edits |= {step: (more, "K") for step in TURNS.get(symbol.lower(), ())}
    return product(before, edits)


# ---------------------------------------------------------------- grammar


def re_pair(strings: list[str]) -> tuple[list[tuple], list[list]]:
    """Rules and the compressed strings. A symbol is a letter or the number of a rule, and a
    rule is a pair of symbols. The most frequent pair is replaced first, until none repeats."""
    symbols: list = []
    for string in strings:
        symbols += [*string, None]
    ahead = list(range(1, len(symbols) + 1))
    behind = list(range(-1, len(symbols) - 1))
    places = defaultdict(set)

    def pair_at(i: int) -> tuple | None:
        j = ahead[i] if i >= 0 else len(symbols)
        if j >= len(symbols) or symbols[i] is None or symbols[j] is None:
            return None
        return symbols[i], symbols[j]

    for i in range(len(symbols)):
        if pair := pair_at(i):
            places[pair].add(i)
    number = count()  # settles equal frequencies
    queue = [(-len(at), next(number), pair) for pair, at in places.items() if len(at) > 1]
    heapq.heapify(queue)
    rules: list[tuple] = []
    while queue:
        frequency, order, pair = heapq.heappop(queue)
        found = places.get(pair, ())
        if len(found) < 2:
            continue
        if len(found) != -frequency:
            heapq.heappush(queue, (-len(found), order, pair))
            continue
        grown = {}
        for i in sorted(places.pop(pair)):
            if pair_at(i) != pair:  # overlaps the occurrence before it
                continue
            j = ahead[i]
            for at in (behind[i], j):
                if (old := pair_at(at)) and old != pair:
                    places[old].discard(at)
            symbols[i], symbols[j] = len(rules), None
            ahead[i] = ahead[j]
            if ahead[j] < len(symbols):
                behind[ahead[j]] = i
            for at in (behind[i], i):
                if new := pair_at(at):
                    places[new].add(at)
                    grown[new] = True
        rules.append(pair)
        for new in grown:
            if len(places[new]) > 1:
                heapq.heappush(queue, (-len(places[new]), next(number), new))
    packed, i = [[]], 0
    while i < len(symbols):
        if symbols[i] is None:
            packed.append([])
        else:
            packed[-1].append(symbols[i])
        i = ahead[i]
    return rules, packed[:-1]


def transfer_matrices(strings: list[str]) -> dict[str, dict]:
    """The matrix of each different string of turn symbols, which must not be empty."""
    distinct = sorted(set(strings))
    rules, packed = re_pair(distinct)
    known: dict = {s: turn_matrix(s) for s in set("".join(distinct))}
    for number, (a, b) in enumerate(rules):
        known[number] = product(known[a], known[b])
    found = {}
    for string, symbols in zip(distinct, packed):
        matrix = known[symbols[0]]
        for symbol in symbols[1:]:
            matrix = product(matrix, known[symbol])
        found[string] = matrix
    return found


# ---------------------------------------------------------------- conversations


def with_faults(conversations: DataFrame) -> DataFrame:
    """The turns ``conv_id, place, turn, role, text`` with the first fault of each (``blank``,
    ``duplicate``, ``truncated`` or null) and its ``symbol``.

    Turns are numbered from 1 by ``turn``, nulls first; equal ones are ordered by role and text.
    A null role or text counts as one space. A text without anything but blanks is blank, a turn
    whose role and text stood earlier is a duplicate, and a text that does not end in ``.``, ``!``
    or ``?`` is truncated.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                 F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    end = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(end == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated"))
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin(*"sua"), initial).otherwise("o")
    return (placed.withColumn("again", again).withColumn("fault", fault).drop("again")
            .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "d")
                        .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)))


def with_text_ids(table: DataFrame) -> DataFrame:
    """The table with ``conv_id`` as text, which pandas keeps whole beside nulls."""
    return table.withColumn("conv_id", F.col("conv_id").cast("string"))


def with_ids_of(turns: DataFrame, table: DataFrame) -> DataFrame:
    """The table with ``conv_id`` of the type it has in ``turns``."""
    return table.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def piece_matrices(turns: DataFrame, piece: int) -> DataFrame:
    """The matrix of every piece of a conversation: ``conv_id, piece, costs, audits``, both in
    the order of start and end state."""
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flat = {}
            for string, matrix in transfer_matrices(list(batch["symbols"])).items():
                cells = [matrix.get((a, b), (IMPOSSIBLE, "")) for a in STATES for b in STATES]
                flat[string] = [c for c, _ in cells], [text_of(t) for _, t in cells]
            costs, audits = zip(*batch["symbols"].map(flat)) if len(batch) else ((), ())
            yield batch[["conv_id", "piece"]].assign(costs=costs, audits=audits)

    symbols = F.array_sort(F.collect_list(F.struct("place", "symbol")))["symbol"]
    pieces = (turns.groupBy("conv_id", F.floor((F.col("place") - 1) / piece).alias("piece"))
              .agg(F.array_join(symbols, "").alias("symbols")))
    return with_ids_of(turns, with_text_ids(pieces).mapInPandas(solve, MATRIX_SCHEMA))


def _least(candidates: list[tuple[Column, Column]]) -> Column:
    return F.array_min(F.array(*[F.struct(cost.alias("cost"), audit.alias("audit"))
                                 for cost, audit in candidates]))


def cheapest_edits(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """``conv_id, cost, audit`` of every conversation: the least cost of a repair and the initials
    of its edits in order (Keep, Rerole, Delete, Insert), the first in ASCII order among equals.
    ``turns`` comes from ``with_faults``."""
    def move(reached: Column, matrix: Column) -> Column:
        return F.array(*[_least([(reached[a]["cost"] + matrix["costs"][4 * a + b],
                                  F.concat(reached[a]["audit"], matrix["audits"][4 * a + b]))
                                 for a in STATES]) for b in STATES])

    start = F.array(*[F.struct(F.lit(0 if s == NOTHING else IMPOSSIBLE).cast("long").alias("cost"),
                               F.lit("").alias("audit")) for s in STATES])
    best = F.aggregate("pieces", start, move, lambda reached: _least(
        [(reached[s]["cost"] + cost, F.concat(reached[s]["audit"], F.lit(audit)))
         for s, (cost, audit) in enumerate(ENDINGS)]))
    return (piece_matrices(turns, piece).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("piece", "costs", "audits"))).alias("pieces"))
            .select("conv_id", best.alias("best")).select("conv_id", "best.*"))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after the edits: ``conv_id, number, role, text``, numbered from 1. All turns of a
    conversation stand in one partition, in order. Each is written as it is read, so a
    conversation of any length needs little memory."""
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, audit, at, number, last = None, "", 0, 0, ""
        for batch in batches:
            rows = []

            def put(role: str, text: str) -> None:
                nonlocal number, last
                number, last = number + 1, role[:1]
                rows.append((conv_id, number, role, text))

            def expected() -> str:
                return "assistant" if last == "u" else "user"

            def inserted() -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    put(expected(), "")
                    at += 1

            for key, place, role, text in batch.itertuples(index=False, name=None):
                if place == 0:  # the edits of the next conversation
                    conv_id, audit, at, number, last = key, text, 0, 0, ""
                    inserted()
                    continue
                edit, at = audit[at], at + 1
                if edit != "D":
                    put(role if edit == "K" else expected(), text)
                inserted()
            yield pd.DataFrame(rows, columns=["conv_id", "number", "role", "text"])

    given = turns.select("conv_id", "place", "role", "text").unionByName(
        edits.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"),
                     F.col("audit").alias("text")))
    ordered = with_text_ids(given).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return with_ids_of(turns, ordered.mapInPandas(
        rewrite, "conv_id string, number long, role string, text string"))


def turn_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of each conversation that
    ``repaired_turns`` gave."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, state = None, None
        for batch in batches:
            rows = []
            for key, number, role, text in batch.itertuples(index=False, name=None):
                if number == 1:
                    if state:
                        rows.append((conv_id, state.hexdigest()))
                    conv_id, state = key, hashlib.sha256()
                state.update(f"{'' if number == 1 else chr(10)}{role}:{text}".encode())
            yield pd.DataFrame(rows, columns=["conv_id", "sha256"])
        if state:
            yield pd.DataFrame([(conv_id, state.hexdigest())], columns=["conv_id", "sha256"])

    return with_ids_of(repaired, with_text_ids(repaired).mapInPandas(
        digest, "conv_id string, sha256 string"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``conversations (conv_id, turn, role,
    text)``.

    Returns ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate, truncated`` (turns by
    their first fault), ``illegal`` (neighbours whose roles may not follow each other), ``cost,
    audit`` (see ``cheapest_edits``) and ``repaired_sha256`` of the repaired turns. Other columns
    are ignored, repeated rows are duplicates, and turns without an id are one conversation. See
    ``with_faults`` for nulls. An empty table gives no rows.
    """
    turns = stored(with_faults(conversations), "turns")
    order = Window.partitionBy("conv_id").orderBy("place")
    roles = F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1)))
    narrow = turns.select("conv_id", "turn", "fault", (~roles.isin("su", "ua", "au"))
                          .alias("illegal"), F.lag("turn").over(order).alias("before"))
    distinct = F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("before")))
    gaps = F.max("turn") - F.min("turn") + 1 - distinct
    counts = narrow.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f)
          for f in ("blank", "duplicate", "truncated")],
        F.count_if(F.coalesce("illegal", F.lit(False))).alias("illegal"))
    edits = stored(cheapest_edits(turns), "conversation-edits")
    digests = turn_digests(repaired_turns(turns, edits))
    none = hashlib.sha256().hexdigest()
    for found in (edits, digests):
        other = found.withColumnRenamed("conv_id", "same_id")
        counts = counts.join(other, F.col("conv_id").eqNullSafe(F.col("same_id")), "left"
                             ).drop("same_id")
    return (counts.withColumn("repaired_sha256", F.coalesce("sha256", F.lit(none)))
            .drop("sha256"))
