"""Repair the order of roles in damaged conversations at the least cost.

A generalised LR parser reads a conversation's roles against the grammar

    conversation -> nothing | closed
    closed       -> open assistant
    open         -> user | system user | closed user

and may keep, rerole or delete each turn and insert turns without text. All
ways to read the turns so far form one graph-structured stack. Where two ways
have the same stack top, they go on alike, so only the one with the smaller
(cost, audit) stays; the audit is the edits' initials in order.

What a run of turns does to each stack top is again a set of moves like those
of a single turn. So a long conversation is cut into parts that are parsed
apart, and the parts' moves are then put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .text import WORD

# The grammar's LR(0) table: a shift's next state, the rule that a state completes with its length, and gotos.
SHIFT = {(0, "u"): 3, (0, "s"): 4, (1, "u"): 5, (2, "a"): 6, (4, "u"): 7}
REDUCE = {3: ("open", 1), 5: ("open", 2), 6: ("closed", 2), 7: ("open", 2)}
GOTO = {(0, "closed"): 1, (0, "open"): 2}
ACCEPTED = {0, 1}

# Initials of roles that may follow each other.
LEGAL = ("su", "ua", "au")

ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Turns with numbers of one such range are parsed together.
PART_TURNS = 1024

Stack = tuple[int, ...]
# Per stack top: cost, audit and stack top afterwards.
Moves = dict[int, list[tuple[int, str, int]]]


def shifted(stack: Stack, symbol: str) -> Stack | None:
    """The stack after a symbol and all reductions it completes; None if the grammar has no such turn there."""
    if (stack[-1], symbol) not in SHIFT:
        return None
    stack = (*stack, SHIFT[stack[-1], symbol])
    while stack[-1] in REDUCE:
        name, length = REDUCE[stack[-1]]
        stack = stack[:-length]
        stack = (*stack, GOTO[stack[-1], name])
    return stack


def _all_stacks() -> dict[int, Stack]:
    """Every stack between turns, by its top; this grammar leaves one below each top."""
    stacks, new = {0: (0,)}, [(0,)]
    while new:
        stack = new.pop()
        for symbol in "sua":
            after = shifted(stack, symbol)
            if after and after[-1] not in stacks:
                stacks[after[-1]] = after
                new.append(after)
    return stacks


STACKS = _all_stacks()


def least(ways: Iterable[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Merge ways with equal stack tops: the smallest (cost, audit) of each stays."""
    best: dict[int, tuple[int, str, int]] = {}
    for way in ways:
        if way[2] not in best or way < best[way[2]]:
            best[way[2]] = way
    return list(best.values())


def follow(ways: list[tuple[int, str, int]], moves: Moves) -> list[tuple[int, str, int]]:
    """Let every way take every move its stack top allows."""
    return least((cost + more, audit + edits, after) for cost, audit, top in ways for more, edits, after in moves[top])


def _insertions(top: int) -> list[tuple[int, str, int]]:
    """Ways to insert turns at a stack top, none included."""
    ways, new = [(0, "", top)], [(0, "", top)]
    while new:
        cost, audit, at = new.pop()
        for symbol in ROLES:
            after = shifted(STACKS[at], symbol)
            if after and after[-1] not in {w[2] for w in ways}:
                new.append((cost + INSERT, audit + "I", after[-1]))
                ways.append(new[-1])
    return ways


def turn_moves(symbol: str, fault: str) -> Moves:
    """What a turn does to each stack top: insertions before it, then one edit of the turn itself."""
    def edits(top: int) -> Iterator[tuple[int, str, int]]:
        yield DELETE, "D", top
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED * (fault == "truncated")
            if kept := shifted(STACKS[top], symbol):
                yield extra, "K", kept[-1]
            for role in ROLES:
                if changed := shifted(STACKS[top], role):
                    yield extra + REROLE, "R", changed[-1]

    return {top: least((cost + more, audit + edit, after) for cost, audit, at in _insertions(top)
                       for more, edit, after in edits(at)) for top in STACKS}


FAULTS = ("", "blank", "duplicate", "truncated")
TURN_MOVES = {f"{symbol}{fault}": turn_moves(symbol, fault) for symbol in "sua?" for fault in FAULTS}
ENDINGS: Moves = {top: [w for w in _insertions(top) if w[2] in ACCEPTED] for top in STACKS}


def part_moves(kinds: Iterable[str]) -> Moves:
    """What a run of turns, given as role initial and fault, does to each stack top."""
    moves: Moves = {top: [(0, "", top)] for top in STACKS}
    for kind in kinds:
        turn = TURN_MOVES[kind]
        moves = {top: follow(ways, turn) for top, ways in moves.items()}
    return moves


def join_parts(parts: list[Moves]) -> tuple[int, list[tuple[int, str]]]:
    """The least cost of a conversation, and for each part the stack top it starts from and its audit.

    Parts' audits from one stack top are replaced by their rank, a single
    character, so a long conversation's audit is never copied along.
    """
    ranked = []
    for moves in parts:
        ranked.append({top: sorted(ways, key=lambda w: w[1]) for top, ways in moves.items()})
    ways = [(0, "", 0)]
    for moves in ranked:
        ways = follow(ways, {top: [(cost, chr(i), after) for i, (cost, _, after) in enumerate(found)]
                             for top, found in moves.items()})
    cost, ranks, _ = min((c + more, ranks + edits, end) for c, ranks, top in ways for more, edits, end in ENDINGS[top])
    top, chosen = 0, []
    for moves, rank in zip(ranked, ranks):
        _, audit, after = moves[top][ord(rank)]
        chosen.append((top, audit))
        top = after
    if chosen:
        chosen[-1] = (chosen[-1][0], chosen[-1][1] + ranks[len(parts):])
    return cost, chosen


def apply_audit(audit: str, top: int, symbols: list[str]) -> list[tuple[int, str | None]]:
    """The repaired turns: each one's place among the given turns, -1 if inserted, and its new role or None."""
    stack, at, out = STACKS[top], 0, []
    for edit in audit:
        if edit == "K":
            stack = shifted(stack, symbols[at])
            out.append((at, None))
        elif edit in "RI":
            symbol = next(s for s in ROLES if shifted(stack, s))
            stack = shifted(stack, symbol)
            out.append((at if edit == "R" else -1, ROLES[symbol]))
        at += edit != "I"
    return out


def with_faults(turns: DataFrame) -> DataFrame:
    """Add the first fault of each turn: blank, duplicate, truncated, or empty text for none.

    A duplicate repeats the role and text of an earlier turn; a text is
    truncated if it does not end with a full stop, exclamation or question mark.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return turns.withColumn("copy", F.row_number().over(earlier)).withColumn("fault", F.when(
        ~F.col("text").rlike(WORD), "blank").when(F.col("copy") > 1, "duplicate").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("")).drop("copy")


_WAYS = "array<struct<start: int, cost: bigint, audit: string, stop: int>>"
_CHOSEN = "struct<cost: bigint, chosen: array<struct<start: int, audit: string>>>"
_EDITS = "array<struct<place: int, role: string>>"


def _part_ways(kinds: pd.Series) -> pd.Series:
    return pd.Series([[(top, *way[:2], way[2]) for top, ways in part_moves(k).items() for way in ways] for k in kinds])


def _join_ways(parts: pd.Series) -> pd.DataFrame:
    found = []
    for conversation in parts:
        tables: list[Moves] = []
        for part in conversation:
            tables.append({top: [] for top in STACKS})
            for way in part["ways"]:
                tables[-1][way["start"]].append((int(way["cost"]), way["audit"], int(way["stop"])))
        found.append(join_parts(tables))
    return pd.DataFrame({"cost": [c for c, _ in found], "chosen": [x for _, x in found]})


def _edited(audit: pd.Series, start: pd.Series, symbols: pd.Series) -> pd.Series:
    return pd.Series([apply_audit(a, int(t), list(s)) for a, t, s in zip(audit, start, symbols)])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation; one row per part of at most about ``PART_TURNS`` turns.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number,
    those without one first, then by role and text. NULL roles and texts count
    as empty, and NULL conv_ids make up one conversation. Blank and duplicate turns
    are deleted; keeping a truncated one costs extra. Returns conv_id, part,
    turns (turn, role, text, fault), cost (of the whole conversation), audit
    and repaired (role, text). Other columns are ignored.
    """
    scratch = Scratch(turns.sparkSession, "repair")
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1 << 62)).cast("long")
    initial = F.substring("role", 1, 1)
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    parts = with_faults(clean).groupBy("conv_id", part.alias("part")).agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text", "fault", symbol.alias("symbol")))).alias("turns"))
    kinds = F.transform("turns", lambda t: F.concat(t["symbol"], t["fault"]))
    parts = scratch.save(parts.withColumn("ways", F.pandas_udf(_part_ways, _WAYS)(kinds)), "parts")
    joined = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "ways"))).alias("parts")).withColumn(
        "found", F.pandas_udf(_join_ways, _CHOSEN)("parts"))
    chosen = joined.select(F.col("conv_id").alias("of"), "found.cost", F.explode(F.arrays_zip(
        F.col("parts.part").alias("part"), F.col("found.chosen").alias("chosen"))).alias("piece")).select(
        "of", "cost", F.col("piece.part").alias("part"), F.col("piece.chosen.start").alias("start"),
        F.col("piece.chosen.audit").alias("audit"))
    edits = F.pandas_udf(_edited, _EDITS)("audit", "start", F.transform("turns", lambda t: t["symbol"]))
    repaired = F.transform("edits", lambda e: F.struct(
        F.coalesce(e["role"], F.get(F.col("turns"), e["place"])["role"]).alias("role"),
        F.when(e["place"] < 0, "").otherwise(F.get(F.col("turns"), e["place"])["text"]).alias("text")))
    return parts.join(chosen, parts["conv_id"].eqNullSafe(chosen["of"]) & (parts["part"] == chosen["part"])).select(
        "conv_id", parts["part"], "turns", "cost", "audit", edits.alias("edits")).withColumn(
        "repaired", repaired).drop("edits")


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each conversation's parts, which come in order; texts are digested as they pass."""
    names = [c.split()[0] for c in _REPORT.split(", ")]

    def told(c: dict) -> tuple:
        gaps = 0 if c["low"] is None else c["high"] - c["low"] + 1 - c["numbers"]
        return (c["conv_id"], gaps, *(c[k] for k in names[2:7]), "".join(c["audit"]), c["digest"].hexdigest())

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    now: dict | None = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now is None or now["conv_id"] != row["conv_id"]:
                if now:
                    done.append(told(now))
                now = row | {"audit": [], "digest": hashlib.sha256(), "empty": True}
            else:
                for k in ("numbers", "blank", "duplicate", "truncated", "illegal"):
                    now[k] += row[k]
                now["illegal"] += now["last"] + row["first"] not in LEGAL
                now["last"] = row["last"]
                if now["low"] is None:
                    now["low"] = row["low"]
                now["high"] = row["high"]
            now["audit"].append(row["audit"])
            if row["repaired"] is not None:
                now["digest"].update(("" if now["empty"] else "\n").encode() + row["repaired"].encode("utf-8", "surrogatepass"))
                now["empty"] = False
        if done:
            yield batch_of(done)
    if now:
        yield batch_of([told(now)])


def conversation_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and its repair in short.

    ``conversations`` (conv_id) names those to report on, also where no turn
    is left. Returns conv_id, gaps (missing turn numbers), blank, duplicate and
    truncated (turns by their first fault), illegal (neighbours whose roles
    cannot follow each other), cost, audit and repaired_sha256 (of the lines
    ``role:text``).
    """
    def count(fault: str) -> Column:
        return F.size(F.filter("turns", lambda t: t["fault"] == fault)).cast("long").alias(fault)

    symbols = F.transform("turns", lambda t: t["symbol"])
    numbers = F.array_distinct(F.array_compact(F.transform("turns", lambda t: t["turn"])))
    pairs = F.zip_with(F.slice("symbols", 1, F.size("symbols") - 1), F.slice("symbols", 2, F.size("symbols")),
                       lambda a, b: F.concat(a, b))
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    parts = repair_conversations(turns).withColumn("symbols", symbols).withColumn("known", numbers).select(
        F.col("conv_id").cast("long").alias("conv_id"), "part", F.array_min("known").alias("low"),
        F.array_max("known").alias("high"), F.size("known").cast("long").alias("numbers"),
        *map(count, FAULTS[1:]),
        F.size(F.filter(pairs, lambda p: ~p.isin(*LEGAL))).cast("long").alias("illegal"),
        F.element_at("symbols", 1).alias("first"), F.element_at("symbols", -1).alias("last"), "cost", "audit",
        F.when(F.size("repaired") > 0, F.array_join(lines, "\n")).alias("repaired"))
    found = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_report, _REPORT)
    ids = conversations.select(F.col("conv_id").cast("long").alias("wanted")).distinct()
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return ids.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("wanted").alias("conv_id"),
        *[F.coalesce(c, nothing.get(c, F.lit(0).cast("long"))).alias(c) for c in found.columns[1:]])
