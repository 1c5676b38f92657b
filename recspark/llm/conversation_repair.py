"""Repair of conversations: the cheapest edits after which turns alternate properly.

A proper conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Turns may be kept (free), given the role of
user or assistant (2), deleted (3) or inserted without text (2). Blank and
repeated turns must go; a turn that breaks off costs 1 more unless it goes.

The edits of a section of a conversation are found by branch and bound: depth
first from an explicit stack, with a lower bound on what the rest will cost.
Prefixes go that can't beat the best full list of edits, or that end where a
better prefix ended. Sections are solved for each state that they can begin and
end in, then joined in the same way, level by level, so a very long conversation
is the work of many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.operators.ranking import rank_in_groups

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a turn that breaks off costs more, unless it is deleted.
TRUNCATED_COST = 1
#: Where a conversation can stand: nothing yet, or after a turn of the system, a user or an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
ENDS = (START, ASSISTANT)
#: The state that a turn leads to, by the state before it and its role's initial.
LEADS_TO = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after the one turn that a user or an assistant can add.
NEXT = {before: after for (before, initial), after in LEADS_TO.items() if initial != "s"}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Roles that may follow each other, by their initials.
LEGAL_PAIRS = {"su", "ua", "au"}
#: Turns, or sections, that are solved together.
SECTION = 1_000

WHITE_SPACE = " \t\n\x0b\f\r"
TABLE = "conv_id {id}, section long, illegal long, ways array<struct<start: int, end: int, cost: long, audit: string>>"

#: One step of a search: the ways on from each state, as (audit, cost, state after).
Step = dict[int, list[tuple[str, int, int]]]


def cheapest_edits(steps: list[Step], start: int, ends: tuple[int, ...], inserting: bool = True) -> tuple[int, str] | None:
    """The least (cost, audit) that leads through all steps from ``start`` to one of ``ends``; None if nothing does.

    With ``inserting``, turns may be inserted between steps.
    """
    never = float("inf")
    bounds = [dict.fromkeys(STATES, never) for _ in range(len(steps) + 1)]
    bounds[-1] |= dict.fromkeys(ends, 0)
    for at in range(len(steps), -1, -1):
        own = bounds[at]
        if at < len(steps):
            for state, ways in steps[at].items():
                own[state] = min((cost + bounds[at + 1][after] for _, cost, after in ways), default=never)
        for state in STATES * 2 if inserting else ():  # at most two inserts in a row are of use
            own[state] = min(own[state], COSTS[INSERT] + own[NEXT[state]])

    best, reached, stack = (never, ""), {}, [(0, start, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        least = cost + bounds[at][state]
        if least == never or (least, audit) > best or reached.get((at, state), (never,)) <= (cost, audit):
            continue
        reached[at, state] = (cost, audit)
        if at == len(steps) and state in ends:
            best = min(best, (cost, audit))
        ways = [(at + 1, after, cost + more, audit + edits) for edits, more, after in (steps[at].get(state, ()) if at < len(steps) else ())]
        if inserting:
            ways.append((at, NEXT[state], cost + COSTS[INSERT], audit + INSERT))
        # The most promising way is taken first: least bound, then least audit.
        stack += sorted(ways, key=lambda way: (way[2] + bounds[way[0]][way[1]], way[3]), reverse=True)
    return best if best[0] < never else None


def turn_step(initial: str, fault: str) -> Step:
    """The edits of one turn, by its role's initial and its fault (d: must be deleted, t: breaks off, or -)."""
    step = {state: [(DELETE, COSTS[DELETE], state)] for state in STATES}
    if fault != "d":
        more = TRUNCATED_COST * (fault == "t")
        for state in STATES:
            step[state].append((REROLE, COSTS[REROLE] + more, NEXT[state]))
            if (state, initial) in LEADS_TO:
                step[state].append((KEEP, COSTS[KEEP] + more, LEADS_TO[state, initial]))
    return step


def _ways(steps: list[Step], inserting: bool) -> list[dict]:
    """The cheapest edits for each state before and after the steps."""
    found = [(start, end, cheapest_edits(steps, start, (end,), inserting)) for start in STATES for end in STATES]
    return [{"start": start, "end": end, "cost": way[0], "audit": way[1]} for start, end, way in found if way]


@lru_cache(100_000)
def _section_ways(turns: str) -> list[dict]:
    """The same for a section of turns, each an initial and a fault; short sections often recur."""
    return _ways([turn_step(*turns[k : k + 2]) for k in range(0, len(turns), 2)], True)


def _solved(batch: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
    way = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    kinds = [("conv_id", batch.schema.field("conv_id").type), ("section", pa.int64()), ("illegal", pa.int64()), ("ways", pa.list_(way))]
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, section, before, turns in zip(*(column.to_pylist() for column in batch.columns)):
            initials = (before or "") + turns[::2]
            illegal = sum(initials[k : k + 2] not in LEGAL_PAIRS for k in range(len(initials) - 1))
            rows.append({"conv_id": conversation, "section": section, "illegal": illegal, "ways": _section_ways(turns)})
        yield _solved(batch, rows)


def _join_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            steps = []
            for part in sorted(row["parts"], key=lambda part: part["section"]):
                step: Step = {}
                for way in part["ways"]:
                    step.setdefault(way["start"], []).append((way["audit"], way["cost"], way["end"]))
                steps.append(step)
            rows.append({"conv_id": row["conv_id"], "section": row["section"], "illegal": row["illegal"], "ways": _ways(steps, False)})
        yield _solved(batch, rows)


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and position, from 1 in each conversation, by turn (null first), then role and text."""
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.where("conv_id is not null").select("conv_id", "turn", space("role"), space("text"))
    return rank_in_groups(rows, ["conv_id"], [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], "position")


def find_faults(numbered: DataFrame) -> DataFrame:
    """Per turn its first fault: blank, duplicate (role and text stand earlier), truncated (no end of a sentence), or null."""
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = numbered.select("conv_id", "turn", "position", "role", F.md5(F.encode("text", "utf-8")).alias("digest"), F.right(text, F.lit(1)).alias("last"))
    key = ["conv_id", "role", "digest"]
    repeated = rows.groupBy(*key).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("last") == "", "blank").when(F.col("position") > F.col("first"), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return rows.join(repeated, key, "left").select("conv_id", "turn", "position", "role", fault.alias("fault"))


def audit_conversations(numbered: DataFrame) -> DataFrame:
    """Per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``numbered`` comes from :func:`number_turns`. gaps: turn numbers missing
    between the first and the last. The next three count first faults; illegal
    counts neighbours whose roles may not follow each other. audit has the
    initials of the cheapest edits, in order; of equally cheap ones, the least.
    """
    kind = dict(numbered.dtypes)["conv_id"]
    turns = find_faults(numbered).checkpoint()
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))

    initial = F.when(F.left("role", F.lit(1)).isin(*"sua"), F.left("role", F.lit(1))).otherwise("-")
    fault = F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "d").otherwise("-")
    coded = turns.select("conv_id", "position", initial.alias("initial"), fault.alias("fault"))
    section = F.floor((F.col("position") - 1) / SECTION)
    # A section's last turn also goes to the next section, which needs its role.
    sections = F.when(F.col("position") % SECTION == 0, F.array(section, section + 1)).otherwise(F.array(section))
    sent = coded.withColumn("own", section).withColumn("section", F.explode(sections))
    inside = F.col("section") == F.col("own")
    code = F.when(inside, F.struct("position", F.concat("initial", "fault").alias("code")))
    cut = sent.groupBy("conv_id", "section").agg(F.max(F.when(~inside, F.col("initial"))).alias("before"), F.array_sort(F.collect_list(code)).alias("codes"))
    cut = cut.where(F.size("codes") > 0).select("conv_id", "section", "before", F.array_join("codes.code", "").alias("turns"))

    table = TABLE.format(id=kind)
    solved = cut.mapInArrow(_solve, table).checkpoint()
    while (solved.agg(F.max("section")).first()[0] or 0) > 0:
        parts = solved.groupBy("conv_id", F.floor(F.col("section") / SECTION).alias("section"))
        parts = parts.agg(F.sum("illegal").alias("illegal"), F.collect_list(F.struct("section", "ways")).alias("parts"))
        solved = parts.mapInArrow(_join_sections, table).checkpoint()
    whole = F.filter("ways", lambda way: (way["start"] == START) & way["end"].isin(*ENDS))
    best = F.array_min(F.transform(whole, lambda way: F.struct(way["cost"].alias("cost"), way["audit"].alias("audit"))))
    return counts.join(solved.select("conv_id", "illegal", best.alias("best")), "conv_id").select(*counts.columns, "illegal", "best.cost", "best.audit")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the audits. Each conversation's audit comes first (position 0), then its turns in order."""
    audit, at, state, place = "", 0, START, 0
    for batch in batches:
        out = []
        for conversation, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if position == 0:
                audit, at, state, place = text, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    state = LEADS_TO[state, role[:1]] if edit == KEEP else NEXT[state]
                    place += 1
                    out.append((conversation, place, role if edit == KEEP else ROLES[state], text))
            while audit[at : at + 1] == INSERT:
                state, at, place = NEXT[state], at + 1, place + 1
                out.append((conversation, place, ROLES[state], ""))
        columns = list(zip(*out)) or [()] * 4
        types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types)], ["conv_id", "place", "role", "text"])


def repaired_turns(numbered: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, place (from 1), role and text.

    A conversation's turns follow each other in one partition, in order; they
    stream through, so a long conversation is never held as a whole.
    """
    kind = dict(numbered.dtypes)["conv_id"]
    first = audits.select("conv_id", F.lit(0).alias("position"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = first.unionByName(numbered.select("conv_id", "position", "role", "text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(_edit, f"conv_id {kind}, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each conversation's turns, as they come; a conversation may span batches."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for _, place, role, text in turns:
            digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "repaired_sha256": digest.hexdigest()}])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation what :func:`audit_conversations` finds, and repaired_sha256, of its turns after repair.

    The digest is over ``role:text`` of each turn, joined by line breaks.
    ``turns`` has conv_id, turn (integer), role and text; other columns are
    ignored. A null role or text counts as a space, which is no role and a blank
    text; so does an empty role. Rows without a conv_id are left out. Repeated
    rows are duplicates. Rows of equal turn are taken by role, then text. An
    empty table gives an empty result.
    """
    numbered = number_turns(turns).checkpoint()
    audits = audit_conversations(numbered).checkpoint()
    kind = dict(numbered.dtypes)["conv_id"]
    digests = repaired_turns(numbered, audits).mapInArrow(_digest, f"conv_id {kind}, repaired_sha256 string")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return audits.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
