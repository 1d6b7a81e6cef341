"""Repairing the turn structure of conversations at the lowest cost.

A repaired conversation alternates user and assistant turns, after at most one
system turn: its role initials read ``(s?(ua)+)?``. Turns can be kept, given
another role, deleted or inserted; blank and repeated turns must go.

Every turn becomes one letter for its role and fault, so a conversation is a
short text. Pairs of letters that stand next to each other often are replaced
by new symbols, again and again (Re-Pair). Each symbol has one table: the
cheapest edits that lead from any state of the pattern to any other. A
symbol's table is built once from those of its two parts and serves all
conversations, which are then read symbol by symbol instead of turn by turn.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.llm.staging import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# A turn's letter: its role initial (o for any other), upper case if it is truncated, a digit if it must go.
ROLES, TRUNCATED, DOOMED = "suao", "SUAO", "1234"
BLANK = r"^[\x20\x09-\x0D]*\z"
ENDS = r"[.!?][\x20\x09-\x0D]*\z"

# States of the pattern: nothing yet, after a system, a user and an assistant turn. It may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES, FINAL = range(4), (START, ASSISTANT)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# New symbols are taken from a private area of Unicode. Rounds double the turns a symbol can stand for.
FIRST_SYMBOL, ROUNDS, PAIRS_PER_ROUND = 0xE000, 8, 16

# (cost, edits) of the cheapest way from one state to another; ties go to the edits that sort first.
Table = dict[tuple[int, int], tuple[int, str]]


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its place and its first fault: blank, duplicate or truncated.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by number, those without one first; equal numbers by role
    and the beginning of the text. A NULL role or text counts as one space. Rows without a conv_id
    belong to no conversation and are left out.
    """
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", F.lit(1), "role")})
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64), "h1", "h2"]
    placed = staged(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "turns")
    said = ["conv_id", "h1", "h2"]
    repeated = placed.groupBy(*said).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    fault = (F.when(F.col("text").rlike(BLANK), "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(ENDS), "truncated"))
    return placed.join(repeated, said, "left").select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def letter(role: Column, fault: Column) -> Column:
    """The letter of a turn."""
    kind = F.greatest(F.instr(F.lit("sua"), F.substring(role, 1, 1)), F.lit(0))
    at = F.when((kind == 0) | (role == ""), 4).otherwise(kind)
    row = F.when(fault.isin("blank", "duplicate"), F.lit(DOOMED)).when(fault == "truncated", F.lit(TRUNCATED)).otherwise(F.lit(ROLES))
    return F.substr(row, at, F.lit(1))


def structure(marked: DataFrame) -> DataFrame:
    """One row per conversation: faults, gaps in the turn numbers, illegal neighbours, and the letters of its turns.

    Letters are put together in pieces of at most 4096 turns, then by
    conversation, so a very long one is never gathered turn by turn.
    """
    lined = marked.select("conv_id", "place", "turn", "fault", letter(F.col("role"), F.col("fault")).alias("letter"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    pieces = (lined.groupBy("conv_id", F.shiftright("place", 12).alias("piece"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x.letter), "").alias("letters"),
                   count("blank"), count("duplicate"), count("truncated")))
    whole = (pieces.groupBy("conv_id")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "letters"))), lambda x: x.letters), "").alias("letters"),
                  *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]))
    numbers = (lined.filter("turn is not null").groupBy("conv_id", "turn").count()
               .groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("gaps")))
    initials = F.translate("letters", TRUNCATED + DOOMED, ROLES + ROLES)
    legal = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    return (whole.join(numbers, "conv_id", "left")
            .select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
                    (F.length("letters") - 1 - legal).cast("long").alias("illegal"), "letters"))


def cheapest_edits(conversations: DataFrame) -> DataFrame:
    """Adds ``cost`` and ``audit``, the initials of the cheapest edits in order, to rows with ``letters``."""
    rules: list[tuple[str, str]] = []
    for _ in range(ROUNDS):
        pairs = (conversations.select("letters").mapInArrow(_pair_counts(rules), "pair string, n long")
                 .groupBy("pair").agg(F.sum("n").alias("n")).filter("n > 1").orderBy(F.desc("n"), "pair").limit(PAIRS_PER_ROUND))
        used: set[str] = set()
        for row in pairs.collect():
            # Pairs of one round share no symbol, so their order does not matter.
            if not used & set(row["pair"]):
                used |= set(row["pair"])
                rules.append((row["pair"], chr(FIRST_SYMBOL + len(rules))))
        if not used:
            break
    fields = conversations.schema.simpleString()[len("struct<"):-1]
    return conversations.mapInArrow(_edits(rules), f"{fields},cost:bigint,audit:string")


def compressed(letters: str, rules: list[tuple[str, str]]) -> str:
    """The letters with every rule applied in turn. Turns that must go are alike, whatever their role."""
    out = letters.translate(str.maketrans(DOOMED, DOOMED[0] * len(DOOMED)))
    for pair, symbol in rules:
        out = out.replace(pair, symbol)
    return out


def _pair_counts(rules: list[tuple[str, str]]):
    """Arrow map: how often each pair of neighbouring symbols occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A line break parts the conversations.
            text = np.frombuffer("\n".join(compressed(t, rules) for t in batch.column("letters").to_pylist()).encode("utf-32-le"), np.uint32)
            pairs, n = np.unique(text[:-1].astype(np.uint64) << np.uint64(32) | text[1:], return_counts=True)
            names = [chr(int(p) >> 32) + chr(int(p) & 0xFFFFFFFF) for p in pairs]
            inside = [i for i, name in enumerate(names) if "\n" not in name]
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in inside], pa.string()), pa.array(n[inside], pa.int64())], names=["pair", "n"])
    return run


def followed(first: Table, second: Table) -> Table:
    """The cheapest edits for one part and then another.

    Edits of equal cost are never one the beginning of the other, since only an
    insertion uses up no turn and it has a cost. The first in order therefore
    stays first whatever follows.
    """
    out: Table = {}
    for (a, b), (cost, edits) in first.items():
        for c in STATES:
            if (b, c) in second:
                more, then = second[b, c]
                way = (cost + more, edits + then)
                if (a, c) not in out or way < out[a, c]:
                    out[a, c] = way
    return out


def insertions() -> Table:
    """Any number of inserted turns, none included."""
    one: Table = {(s, s): (0, "") for s in STATES} | {(s, NEXT[s]): (INSERT_COST, INSERT) for s in STATES}
    return followed(followed(one, one), one)


def turn_table(sign: str) -> Table:
    """Insertions before a turn, and then an edit of the turn itself."""
    step: Table = {(s, s): (DELETE_COST, DELETE) for s in STATES}
    if sign not in DOOMED:
        extra = TRUNCATED_COST if sign in TRUNCATED else 0
        for s in STATES:
            step[s, NEXT[s]] = (REROLE_COST + extra, REROLE)
            if sign.lower() == {USER: "u", ASSISTANT: "a"}[NEXT[s]]:
                step[s, NEXT[s]] = (extra, KEEP)
        if sign.lower() == "s":
            step[START, SYSTEM] = (extra, KEEP)
    return followed(insertions(), step)


def symbol_tables(rules: list[tuple[str, str]]) -> dict[str, Table]:
    """The table of every letter and symbol, each from its two parts."""
    tables = {sign: turn_table(sign) for sign in ROLES + TRUNCATED + DOOMED}
    for (left, right), symbol in rules:
        tables[symbol] = followed(tables[left], tables[right])
    return tables


def cheapest(symbols: str, tables: dict[str, Table]) -> tuple[int, str]:
    """Cost and edits of one conversation.

    What the best ways to all states have in common is settled and set aside,
    so long conversations do not copy their edits again and again.
    """
    ways: Table = {(START, START): (0, "")}
    settled: list[str] = []
    for i, symbol in enumerate(symbols):
        ways = followed(ways, tables[symbol])
        if i % 64 == 63:
            common = len(os.path.commonprefix([edits for _, edits in ways.values()]))
            settled.append(next(iter(ways.values()))[1][:common])
            ways = {k: (cost, edits[common:]) for k, (cost, edits) in ways.items()}
    ways = followed(ways, insertions())
    cost, edits = min(ways[START, s] for s in FINAL if (START, s) in ways)
    return cost, "".join(settled) + edits


def _edits(rules: list[tuple[str, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = symbol_tables(rules)
        for batch in batches:
            known: dict[str, tuple[int, str]] = {}
            found = []
            for letters in batch.column("letters").to_pylist():
                if letters not in known:
                    known[letters] = cheapest(compressed(letters, rules), tables)
                found.append(known[letters])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())],
                                             names=[*batch.schema.names, "cost", "audit"])
    return run


def edited_turns(marked: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, role, text): the repaired conversations, each in one piece and in order.

    ``audits`` holds conv_id and audit. Turns pass by one at a time behind
    their conversation's edits, so memory does not grow with its length; one
    task sees all turns of a conversation, as their order demands.
    """
    blank = [F.lit(None).cast("string").alias(c) for c in ("role", "text")]
    stream = (audits.select("conv_id", F.lit(-1).cast("long").alias("place"), *blank, "audit")
              .unionByName(marked.select("conv_id", "place", "role", "text", F.lit(None).cast("string").alias("audit")))
              .repartition("conv_id").sortWithinPartitions("conv_id", "place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, at, state = None, "", 0, START
        for batch in batches:
            out: list[tuple] = []

            def insert() -> None:
                """The insertions that stand before the next turn."""
                nonlocal at, state
                while edits[at:at + 1] == INSERT:
                    state, at = NEXT[state], at + 1
                    out.append((conversation, ROLE_NAMES[state], ""))

            for conv, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if audit is not None:
                    conversation, edits, at, state = conv, audit, 0, START
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        state = SYSTEM if edit == KEEP and role.startswith("s") else NEXT[state]
                        out.append((conv, role if edit == KEEP else ROLE_NAMES[state], text))
                insert()
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field("conv_id").type),
                                              *(pa.array(c, pa.string()) for c in columns[1:])], names=["conv_id", "role", "text"])

    kind = dict(audits.dtypes)["conv_id"]
    return stream.mapInArrow(run, f"conv_id {kind}, role string, text string")


def conversation_digests(edited: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation, as ``edited_turns`` returns them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield from rows(done, kind)
        if digest is not None:
            yield from rows([(current, digest.hexdigest())], kind)

    def rows(done: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        if done:
            ids, digests = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "sha256"])

    return edited.mapInArrow(run, f"conv_id {dict(edited.dtypes)['conv_id']}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired text.

    Columns: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256. See ``marked_turns`` for NULLs, ties and repeated rows. A
    conversation whose turns all go is repaired to an empty text.
    """
    marked = staged(marked_turns(turns), "marked")
    repaired = staged(cheapest_edits(structure(marked)).drop("letters"), "repairs")
    digests = conversation_digests(edited_turns(marked, repaired.select("conv_id", "audit")))
    return (repaired.join(digests, "conv_id", "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
