"""Repair of conversations that lost turns, repeat them or mix up their speakers.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  The repair grammar derives it from the turns
found: a turn may be kept (K), given another role (R) or deleted (D), and empty
turns may be inserted (I).  Its symbols say what a span of turns becomes:
``(p, q)`` stands for a text that may follow a turn by p and ends with one by q.
That gives a grammar in Chomsky normal form, ``(p, q) -> (p, r) (r, q)``, with
the edits of single turns as its terminals.

Spans are parsed bottom-up by length.  The cell of a span has the cheapest
edits for each symbol, as (cost, letters), ties going to the letters that come
first.  Insertions need no turn, so every cell of one turn is closed over them
on both sides.  Whatever r is, a derivation passes one at every border between
two turns; the cheapest edits are therefore the same for every place at which a
span is cut, and only its halves are combined.  Work grows with the number of
turns, not with its cube.

Only a letter for the role and one for the fault of each turn are brought
together per conversation, first for blocks of turns and then for all of it;
texts stay where they are, and edits go back to them block by block.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.llm.tasks import map_batches
from docintake.operators.common import broadcast_if_small, materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# Turns of one conversation that are brought together at once.
BLOCK_TURNS = 4096
# What a turn by each role may follow: nothing (""), or a turn by one of these.
FOLLOWS = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
NAMES = {"u": "user", "a": "assistant"}
COMPLETE = ("", "a")

Cell = dict[tuple[str, str], tuple[int, str]]


def _best(entries) -> Cell:
    cell: Cell = {}
    for symbol, edits in entries:
        if symbol not in cell or edits < cell[symbol]:
            cell[symbol] = edits
    return cell


def _joined(left: Cell, right: Cell) -> Cell:
    """Cell of two neighbouring spans together."""
    return _best(((p, q), (c + d, a + b)) for (p, r), (c, a) in left.items() for (s, q), (d, b) in right.items() if r == s)


def _insertions() -> Cell:
    """Cheapest insertions between any two roles: the closure over single ones."""
    none = {(p, p): (0, "") for p in ("", "s", "u", "a")}
    one = {(p, q): (INSERT, "I") for q in NAMES for p in FOLLOWS[q]}
    closed = none
    while (more := _best([*closed.items(), *_joined(closed, one).items()])) != closed:
        closed = more
    return closed


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def _turn_cell(role: str, fault: str) -> Cell:
    """Cell of one turn with the initial of its role and of its fault."""
    edits = [((p, p), (DELETE, "D")) for p in ("", "s", "u", "a")]
    if fault not in "bd":
        extra = TRUNCATED * (fault == "t")
        edits += [((p, role), (KEEP + extra, "K")) for p in FOLLOWS.get(role, ())]
        edits += [((p, q), (REROLE + extra, "R")) for q in NAMES for p in FOLLOWS[q]]
    return _joined(_joined(INSERTIONS, _best(edits)), INSERTIONS)


@lru_cache(maxsize=20_000)
def _short_cell(roles: str, faults: str) -> Cell:
    """Cell of a few turns, remembered: most conversations are made of the same short spans."""
    if len(roles) == 1:
        return _turn_cell(roles, faults)
    half = len(roles) // 2
    return _joined(_short_cell(roles[:half], faults[:half]), _short_cell(roles[half:], faults[half:]))


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """(cost, letters) of the cheapest repair of turns given by the initials of their roles and faults.

    Faults are b (blank), d (duplicate), t (truncated) or - (none).
    """
    cells = [_short_cell(roles[i:i + 4], faults[i:i + 4]) for i in range(0, len(roles), 4)]
    while len(cells) > 1:
        cells = [_joined(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return min(cells[0][symbol] for symbol in (("", q) for q in COMPLETE) if symbol in cells[0]) if cells else (0, "")


def repaired_roles(roles: str, edits: str) -> list[list[str]]:
    """For every turn the roles that stand in its place after ``edits``.

    ``+user`` is an inserted turn, ``user`` the turn itself by another role and
    ``""`` the turn as it was; a deleted turn leaves nothing.
    """
    found: list[list[str]] = []
    waiting: list[str] = []
    last, at = "", 0
    for edit in edits:
        role = "a" if last == "u" else "u"
        if edit == "I":
            (found[-1] if at == len(roles) else waiting).append(f"+{NAMES[role]}")
        else:
            place = {"K": [""], "R": [NAMES[role]], "D": []}[edit]
            found.append(waiting + place)
            waiting = []
            role = {"K": roles[at], "R": role, "D": last}[edit]
            at += 1
        last = role
    return found


def placed_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in order, with their faults and the block each belongs to.

    Turns are ordered by conversation, turn (nulls first), role and text.
    Conversations are spread by ranges of that order, so a long one fills
    several tasks.  ``at`` numbers the turns within a task in order; a block is
    the part of a conversation that lies in one run of ``BLOCK_TURNS`` numbers.
    """
    keys = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    known = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.sha2("text", 256))
    # Rows equal in all keys may go to different tasks; the last key deals them out.
    ranged = (known.withColumn("_n", F.monotonically_increasing_id()).repartitionByRange(*keys, "_n")
              .sortWithinPartitions(*keys).drop("_n").withColumn("at", F.monotonically_increasing_id()))
    placed = materialize(ranged, "conversations")
    texts = ["conv_id", "role", "digest"]
    repeated = (placed.groupBy(*texts).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("_c"))
                .where("_c > 1").drop("_c"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "b").when(F.col("at") > F.col("first"), "d")
             .when(~last.isin(".", "!", "?"), "t").otherwise("-"))
    initial = F.substring("role", 1, 1)
    return placed.join(broadcast_if_small(repeated), texts, "left").select(
        "conv_id", "turn", "role", "text", "at", F.floor(F.col("at") / BLOCK_TURNS).alias("block"), fault.alias("fault"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text) at least cost.

    Returns two tables.  One has a row per conversation: conv_id, gaps (turn
    numbers missing between the first and the last), blank, duplicate and
    truncated (turns by their first fault), illegal (neighbouring roles that
    may not follow each other), cost and audit (a letter per edit, in order).
    The other has the repaired turns: conv_id, at, part (their order), role, text.

    - A turn without a character other than white space is blank; one whose role
      and text came before is a duplicate; one that ends without . ! or ? is
      truncated.  Blank and duplicate turns are always deleted.
    - A null role or text counts as a space; turns without number come first.
    - Turns equal in number are ordered by role and digest of their text.
    - An empty table gives empty results; further columns are ignored.
    """
    placed = materialize(placed_turns(turns), "conversations")
    letters = placed.groupBy("conv_id", "block").agg(
        F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", "initial", "fault"))).alias("t"))
    blocks = letters.select("conv_id", F.struct(
        "first", F.concat_ws("", "t.initial").alias("roles"), F.concat_ws("", "t.fault").alias("faults")).alias("b"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("b")).alias("b"))
    edited = materialize(map_batches(whole.select(
        "conv_id", "b.first", F.concat_ws("", "b.roles").alias("roles"), F.concat_ws("", "b.faults").alias("faults"),
        F.expr("transform(b.roles, r -> length(r))").alias("sizes")), _edit,
        "conv_id long, cost long, audit string, illegal long, first array<long>, places array<array<array<string>>>"),
        "conversations")
    counts = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    repairs = counts.join(edited.select("conv_id", "illegal", "cost", "audit"), "conv_id")
    places = (edited.select("conv_id", F.explode(F.arrays_zip("first", "places")).alias("b"))
              .select("conv_id", F.floor(F.col("b.first") / BLOCK_TURNS).alias("block"), "b.first", "b.places"))
    put = (placed.join(places, ["conv_id", "block"])
           .select("conv_id", "at", "role", "text", F.posexplode(F.expr("places[cast(at - first as int)]")).alias("part", "new")))
    inserted = F.startswith("new", F.lit("+"))
    repaired = put.select(
        "conv_id", "at", "part", F.when(inserted, F.expr("substring(new, 2)")).when(F.col("new") == "", F.col("role"))
        .otherwise(F.col("new")).alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))
    return repairs, repaired


def _edit(batches):
    """Cheapest edits of whole conversations, cut into the blocks their turns lie in."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            roles = row["roles"]
            cost, audit = cheapest_edits(roles, row["faults"])
            places, cut, start = repaired_roles(roles, audit), [], 0
            for size in row["sizes"]:
                cut.append(places[start:start + size])
                start += size
            illegal = sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
            out.append((row["conv_id"], cost, audit, illegal, row["first"], cut))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64()),
                 pa.list_(pa.list_(pa.list_(pa.string())))]
        columns = list(zip(*out)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["conv_id", "cost", "audit", "illegal", "first", "places"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, digest): SHA-256 of each conversation's ``role:text``, joined by line feeds.

    A digest needs a conversation's turns one after the other, so they pass
    through one task; it holds one batch of them at a time.
    """
    def run(batches):
        current, digest = None, None
        for batch in batches:
            ids, found = batch.column("conv_id").to_pylist(), []
            for conv, line in zip(ids, batch.column("line")):
                if digest is None or conv != current:
                    if digest is not None:
                        found.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            if found:
                yield _digest_rows(found)
        if digest is not None:
            yield _digest_rows([(current, digest.hexdigest())])

    lines = turns.select("conv_id", "at", "part", F.concat_ws(":", "role", "text").alias("line"))
    return map_batches(lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part").select("conv_id", "line"),
                       run, "conv_id long, digest string")


def _digest_rows(found: list[tuple[int, str]]) -> pa.RecordBatch:
    ids, digests = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "digest"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repairs of ``turns`` with a digest of each repaired conversation, for every conv_id of ``conversations``.

    A conversation that has no turns left counts as whole and empty.
    """
    repairs, repaired = repair_conversations(turns)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = (conversations.select("conv_id").distinct().join(repairs, "conv_id", "left")
             .join(conversation_digests(repaired), "conv_id", "left"))
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
