"""Repairing the turn structure of conversations with as few edits as can be.

A well-formed conversation may start with a system turn and then alternates between user and
assistant, ending with the assistant. Each turn is kept, given another role or deleted, and
empty turns may be inserted. Of the cheapest ways to mend a conversation, the one whose edits
read first in ASCII order is chosen, so the result never depends on how rows are spread.

The edits are found by depth-first branch and bound over a block of turns. A stack holds open
prefixes. A prefix is dropped if its cost and a lower bound for the turns that follow exceed
the best complete edit so far (the incumbent), or if another prefix has reached the same turn
and role state at a lower cost, or at the same cost with earlier letters. When the stack is
empty, the incumbents are proved optimal.

Long conversations are cut into blocks of turns, which different tasks solve for every role state
that they may start in. Per conversation, only costs and edit letters meet to choose among them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.columns import set_aside
from amity.operators.ranking import positions_within
from amity.session import saved

BLOCK = 256  # turns solved at once

# Role states: nothing kept yet, after a system turn, after the user, after the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {("s", _START): _SYSTEM, **{("u", s): _USER for s in (_START, _SYSTEM, _ASSISTANT)}, ("a", _USER): _ASSISTANT}
_ENDS = (_START, _ASSISTANT)
_LEGAL = ("su", "ua", "au")
_FAULTS = ("blank", "duplicate", "truncated")
_REROLE, _DELETE, _INSERT, _TRUNCATED = 2, 3, 2, 1


def lower_bounds(roles: str, faults: str) -> list[int]:
    """For each turn, what it and all later ones cost at least.

    Faults are ``x`` (must go), ``t`` (truncated) and ``-``. Two neighbours that may not follow
    each other cost one edit between them, if neither costs an edit anyway.
    """
    own = [_DELETE if f == "x" else (f == "t") * _TRUNCATED + (r not in "sua") * _REROLE for r, f in zip(roles, faults)]
    bound = [0] * (len(own) + 2)
    for i in range(len(own) - 1, -1, -1):
        bound[i] = own[i] + bound[i + 1]
        if i + 1 < len(own) and max(own[i], own[i + 1]) < _REROLE and roles[i:i + 2] not in _LEGAL:
            bound[i] = max(bound[i], own[i] + own[i + 1] + min(_REROLE, _INSERT) + bound[i + 2])
    return bound


def cheapest_edits(roles: str, faults: str, state: int) -> dict[int, tuple[int, str]]:
    """The cheapest edits of a block from a role state, for each state in which it can end.

    Edits are letters: ``K`` keep, ``R`` other role, ``D`` delete, ``I`` insert.
    """
    n, bound = len(roles), lower_bounds(roles, faults)
    incumbent: dict[int, tuple[int, str]] = {}
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, state)]
    while stack:
        cost, edits, at, state = stack.pop()
        # Once a user or assistant turn stands, only their two states can follow.
        ends = range(state, 4) if state < _USER else (_USER, _ASSISTANT)
        if all(e in incumbent and (cost + bound[at], edits) > incumbent[e] for e in ends):
            continue
        if reached.get((at, state), (cost + 1, "")) <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if at == n:
            incumbent[state] = min(incumbent.get(state, (cost, edits)), (cost, edits))
            stack.append((cost + _INSERT, edits + "I", at, _NEXT[state]))
            continue
        follow = [(cost + _DELETE, edits + "D", at + 1, state), (cost + _INSERT, edits + "I", at, _NEXT[state])]
        if faults[at] != "x":
            paid = cost + (faults[at] == "t") * _TRUNCATED
            kept = _KEPT.get((roles[at], state))
            if kept is not None:
                follow.append((paid, edits + "K", at + 1, kept))
            if kept != _NEXT[state]:
                follow.append((paid + _REROLE, edits + "R", at + 1, _NEXT[state]))
        # The most promising prefix is looked at first.
        stack += sorted(follow, key=lambda p: (p[0] + bound[p[2]], p[1]), reverse=True)
    return incumbent


def joined_blocks(tables: list[dict[int, dict[int, tuple[int, str]]]]) -> tuple[int, list[tuple[int, str]]]:
    """The cost of the cheapest edits of a conversation, and each block's first state and edits.

    Of equally dear edits of the same turns none begins another, so the least can be kept
    for each state, block by block.
    """
    best: dict[int, tuple[int, str]] = {_START: (0, "")}
    chosen: list[dict[int, tuple[int, str]]] = []
    for table in tables:
        ways = [((cost + more, before + edits), end, first, edits)
                for first, (cost, before) in best.items() for end, (more, edits) in table[first].items()]
        best, back = {}, {}
        for total, end, first, edits in sorted(ways):
            if end not in best:
                best[end], back[end] = total, (first, edits)
        chosen.append(back)
    (cost, _), state = min((best[e], e) for e in _ENDS if e in best)
    script = []
    for back in reversed(chosen):
        script.append(back[state])
        state = back[state][0]
    return cost, script[::-1]


def edit_steps(roles: str, state: int, edits: str) -> list[tuple[int, str, str | None]]:
    """Turn number in the block, edit and new role of each letter; inserts go before their turn."""
    steps, at = [], 0
    for letter in edits:
        role = None
        if letter in "IR":
            state = _NEXT[state]
            role = "user" if state == _USER else "assistant"
        elif letter == "K":
            state = _KEPT[roles[at], state]
        steps.append((at, letter, role))
        at += letter != "I"
    return steps


def _last_character(text: Column) -> Column:
    return F.right(F.regexp_replace(text, r"[\x20\x09-\x0D]+\z", ""), F.lit(1))


def find_faults(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """``(conversation, position, turn, role, text, fault)`` for every turn.

    Turns are ordered by number, those without one first, equal ones by role and text; positions
    start at 1. The fault is the first of ``blank`` (nothing but white space), ``duplicate`` (role
    and text stand earlier in the conversation) and ``truncated`` (no ``.``, ``!`` or ``?`` at
    the end), or null. Null roles and texts count as one space. Rows without a conversation are left out.
    """
    own, (c, n, r, t) = set_aside(turns, conversation, turn, role, text)
    rows = own.where(F.col(c).isNotNull()).select(
        F.col(c).alias("conversation"),
        F.struct(F.col(n).alias("turn"), F.coalesce(r, F.lit(" ")).alias("role"), F.coalesce(t, F.lit(" ")).alias("text")).alias("own"))
    placed = positions_within(rows, "conversation", "own").select(
        "conversation", "position", "own.*", F.sha2(F.concat_ws("\n", "own.role", "own.text"), 256).alias("_same"))
    earliest = placed.groupBy("conversation", "_same").agg(F.min("position").alias("_first"))
    last = _last_character(F.col("text"))
    fault = (F.when(last == "", "blank").when(F.col("position") > F.col("_first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return placed.join(earliest, ["conversation", "_same"]).select(
        "conversation", "position", "turn", "role", "text", fault.alias("fault"))


_WAYS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))


def _block_ways(block: pa.Array, roles: pa.Array, faults: pa.Array) -> pa.Array:
    return pa.array([[{"first": s, "last": e, "cost": cost, "edits": edits}
                      for s in ([_START] if b == 0 else range(4)) for e, (cost, edits) in cheapest_edits(r, f, s).items()]
                     for b, r, f in zip(*(c.to_pylist() for c in (block, roles, faults)))], _WAYS)


_SCRIPT = pa.struct([("cost", pa.int64()), ("blocks", pa.list_(pa.struct([
    ("block", pa.int64()), ("first", pa.int32()), ("edits", pa.string())])))])


def _conversation_script(blocks: pa.Array) -> pa.Array:
    scripts = []
    for ways in blocks.to_pylist():
        tables = []
        for block in ways:
            table = {s: {} for s in range(4)}
            for way in block["ways"]:
                table[way["first"]][way["last"]] = way["cost"], way["edits"]
            tables.append(table)
        cost, script = joined_blocks(tables)
        scripts.append({"cost": cost, "blocks": [{"block": i, "first": s, "edits": e} for i, (s, e) in enumerate(script)]})
    return pa.array(scripts, _SCRIPT)


_STEPS = pa.list_(pa.struct([("at", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string())]))


def _block_steps(roles: pa.Array, first: pa.Array, edits: pa.Array) -> pa.Array:
    return pa.array([[{"at": at, "step": i, "edit": letter, "role": role} for i, (at, letter, role) in enumerate(edit_steps(r, s, e))]
                     for r, s, e in zip(*(c.to_pylist() for c in (roles, first, edits)))], _STEPS)


def _in_order(value: str) -> Column:
    """The one-letter values of a group as one string, by position."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", value))), lambda x: x[value]), "")


def plan_repairs(faults: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits for the turns that ``find_faults`` describes.

    Returns ``(conversation, cost, audit, illegal)``, where ``audit`` has one letter per edit and
    ``illegal`` counts neighbouring turns whose roles may not follow each other; and the single edits
    ``(conversation, position, step, edit, new_role)``. An insert has the position of the turn that it precedes.
    """
    ways_of = F.arrow_udf(_block_ways, "array<struct<first: int, last: int, cost: bigint, edits: string>>")
    script_of = F.arrow_udf(_conversation_script, "cost bigint, blocks array<struct<block: bigint, first: int, edits: string>>")
    steps_of = F.arrow_udf(_block_steps, "array<struct<at: bigint, step: bigint, edit: string, role: string>>")
    initial = F.left("role", F.lit(1))
    letters = faults.select(
        "conversation", "position", F.floor((F.col("position") - 1) / block).alias("block"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"),
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("-").alias("fault"))
    blocks = saved(letters.groupBy("conversation", "block").agg(_in_order("role").alias("roles"), _in_order("fault").alias("faults"))
                   .withColumn("ways", ways_of("block", "roles", "faults")))
    whole = blocks.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("block", "roles", "ways"))).alias("all"))
    scripts = saved(whole.select("conversation", F.array_join(F.transform("all", lambda b: b["roles"]), "").alias("roles"),
                                 script_of("all").alias("script")))
    # A look-ahead finds overlapping pairs, so every legal pair of neighbours counts.
    legal = F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    plans = scripts.select("conversation", "script.cost",
                           F.array_join(F.transform("script.blocks", lambda b: b["edits"]), "").alias("audit"),
                           (F.length("roles") - 1 - legal).cast("bigint").alias("illegal"))
    steps = (scripts.select("conversation", F.inline("script.blocks")).join(blocks.select("conversation", "block", "roles"), ["conversation", "block"])
             .select("conversation", "block", F.inline(steps_of("roles", "first", "edits"))))
    return plans, steps.select("conversation", (F.col("block") * block + F.col("at") + 1).alias("position"), "step", "edit",
                               F.col("role").alias("new_role"))


def repaired_turns(faults: DataFrame, steps: DataFrame) -> DataFrame:
    """``(conversation, position, step, role, text)`` of every turn that stands after the repair.

    Sorted by position and step, these are the mended conversations. Inserted turns are empty.
    """
    own = faults.select("conversation", "position", "role", "text")
    inserted = F.col("edit") == "I"
    return (steps.where("edit <> 'D'").join(own, ["conversation", "position"], "left")
            .select("conversation", "position", "step", F.coalesce("new_role", "role").alias("role"),
                    F.when(inserted, "").otherwise(F.col("text")).alias("text")))


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([open_id], kind), pa.array([digest.hexdigest()])], names=["conversation", "sha256"])

    open_id = digest = kind = None
    for batch in batches:
        kind = batch.column(0).type
        for own, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or own != open_id:
                if digest is not None:
                    yield done()
                open_id, digest = own, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
    if digest is not None:
        yield done()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conversation, sha256)`` over the lines ``role:text`` of each repaired conversation.

    Lines are read in order one at a time, so a conversation of any length fits.
    """
    kind = repaired.schema["conversation"].dataType.simpleString()
    return (repaired.repartition("conversation").sortWithinPartitions("conversation", "position", "step")
            .select("conversation", F.concat("role", F.lit(":"), "text").alias("line"))
            .mapInArrow(_digest_lines, f"conversation {kind}, sha256 string"))


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row per conversation: what was wrong with it, and how it was mended.

    ``gaps`` counts missing turn numbers between the smallest and the largest. An empty table gives no rows.
    """
    faults = saved(find_faults(turns, conversation, turn, role, text))
    plans, steps = plan_repairs(faults)
    # Turns of one number are counted first, so the distinct numbers need no second pass.
    counts = faults.groupBy("conversation", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in _FAULTS]).groupBy(
        "conversation").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"),
                            *[F.sum(f).alias(f) for f in _FAULTS])
    digests = conversation_digests(repaired_turns(faults, steps)).withColumnRenamed("sha256", "repaired_sha256")
    return (counts.join(plans, "conversation").join(digests, "conversation", "left")
            .select("conversation", "gaps", *_FAULTS, "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
