"""Repair the structure of conversations with the cheapest edits.

A good conversation has an optional system turn and then user and assistant turns in
alternation, the last from the assistant.  Turns are kept, deleted, given another role, or inserted
empty.  The least cost of what remains of a conversation depends only on which turn has to come
next, so it is found from its end to its beginning as a vector of four costs.

Conversations are cut into parts of a few thousand turns, and those into chunks that are worked on
side by side.  A chunk first assumes a vector of costs at its end.  After a few turns
vectors that began differently differ only by a constant, and then the edits are the same; so only
chunks whose successor gave another vector, up to a constant, run again, until there are none.
A conversation of several parts is put together from what each part makes of every state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.shared import checkpointed

#: What edits cost.  Keeping a turn is free; one that is kept or given a role although its text breaks off costs extra.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns in a part have equal numbers but for so many of the last bits.
PART_BITS = 12
CHUNK = 64
BLANKS = " \t\n\x0b\x0c\r"

#: States: nothing yet, after the system turn, after an assistant turn, after a user turn.
START, SYSTEM, ASSISTANT, USER = range(4)
_NEXT = np.array([USER, USER, USER, ASSISTANT])
#: A conversation may end before its first turn or after an assistant turn.
FINISHED = [0.0, np.inf, 0.0, np.inf]
#: What is inserted at the end of a conversation, by the state after its last turn.
_CLOSING = {START: "", SYSTEM: "ua", ASSISTANT: "", USER: "a"}
#: Codes of turns: the role's initial, 4 more if truncated, or blank or a duplicate.
_ROLES, _GONE = "sua", 8
#: The state to which a kept turn leads by role (s, u, a, other) and state, or -1.
_KEPT = np.array([[SYSTEM, -1, -1, -1], [USER, USER, USER, -1], [-1, -1, -1, ASSISTANT], [-1, -1, -1, -1]])


def _with_inserts(costs: np.ndarray) -> np.ndarray:
    """The least costs if turns may be inserted first."""
    once = np.minimum(costs, INSERT + costs[:, _NEXT])
    return np.minimum(once, INSERT + once[:, _NEXT])


def _options(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Costs of each turn's deletion, keeping and new role, by state, given those after it."""
    extra = np.where(codes & 4, TRUNCATED, 0)[:, None]
    to = _KEPT[codes & 3]
    kept = np.where(to >= 0, np.take_along_axis(after, np.maximum(to, 0), 1), np.inf)
    return np.stack([DELETE + after, kept + extra, REROLE + after[:, _NEXT] + extra])


def backward(codes: np.ndarray, sizes: np.ndarray, ends: np.ndarray, chunk: int = CHUNK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least costs before and after each turn, right up to a constant for each turn, and the
    costs at the beginning of each sequence.

    ``codes`` has the turns of all sequences end to end, none blank or a duplicate; ``sizes``
    are their lengths (none zero) and ``ends`` the costs by state after each.
    """
    chunks = -(-sizes // chunk)
    own = np.repeat(np.arange(len(sizes)), chunks)
    number = np.arange(len(own)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    first = (np.cumsum(sizes) - sizes)[own] + number * chunk
    length = np.minimum(sizes[own] - number * chunk, chunk)
    last = number == chunks[own] - 1
    assumed = np.where(last[:, None], ends[own], 0.0)
    before, after = np.empty((len(codes), 4)), np.empty((len(codes), 4))
    begins, again = np.empty((len(own), 4)), np.arange(len(own))
    while len(again):
        costs = _with_inserts(assumed[again])
        for step in range(length[again].max()):
            active = np.flatnonzero(length[again] > step)
            at = (first + length)[again[active]] - 1 - step
            after[at] = costs[active]
            costs[active] = before[at] = _with_inserts(_options(codes[at], costs[active]).min(axis=0))
        begins[again] = costs
        given = np.roll(begins, -1, axis=0)
        given -= given.min(axis=1, keepdims=True)
        again = np.flatnonzero(~last & (given != assumed).any(axis=1))
        assumed[again] = given[again]
    heads = np.flatnonzero(number == 0)
    shift = np.where(number > 0, begins.min(axis=1), 0.0)
    return before, after, begins[heads] + np.bincount(own, shift, len(sizes))[:, None]


def _solve(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part (conv_id, part, codes, entry, end): its costs by state at the beginning, the
    state after it if ``entry`` is the one before, and for each turn the edits that are
    first in the alphabet among the cheapest, with the roles they give."""
    for batch in parts:
        all_codes = [np.array(c, np.int64) for c in batch["codes"].to_pylist()]
        live = [np.flatnonzero(c != _GONE) for c in all_codes]
        sizes = np.array([len(i) for i in live], np.int64)
        ends = np.array(batch["end"].to_pylist(), np.float64).reshape(-1, 4)
        some = sizes > 0
        codes = np.concatenate([c[i] for c, i in zip(all_codes, live)]) if len(live) else np.zeros(0, np.int64)
        before, after, begins = backward(codes, sizes[some], ends[some])
        costs = _with_inserts(ends)
        costs[some] = begins
        costs += DELETE * np.array([len(c) for c in all_codes])[:, None] - DELETE * sizes[:, None]
        options = _options(codes, after)
        inserted = INSERT + before[:, _NEXT]
        choice = np.argmax(np.stack([options[0], inserted, options[1], options[2]]) == before, axis=0).tolist()
        exits, edits, roles, i = [], [], [], 0
        for whole, own, state in zip(all_codes, live, batch["entry"].to_pylist()):
            done, made = ["D"] * len(whole), ["-"] * len(whole)
            for turn in own.tolist():
                steps = given = ""
                while choice[i][state] == 1:
                    steps, given, state = steps + "I", given + ("a" if state == USER else "u"), int(_NEXT[state])
                edit = choice[i][state]
                if edit == 2:
                    steps, given, state = steps + "K", given + "=", int(_KEPT[whole[turn] & 3, state])
                elif edit == 3:
                    steps, given, state = steps + "R", given + ("a" if state == USER else "u"), int(_NEXT[state])
                else:
                    steps, given = steps + "D", given + "-"
                done[turn], made[turn], i = steps, given, i + 1
            exits.append(state)
            edits.append(done)
            roles.append(made)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["part"], batch["first"], batch["entry"], pa.array(costs.tolist(), pa.list_(pa.float64())), pa.array(exits, pa.int32()),
             pa.array(edits, pa.list_(pa.string())), pa.array(roles, pa.list_(pa.string()))], ["conv_id", "part", "first", "entry", "begin", "exit", "edits", "roles"])


_SOLVED = "conv_id long, part long, first long, entry int, begin array<double>, exit int, edits array<string>, roles array<string>"


def _ends(parts: pd.DataFrame) -> pd.DataFrame:
    """Costs by state after each part of a conversation, from ``begin`` for each state at its end."""
    costs, rows = np.array(FINISHED), []
    for part, own in sorted(parts.groupby("part"), reverse=True):
        rows.append((own["conv_id"].iloc[0], part, costs.tolist()))
        costs = (np.stack(own.sort_values("entry")["begin"]) + costs[:, None]).min(axis=0)
    return pd.DataFrame(rows, columns=["conv_id", "part", "end"])


def _entries(parts: pd.DataFrame) -> pd.DataFrame:
    """The state before each part of a conversation, from ``exit`` for each state."""
    state, rows = START, []
    for part, own in sorted(parts.groupby("part")):
        rows.append((own["conv_id"].iloc[0], part, state))
        state = int(own.loc[own["entry"] == state, "exit"].iloc[0])
    return pd.DataFrame(rows, columns=["conv_id", "part", "entry"])


def _edits(parts: DataFrame) -> DataFrame:
    """The solved parts of all conversations; ``parts`` has conv_id, part, first and codes."""
    several = checkpointed(parts.groupBy("conv_id").count().where("count > 1").select("conv_id"))
    finished = F.array(*map(F.lit, FINISHED))
    whole = parts.join(several, "conv_id", "left_anti").withColumns({"entry": F.lit(START), "end": finished}).mapInArrow(_solve, _SOLVED)
    split = checkpointed(parts.join(several, "conv_id", "left_semi"))
    each = F.explode(F.array(*map(F.lit, range(4))))
    only = F.transform(F.array(*map(F.lit, range(4))), lambda s: F.when(s == F.col("entry"), 0.0).otherwise(float("inf")))
    ends = split.withColumn("entry", each).withColumn("end", only).mapInArrow(_solve, _SOLVED).select("conv_id", "part", "entry", "begin") \
                .groupBy("conv_id").applyInPandas(_ends, "conv_id long, part long, end array<double>")
    traced = checkpointed(split.join(ends, ["conv_id", "part"]).withColumn("entry", each).mapInArrow(_solve, _SOLVED))
    entries = traced.select("conv_id", "part", "entry", "exit").groupBy("conv_id").applyInPandas(_entries, "conv_id long, part long, entry int")
    return whole.union(traced.join(entries, ["conv_id", "part", "entry"]).select(*whole.columns))


def repair(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with the edits that repair its conversation.

    Returns conv_id, place (the order of all turns), turn, role, text, fault, edits and roles.
    Turns are ordered by ``turn``, nulls first, ties by role and text.  A null role or text is empty,
    and rows without a conv_id go.  ``fault`` is the first that applies: blank, duplicate (an earlier
    turn of the conversation has the same role and text) or truncated (the text does not end in a
    full stop, exclamation or question mark).  Blank turns and duplicates are always deleted.

    ``edits`` names what is done, in order: inserts (I) before the turn, then K (keep), R (new role) or
    D (delete).  ``roles`` has the role of each: ``u``, ``a``, ``=`` for the turn's own and ``-`` for none.
    After the last turn of a conversation, inserts may follow.  Of the cheapest repairs, the one whose
    edits come first in the alphabet is taken.  Roles count by their first letter.
    """
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))) \
                .withColumn("row", F.monotonically_increasing_id())
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text"), F.asc("row")]
    rows = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row").withColumn("place", F.monotonically_increasing_id()))
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    narrow = rows.select("conv_id", "place", "role", F.md5("text").alias("said"), last.alias("last"))
    firsts = narrow.where("last != ''").groupBy("conv_id", "role", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    found = narrow.join(firsts, "place", "left").select("conv_id", "place", fault.alias("fault"), F.substring("role", 1, 1).alias("initial"))
    code = F.when(F.col("fault").isin("blank", "duplicate"), _GONE) \
            .otherwise((F.instr(F.lit(_ROLES), F.when(F.col("initial") == "", " ").otherwise(F.col("initial"))) + 3) % 4 + F.when(F.col("fault").isNull(), 0).otherwise(4))
    listed = F.array_sort(F.collect_list(F.struct("place", code.cast("int").alias("code"), "fault")))
    parts = found.groupBy("conv_id", F.shiftright("place", PART_BITS).alias("part")).agg(listed.alias("own"))
    parts = checkpointed(parts.select("conv_id", "part", F.col("own")[0]["place"].alias("first"), F.col("own.code").alias("codes"), F.col("own.fault").alias("faults")))
    closing = F.create_map(*(F.lit(x) for pair in _CLOSING.items() for x in pair))
    final = parts.groupBy("conv_id").agg(F.max("part").alias("part"), F.lit(True).alias("is_last"))
    solved = _edits(parts.drop("faults")).join(parts.select("conv_id", "part", "faults"), ["conv_id", "part"]).join(final, ["conv_id", "part"], "left")
    more = F.when(F.col("is_last"), closing[F.col("exit")]).otherwise("")
    each = solved.select("first", F.size("edits").alias("n"), more.alias("more"), F.posexplode(F.arrays_zip("edits", "roles", "faults")).alias("i", "own"))
    closes = F.when(F.col("i") == F.col("n") - 1, F.col("more")).otherwise("")
    each = each.select((F.col("first") + F.col("i")).alias("place"), F.col("own.faults").alias("fault"),
                       F.concat("own.edits", F.translate(closes, "ua", "II")).alias("edits"), F.concat("own.roles", closes).alias("roles"))
    return rows.join(each, "place").select("conv_id", "place", "turn", "role", "text", "fault", "edits", "roles")


def repaired(repairs: DataFrame) -> DataFrame:
    """The turns of repaired conversations: (conv_id, place, step, role, text), in the order of
    place and step.  ``repairs`` comes from :func:`repair`."""
    steps = repairs.select("conv_id", "place", "role", "text", "edits", F.posexplode(F.split("roles", "")).alias("step", "given")).where("given NOT IN ('', '-')")
    role = F.when(F.col("given") == "=", F.col("role")).when(F.col("given") == "u", "user").otherwise("assistant")
    return steps.select("conv_id", "place", "step", role.alias("role"), F.expr("if(substring(edits, step + 1, 1) = 'I', '', text)").alias("text"))


def summary(repairs: DataFrame) -> DataFrame:
    """One row for each conversation in ``repairs``, which comes from :func:`repair`.

    ``gaps`` counts the numbers missing between its first and last ``turn``; ``blank``, ``duplicate``
    and ``truncated`` its faults; ``illegal`` neighbours that may not follow each other.
    ``cost`` is that of all edits, listed in order in ``audit``.
    """
    in_order = F.array_sort(F.collect_list(F.struct("place", "edits", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"))))
    faults = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    costs = F.expr(f"{INSERT} * (length(edits) - 1) + CASE WHEN edits LIKE '%D%' THEN {DELETE} ELSE if(edits LIKE '%R%', {REROLE}, 0) + if(fault = 'truncated', {TRUNCATED}, 0) END")
    found = repairs.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"), *faults, F.sum(costs).alias("cost"), in_order.alias("own"))
    pairs = F.expr("size(own) - 1 - regexp_count(array_join(own.initial, ''), '(?=su|ua|au)')")
    return found.select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", pairs.cast("long").alias("illegal"),
                        F.col("cost").cast("long").alias("cost"), F.array_join("own.edits", "").alias("audit"))
