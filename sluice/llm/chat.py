"""Chat formatting: conversations with faulty roles made legal at least cost.

Legal is a system turn or none, then user and assistant turns in alternation,
the user first.  A conversation may end with either.  Where the roles given
break this, a turn is merged into the one before it, gets another role, or an
empty turn is put in front of it; a dynamic program over the automaton of legal
turns picks the cheapest way for the whole conversation, which is then rendered.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The automaton: the roles that may follow each state, None being the start.
NEXT = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
ROLES = ("system", "user", "assistant")
MERGE, INSERT = 2, 4
LABEL, RELABEL = 3, 6  # RELABEL where it puts words into somebody's mouth
MARKS = ("<|im_start|>", "<|im_end|>")


def label_cost(given: str | None, role: str) -> int:
    """Cost of the role ``role`` for a turn given as ``given``, None if unknown.
    A system turn that has to be elsewhere counts as the user's word."""
    if given == role:
        return 0
    return LABEL if given is None or (given, role) == ("system", "user") else RELABEL


def _ways() -> dict:
    """Per state and role given, every way to take a turn: its cost, whether it
    is merged, the empty turn put in front or None, and the role it gets."""
    ways = {}
    for state in NEXT:
        for given in (*ROLES, None):
            found = []
            for role in ROLES:
                cost = label_cost(given, role)
                if role in NEXT[state]:
                    found.append((cost, False, None, role))
                if role == state:
                    found.append((cost + MERGE, True, None, role))
                found += [(cost + INSERT, False, empty, role) for empty in NEXT[state] if role in NEXT[empty]]
            ways[state, given] = found
    return ways


WAYS = _ways()


def repair_roles(roles: list[str | None]) -> tuple[int, list[tuple[bool, str | None, str]]]:
    """The least cost of making ``roles`` legal, and for each turn whether it is
    merged into the one before, the role of an empty turn in front of it or
    None, and its own role.  Of equally cheap repairs, the one that starts with
    the cheaper steps, then with the earlier ones in WAYS.  A role outside
    ROLES is unknown and gets one at the cost of a change."""
    rest = dict.fromkeys(NEXT, 0)
    choices = []
    for given in reversed(roles):
        given = given if given in ROLES else None
        best = {state: min(WAYS[state, given], key=lambda way: (way[0] + rest[way[3]], way[0]))
                for state in NEXT}
        rest = {state: way[0] + rest[way[3]] for state, way in best.items()}
        choices.append(best)
    state, steps = None, []
    for best in reversed(choices):
        steps.append(best[state][1:])
        state = best[state][3]
    return rest[None], steps


def render(turns: list[tuple[str, str]]) -> str:
    """Turns of (role, text) between marks.  Marks inside a text are broken up
    with a space, so no text can pass for a turn."""
    start, end = MARKS
    return "".join(f"{start}{role}\n{text.replace('<|im_', '<| im_')}{end}\n" for role, text in turns)


def format_conversation(roles: list[str | None], texts: list[str | None]) -> tuple:
    """Cost, numbers of merged, relabelled and inserted turns, number of turns
    afterwards, and the rendered conversation."""
    cost, steps = repair_roles(roles)
    turns: list[tuple[str, list[str]]] = []
    merged = relabelled = inserted = 0
    for given, text, (joins, empty, role) in zip(roles, texts, steps):
        relabelled += role != given
        if empty:
            inserted += 1
            turns.append((empty, []))
        if joins:
            merged += 1
        else:
            turns.append((role, []))
        if text:
            turns[-1][1].append(text)
    return cost, merged, relabelled, inserted, len(turns), render([(r, "\n\n".join(t)) for r, t in turns])


def format_chats(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` (conv_id, turn, role, text) as one text.

    Turns are taken in the order of ``turn``, those without a number last; equal
    numbers go by role and text.  Every row is a turn, repeated rows too, and
    one without a conv_id is a conversation of its own.  Roles are compared
    without case and outer spaces.
    Returns conv_id, n_turns (as given), cost, n_merged, n_relabelled,
    n_inserted, n_rendered (turns afterwards) and text.
    """
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = [format_conversation([t["role"] for t in own], [t["text"] for t in own])
                    for own in batch.column(2).to_pylist()]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                names=["conv_id", "n_turns", "cost", "n_merged", "n_relabelled", "n_inserted", "n_rendered", "text"])

    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").cast("long").alias("turn"),
                    F.lower(F.trim("role")).alias("role"), F.col("text").cast("string").alias("text"))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    whole = turns.select(F.col("conv_id").cast("long").alias("conv_id"), alone.alias("alone"), turn.alias("t")).groupBy(
        "conv_id", "alone").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.transform(
        "turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")).mapInArrow(
        run, "conv_id long, n_turns long, cost long, n_merged long, n_relabelled long, "
             "n_inserted long, n_rendered long, text string")
