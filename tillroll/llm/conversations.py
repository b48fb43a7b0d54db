"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns that are blank or repeat an earlier one must go, and turns
that break off cost something to keep. Which edits repair a conversation at the lowest
cost is found by iterative-deepening A*: a depth-first search that tries edits in a fixed
order under a cost bound, raised until a path fits; what failed is remembered by state.

Turns travel in stretches of a conversation, so its texts never meet in one task's
memory. The search sees two letters a turn: whose turn it is, and what is wrong with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import rows

#: What each edit costs, and what a turn that breaks off costs unless it is deleted.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

#: Turn numbers that one stretch of a conversation spans.
SPAN = 256

#: Turns that are searched at once; longer conversations are solved piece by piece.
PIECE = 24

#: Whose turn may follow the turn of whom; a conversation starts at "" and may end at "" or after "a".
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
WRITTEN = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}


@lru_cache(maxsize=200_000)
def cheapest_edits(roles: str, faults: str, at: str, ends: str | None) -> tuple[int, str] | None:
    """Cost and edits (D, I, K, R for delete, insert, keep, rerole) from state ``at`` through all turns to ``ends``.

    ``ends`` None stands for the end of the conversation. Of equally cheap edits, those that
    come first in the alphabet. None if no edits lead to ``ends``.
    """
    n = len(roles)
    least = [0] * (n + 1)  # what the turns from here on cost at least
    for k in range(n - 1, -1, -1):
        least[k] = least[k + 1] + (DELETE if faults[k] in "bdt" else 0 if roles[k] in "sua" else REROLE)
    failed: dict[tuple[int, str], int] = {}

    def search(k: int, at: str, left: int) -> str | None:
        """The first accepted edits that cost ``left`` at most."""
        if left < least[k] or failed.get((k, at), -1) >= left:
            return None
        if k == n and (at == ends if ends is not None else at in ("", "a")):
            return ""
        for edit, after, to, cost in edits(k, at):
            rest = search(after, to, left - cost)
            if rest is not None:
                return edit + rest
        failed[k, at] = left
        return None

    def edits(k: int, at: str) -> Iterator[tuple[str, int, str, int]]:
        if k < n:
            yield "D", k + 1, at, DELETE
        if k < n or ends is None:  # turns added between two pieces belong to the later one
            yield "I", k, WRITTEN[at], INSERT
        if k < n and faults[k] not in "bd":
            more = TRUNCATED if faults[k] == "t" else 0
            if roles[k] in FOLLOWS[at]:
                yield "K", k + 1, roles[k], more
            yield "R", k + 1, WRITTEN[at], REROLE + more

    # Deleting every turn and adding up to two leads to every state that can be reached at all,
    # but for the one after a system turn, which takes such a turn.
    for bound in range(least[0], DELETE * n + TRUNCATED + 2 * INSERT + 1):
        found = search(0, at, bound)
        if found is not None:
            return bound, found
    return None


def reachable(roles: str, faults: str, at: str) -> list[str]:
    """States in which a piece can end: none leads back to the start, and a system turn comes first only."""
    opens = any(role == "s" and fault not in "bd" for role, fault in zip(roles, faults))
    return ["u", "a"] + [""] * (at == "") + ["s"] * (at == "s" or at == "" and opens)


def repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits for a whole conversation of any length.

    A conversation of several pieces takes, for each state a piece can start in, the end
    state with the lowest cost to the end of the conversation. The edits of one piece never
    begin with all the edits of another way through it, so ties are settled piece by piece.
    """
    cuts = list(range(0, len(roles), PIECE))[1:]
    if not cuts:
        return cheapest_edits(roles, faults, "", None)
    pieces = [(roles[a:b], faults[a:b]) for a, b in zip([0, *cuts], [*cuts, len(roles)])]
    onward = {at: (cheapest_edits(*pieces[-1], at, None), None) for at in FOLLOWS}
    choices = [onward]
    total = {at: x[0][0] for at, x in onward.items()}
    for piece in reversed(pieces[:-1]):
        step = {}
        for at in FOLLOWS:
            ways = [(x, to) for to in reachable(*piece, at) if (x := cheapest_edits(*piece, at, to))]
            step[at] = min(ways, key=lambda way: (way[0][0] + total[way[1]], way[0][1]))
        total = {at: x[0] + total[to] for at, (x, to) in step.items()}
        choices.append(step)
    at, edits = "", []
    for step in reversed(choices):
        (_, some), to = step[at]
        edits.append(some)
        at = to
    return total[""], "".join(edits)


def _blank(text: Column) -> Column:
    return ~text.rlike(rows.WORD)


def _stretches(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv``, ``part``, its ``turns`` in order, and a letter for role and fault of each turn.

    Turns of one conversation that share a number stand in order of role and text.
    """
    known = turns.select(
        F.col(conv_col).alias("conv"), F.coalesce(F.col(turn_col).cast("long"), F.lit(rows.NO_ID)).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit(" ")).alias("role"), rows.text_of(text_col).alias("text"))
    known = known.withColumn("digest", F.md5(F.col("text").cast("binary")))
    same = ["conv", "role", "digest"]
    # Copies are combined before the shuffle; only texts that occur again come back.
    again = (known.groupBy(*same).agg(F.min("turn").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select(*[F.col(c).alias(f"again_{c}") for c in same], "first"))
    marked = known.join(again, F.col("conv").eqNullSafe(F.col("again_conv")) & (F.col("role") == F.col("again_role"))
                        & (F.col("digest") == F.col("again_digest")), "left")
    ended = F.col("text").rlike(r"[.!?]" + rows.BLANK + r"*\z")
    fault = F.when(_blank(F.col("text")), "b").when(F.col("turn") > F.col("first"), "d").when(~ended, "t").otherwise("-")
    one = marked.select("conv", F.floor(F.col("turn") / SPAN).alias("part"), F.struct("turn", "role", "text", fault.alias("fault")).alias("t"))
    grouped = one.groupBy("conv", "part").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    initial = F.transform("turns", lambda t: F.when(F.substring(t["role"], 1, 1).isin("s", "u", "a"), F.substring(t["role"], 1, 1)).otherwise("x"))

    def own_fault(t: Column, k: Column) -> Column:
        # Copies with one turn number lie side by side: the first of them counts as new.
        before = F.get("turns", k - 1)
        copy = (before["turn"] == t["turn"]) & (before["role"] == t["role"]) & (before["text"] == t["text"])
        return F.when((t["fault"] != "b") & F.coalesce(copy, F.lit(False)), "d").otherwise(t["fault"])

    return grouped.select("conv", "part", "turns", F.array_join(initial, "").alias("roles"),
                          F.array_join(F.transform("turns", own_fault), "").alias("faults"))


FOUND = "conv {conv}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, parts array<struct<part:long,edits:string>>"


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for parts in batch.column("parts").to_pylist():
            roles, faults = ("".join(p[name] for p in parts) for name in ("roles", "faults"))
            cost, audit = repair(roles, faults)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            edits, k = [], 0
            for number, p in enumerate(parts):
                start, left = k, len(p["roles"])
                while left:
                    left -= audit[k] != "I"
                    k += 1
                edits.append({"part": p["part"], "edits": audit[start:] if number == len(parts) - 1 else audit[start:k]})
            out.append((faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, edits))
        types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.struct([("part", pa.int64()), ("edits", pa.string())]))]
        columns = [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays([batch.column("conv"), *columns], ["conv", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "parts"])


def repaired_turns(turns: list[dict], edits: str, at: str) -> tuple[list[tuple[str, str]], str]:
    """(role, text) of each turn after its edits, and the state they lead to from ``at``."""
    out, given = [], iter(turns)
    for edit in edits:
        turn = next(given) if edit != "I" else {"text": ""}
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else ROLE[WRITTEN[at]]
        at = role[0]
        out.append((role, turn["text"]))
    return out, at


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each repaired conversation; its stretches pass one by one, in order."""
    conv, digest, at, started = None, None, "", False

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv", "repaired_sha256"])

    for batch in batches:
        kind = batch.schema.field("conv").type
        for r in batch.to_pylist():
            if digest is None or r["conv"] != conv:
                if digest is not None:
                    yield done()
                conv, digest, at, started = r["conv"], hashlib.sha256(), "", False
            written, at = repaired_turns(r["turns"], r["edits"], at)
            for role, text in written:
                digest.update((("\n" if started else "") + f"{role}:{text}").encode())
                started = True
    if digest is not None:
        yield done()


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Findings per conversation, and its turns with the edits that repair it.

    Findings: ``conv``; ``gaps`` in its turn numbers; its ``blank``, ``duplicate`` (role and text
    seen earlier) and ``truncated`` turns (no full stop, exclamation or question mark at the
    end), each turn counted for its first fault; ``illegal`` neighbours; ``cost`` and ``audit``, the
    edits in order. The second table has ``conv``, ``part``, ``turns`` and the ``edits`` of each
    stretch (see ``repaired_turns``).

    Turns are taken by number, missing numbers first. A missing role counts as an unknown
    one, a missing text as blank; turns without a conversation form one of their own. An
    empty table gives no rows.
    """
    on_disk = rows.stored(_stretches(turns, conv_col, turn_col, role_col, text_col), "turns")
    rows.on_executors(turns.sparkSession)
    number = F.filter(F.transform("turns", lambda t: t["turn"]), lambda x: x != rows.NO_ID)
    letters = on_disk.select("conv", F.struct("part", "roles", "faults").alias("p"), F.array_min(number).alias("lo"), F.array_max(number).alias("hi"),
                             F.size(F.array_distinct(number)).alias("numbers"))
    whole = letters.groupBy("conv").agg(F.sort_array(F.collect_list("p")).alias("parts"),
                                        F.coalesce(F.max("hi") - F.min("lo") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))
    kind = on_disk.schema["conv"].dataType.simpleString()
    solved = whole.select("conv", "parts").mapInArrow(_solved, FOUND.format(conv=kind))
    found = rows.stored(solved.join(whole.select(F.col("conv").alias("c"), "gaps"), F.col("conv").eqNullSafe(F.col("c"))).drop("c"), "repairs")
    pieces = found.select(F.col("conv").alias("c"), F.explode("parts").alias("p")).select("c", F.col("p.part").alias("p"), F.col("p.edits").alias("edits"))
    edited = on_disk.join(pieces, F.col("conv").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))).select("conv", "part", "turns", "edits")
    return found.drop("parts"), edited


def with_digests(found: DataFrame, edited: DataFrame) -> DataFrame:
    """``found`` with ``repaired_sha256``, the digest of the repaired conversation (``role:text``, a turn a line)."""
    kind = edited.schema["conv"].dataType.simpleString()
    digests = (edited.repartition("conv").sortWithinPartitions("conv", "part")
               .mapInArrow(_hashed, f"conv {kind}, repaired_sha256 string").withColumnRenamed("conv", "c"))
    return found.join(digests, F.col("conv").eqNullSafe(F.col("c"))).drop("c")
