"""Repair of the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. Edits are written as letters in the order of the turns:
``K`` keeps a turn, ``R`` gives it the other role, ``D`` deletes it and ``I``
inserts a turn without text. Of several cheapest edits the one whose letters
come first in ASCII order is taken.

The edits that lead to each state of the conversation share their beginnings as
linked nodes. Nodes know their ancestors at distances of powers of two and a
rolling hash, so a tie takes a search for the longest common beginning.

Turns are sorted over all tasks, so a long conversation is cut into blocks. Each
block is solved for every state it may start in; the blocks of a conversation
are then chained by their costs alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .grouped import map_groups
from .lines import SPACES
from .storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States: 0 no turn yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
AFTER = (2, 2, 3, 2)
ROLES = {"u": "user", "a": "assistant"}
# Turns inserted at the end to leave each state with a sound conversation.
MISSING = ("", "ua", "a", "")
_PRIME, _BASE = (1 << 61) - 1, 0x9E3779B97F4A7C1
TURNS_AT_ONCE = 8192


class Histories:
    """Sequences of integers that share their beginnings; node 0 is the empty one."""

    def __init__(self, base: int = _BASE) -> None:
        self.base = base
        self.symbol, self.depth, self.hash, self.up = [0], [0], [0], [[0]]

    def add(self, node: int, symbol: int) -> int:
        """The sequence of ``node`` with one more symbol."""
        up, k = [node], 0
        while len(self.up[up[k]]) > k and up[k]:
            up.append(self.up[up[k]][k])
            k += 1
        self.symbol.append(symbol)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * self.base + symbol + 1) % _PRIME)
        self.up.append(up)
        return len(self.symbol) - 1

    def symbols(self, node: int) -> list[int]:
        out = []
        while node:
            out.append(self.symbol[node])
            node = self.up[node][0]
        return out[::-1]

    def _ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the sequence of ``a`` comes before that of ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._ancestor(a, depth), self._ancestor(b, depth)
        if self.hash[x] == self.hash[y]:
            return self.depth[a] < self.depth[b] if self._same(x, y) else self.symbols(a) < self.symbols(b)
        k = len(self.up[x]) - 1
        while k >= 0:  # climb while the beginnings differ
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
            k -= 1
        if not self._same(self.up[x][0], self.up[y][0]):
            return self.symbols(a) < self.symbols(b)
        return self.symbol[x] < self.symbol[y]

    def _same(self, x: int, y: int) -> bool:
        """Whether two sequences of one length and hash are equal."""
        while x != y:
            if self.symbol[x] != self.symbol[y]:
                return False
            x, y = self.up[x][0], self.up[y][0]
        return True


class Choice:
    """The best history for each state."""

    def __init__(self, log: Histories) -> None:
        self.log, self.best = log, {}

    def offer(self, state: int, cost: int, node: int, symbol: int) -> None:
        held = self.best.get(state)
        if held is None or cost <= held[0]:
            new = self.log.add(node, symbol)
            if held is None or cost < held[0] or self.log.before(new, held[1]):
                self.best[state] = (cost, new)


def edit_block(initials: list[str], faults: list[str | None], entry: int) -> list[tuple[int, int, str]]:
    """Cheapest edits of a run of turns that starts in state ``entry``, as ``(last state, cost, letters)``.

    Turns are inserted before others only, so the letters end in one that is not ``I``.
    """
    log = Histories()
    now = Choice(log)
    now.best[entry] = (0, 0)
    keep, rerole, delete, insert = map(ord, "KRDI")
    for initial, fault in zip(initials, faults):
        for _ in range(2):
            for state, (cost, node) in list(now.best.items()):
                now.offer(AFTER[state], cost + INSERT, node, insert)
        then = Choice(log)
        for state, (cost, node) in now.best.items():
            then.offer(state, cost + DELETE, node, delete)
            if fault in (None, "truncated"):
                cost += TRUNCATED if fault else 0
                if initial == "s" and state == 0:
                    then.offer(1, cost, node, keep)
                if initial == "ua"[AFTER[state] - 2]:
                    then.offer(AFTER[state], cost, node, keep)
                else:
                    then.offer(AFTER[state], cost + REROLE, node, rerole)
        now = then
    return [(state, cost, "".join(map(chr, log.symbols(node)))) for state, (cost, node) in now.best.items()]


def _roles_after(letters: str, initials: list[str], state: int) -> str:
    """Initial of the role that each edit leaves, or ``-``."""
    out, at = [], 0
    for letter in letters:
        if letter == "D":
            out.append("-")
        else:
            state = 1 if letter == "K" and state == 0 and initials[at] == "s" else AFTER[state]
            out.append("-sua"[state])
        at += letter != "I"
    return "".join(out)


def _key(column: Column) -> Column:
    """Ids as text, in which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Store ``turns`` in the order of conversation and turn, with their place in it.

    ``turns`` has ``conv_id, turn, role, text``. Null turns come first, and
    turns with the same number are ordered by role and text; a null role or
    text counts as empty. Returns ``key, conv_id, place, turn, role, text``;
    the places of a conversation ascend, without gaps inside a task's part.
    """
    rows = turns.select(_key(F.col("conv_id")).alias("key"), "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartitionByRange("key", "turn").sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text")
    return stored(rows.withColumn("place", F.monotonically_increasing_id()), "turns")


def with_faults(ordered: DataFrame) -> DataFrame:
    """The first fault of every turn, without the texts: ``blank``, ``duplicate``, ``truncated`` or null.

    A duplicate repeats the role and text of an earlier turn of its conversation.
    """
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    content = F.unhex(F.sha2(F.concat_ws(":", F.char_length("role").cast("string"), "role", "text").cast("binary"), 256))
    rows = ordered.select("key", "place", "turn", F.left("role", F.lit(1)).alias("initial"), end.alias("end"), content.alias("content"))
    repeat = F.row_number().over(Window.partitionBy("key", "content").orderBy("place")) > 1
    fault = F.when(F.col("end") == "", "blank").when(repeat, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    return rows.select("key", "place", "turn", "initial", fault.alias("fault"))


def _solve(rows: dict[str, np.ndarray], turns_at_once: int) -> tuple[np.ndarray, ...]:
    """Edits of one block for every state it may start in, and its illegal neighbours."""
    initials, place = rows["initial"].tolist(), rows["place"]
    pairs = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    may_continue = place[0] % turns_at_once == 0
    found = [(entry, *end) for entry in (range(4) if may_continue else (0,)) for end in edit_block(initials, rows["fault"].tolist(), entry)]
    entry, last, cost, letters = zip(*found)
    rank = np.unique(letters, return_inverse=True)[1]
    n = len(found)
    return (np.repeat(rows["key"][:1], n), np.repeat(place[:1], n), np.array(entry), np.array(last), np.array(cost), rank, np.array(letters, dtype=object),
            np.array([_roles_after(t, initials, e) for e, t in zip(entry, letters)], dtype=object), np.repeat(pairs, n), np.repeat(initials[0], n).astype(object), np.repeat(initials[-1], n).astype(object))


def _chain(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Choose the edits of each block of a conversation: the state it starts in and the one it leaves."""
    log = Histories()
    now = Choice(log)
    now.best[0] = (0, 0)
    place, entry, last, cost, rank, n = rows["place"], rows["entry"], rows["last"], rows["cost"], rows["rank"], len(rows["place"])
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    for a, b in zip(starts.tolist(), np.append(starts[1:], n).tolist()):
        then = Choice(log)
        for k in range(a, b):
            if int(entry[k]) in now.best:
                before, node = now.best[int(entry[k])]
                then.offer(int(last[k]), before + int(cost[k]), node, int(rank[k]) * n + k)
        now = then
    end = Choice(log)
    for state, (total, node) in now.best.items():
        end.offer(0, total + INSERT * len(MISSING[state]), node, state)
    total, node = end.best[0]
    *chosen, state = log.symbols(node)
    k = np.array(chosen) % n
    between = sum(a + b not in ("su", "ua", "au") for a, b in zip(rows["last_initial"][starts[:-1]], rows["first_initial"][starts[1:]]))
    added, costs, illegal = np.full(len(k), "", dtype=object), np.zeros(len(k), dtype=np.int64), rows["illegal"][starts].copy()
    added[-1], costs[-1], illegal[-1] = MISSING[state], total, illegal[-1] + between
    return rows["key"][k], place[k], entry[k], last[k], added, costs, illegal


def cheapest_edits(faults: DataFrame, turns_at_once: int = TURNS_AT_ONCE) -> DataFrame:
    """Edits of every block of turns, as ``key, place, letters, roles, cost, illegal``.

    A block holds at most ``turns_at_once`` turns, a power of two; ``place`` is that of its first turn. The costs and the illegal
    neighbours of a conversation are the sums over its blocks.
    """
    blocks = faults.withColumn("block", F.col("place") - F.col("place") % turns_at_once)
    solved = map_groups(blocks, ["key", "block"], ["place"], lambda rows: _solve(rows, turns_at_once), "key string, place long, entry int, last int, cost long, rank long, letters string, roles string, illegal long, first_initial string, last_initial string")
    solved = stored(solved, "edits")
    chosen = map_groups(solved.drop("letters", "roles"), ["key"], ["place", "entry", "last"], _chain, "key string, place long, entry int, last int, added string, cost long, illegal long")
    both = chosen.join(solved.select("key", "place", "entry", "last", "letters", "roles"), ["key", "place", "entry", "last"])
    return both.select("key", "place", F.concat("letters", F.repeat(F.lit("I"), F.char_length("added"))).alias("letters"), F.concat("roles", "added").alias("roles"), "cost", "illegal")


def repaired_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ``edits`` to the turns they were found for: ``key, edit, role, text``, in order within each task.

    Deleted turns have a null role and text. The turns of a conversation pass
    through one task, as a stream.
    """
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = roles = ""
        at = end = 0
        for batch in batches:
            out = []
            for key, role, text, new_letters, new_roles in zip(*[batch[c] for c in ("key", "role", "text", "letters", "roles")]):
                if new_letters is not None:
                    letters, roles, at, end = new_letters, new_roles, 0, len(new_letters.rstrip("I"))
                    continue
                while letters[at] == "I":
                    out.append((key, "I", ROLES[roles[at]], ""))
                    at += 1
                edit = letters[at]
                out.append((key, edit, None, None) if edit == "D" else (key, edit, role if edit == "K" else ROLES[roles[at]], text))
                at += 1
                if at == end:
                    out += [(key, "I", ROLES[r], "") for r in roles[end:]]
            yield pd.DataFrame(out, columns=["key", "edit", "role", "text"])

    none = F.lit(None).cast("string")
    rows = ordered.select("key", "place", "role", "text", none.alias("letters"), none.alias("roles")).unionByName(
        edits.select("key", "place", none.alias("role"), none.alias("text"), "letters", "roles"))
    return rows.repartition("key").sortWithinPartitions("key", "place", F.desc_nulls_last("letters")).mapInPandas(apply, "key string, edit string, role string, text string")


def _digests(repaired: DataFrame) -> DataFrame:
    """All edits of each conversation as one text, and a digest of its repaired turns."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, audit, total, empty = None, [], hashlib.sha256(), True
        for batch in batches:
            out = []
            for new_key, edit, role, text in zip(*[batch[c] for c in ("key", "edit", "role", "text")]):
                if new_key != key:
                    if key is not None:
                        out.append((key, "".join(audit), total.hexdigest()))
                    key, audit, total, empty = new_key, [], hashlib.sha256(), True
                audit.append(edit)
                if edit != "D":
                    total.update(f"{'' if empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
                    empty = False
            yield pd.DataFrame(out, columns=["key", "audit", "repaired_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, "".join(audit), total.hexdigest())], columns=["key", "audit", "repaired_sha256"])

    return repaired.mapInPandas(digest, "key string, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame, turns_at_once: int = TURNS_AT_ONCE) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for each ``conv_id`` in ``conversations``.

    ``turns`` has ``conv_id, turn, role, text``. ``gaps`` counts the missing
    numbers between the first and last turn. A conversation without turns has
    zeros, no edits and the digest of an empty text; a null ``conv_id`` is a
    conversation like others. An empty table gives an empty result.
    """
    ordered = ordered_turns(turns)
    faults = stored(with_faults(ordered), "faults")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = faults.groupBy("key").agg(gaps.cast("long").alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    edits = stored(cheapest_edits(faults, turns_at_once), "chosen-edits")
    sums = edits.groupBy("key").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    wanted = conversations.select("conv_id").distinct().withColumn("key", _key(F.col("conv_id")))
    found = wanted.join(counts, "key", "left").join(sums, "key", "left").join(_digests(repaired_turns(ordered, edits)), "key", "left")
    zeros = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *zeros, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
