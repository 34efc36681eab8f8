"""Repair of conversations: the cheapest edits that give turns a legal order of roles.

A repaired conversation is empty or has an optional system turn followed by
one or more pairs of a user and an assistant turn. Each turn is kept (K),
given the role that its place needs (R) or deleted (D), and empty turns are
inserted (I); the letters in order are the conversation's audit.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Role initial and full role that lead from one state to the next; a repaired conversation ends in START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEEDED = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
LEGAL_PAIRS = {"su", "ua", "au"}

PRIME, BASE = (1 << 61) - 1, 0x1F0D3A7B5C9E241


class Audits:
    """Audits as linked nodes that share their beginnings; node 0 is the empty audit.

    Every node knows its parent, one further ancestor (how far away depends on
    its depth alone, so that any ancestor is a logarithmic number of steps up)
    and a rolling hash of all letters up to it.
    """

    def __init__(self):
        self.parent, self.far, self.depth = array("q", [0]), array("q", [0]), array("q", [0])
        self.hash, self.letter = array("Q", [0]), bytearray(1)
        self.known: dict[int, int] = {}

    def add(self, parent: int, letter: str) -> int:
        far, code = self.far[parent], ord(letter)
        even = self.depth[parent] - self.depth[far] == self.depth[far] - self.depth[self.far[far]]
        self.far.append(self.far[far] if even else parent)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.hash.append((self.hash[parent] * BASE + code) % PRIME)
        self.letter.append(code)
        return len(self.letter) - 1

    def text(self, node: int) -> str:
        letters = bytearray()
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return letters[::-1].decode()

    def cut(self, node: int, depth: int) -> int:
        """The ancestor at ``depth``."""
        while self.depth[node] > depth:
            node = self.far[node] if self.depth[self.far[node]] >= depth else self.parent[node]
        return node

    def same(self, one: int, other: int) -> bool:
        """Whether two audits with equal hashes are equal, letter by letter up to a node known to be shared."""
        first, second = one, other
        while (one := self.known.get(one, one)) != (other := self.known.get(other, other)):
            if self.letter[one] != self.letter[other]:
                return False
            one, other = self.parent[one], self.parent[other]
        self.known[max(first, second)] = min(first, second)
        return True

    def less(self, one: int, other: int) -> bool:
        """Whether the audit at ``one`` sorts before the one at ``other``: search their longest common beginning."""
        depth = min(self.depth[one], self.depth[other])
        a, b = self.cut(one, depth), self.cut(other, depth)
        if self.hash[a] == self.hash[b] and self.same(a, b):
            return self.depth[one] < self.depth[other]
        if self.hash[a] != self.hash[b]:
            while self.hash[self.parent[a]] != self.hash[self.parent[b]]:
                apart = self.hash[self.far[a]] != self.hash[self.far[b]]
                a, b = (self.far[a], self.far[b]) if apart else (self.parent[a], self.parent[b])
            if self.same(self.parent[a], self.parent[b]):
                return self.letter[a] < self.letter[b]
        return self.text(one) < self.text(other)


class Repair:
    """Cheapest edits of one conversation, fed turn by turn in order.

    Each state holds the cost, the audit and the digest of the repaired turns
    so far, so no text is held once its turn has passed.
    """

    def __init__(self):
        self.audits = Audits()
        self.nothing = hashlib.sha256()
        self.best = {START: (0, 0, self.nothing)}
        self.distinct, self.lowest, self.highest = 0, None, None
        self.seen, self.last = set(), None
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0)
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, parent: int, letter: str, before, message: tuple[str, str] | None) -> None:
        """Let ``state`` be reached by one more letter if that is cheaper, or as cheap with a lesser audit."""
        held = best.get(state)
        if held and held[0] < cost:
            return
        node = self.audits.add(parent, letter)
        if held and held[0] == cost and not self.audits.less(node, held[1]):
            return
        digest = before
        if message is not None:
            digest = before.copy()
            role, text = message
            # A newline stands before every message but the first, which is reached from the start alone.
            digest.update(("" if before is self.nothing else "\n").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
        best[state] = (cost, node, digest)

    def _insert(self) -> None:
        """Reach further states by inserting empty turns; two are enough, as a longer run returns to a state already reached."""
        for target, sources in ((USER, (START, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            for source in sources:
                if source in self.best:
                    cost, node, digest = self.best[source]
                    self._offer(self.best, target, cost + INSERT, node, "I", digest, (NEEDED[source][1], ""))

    def add(self, turn: int | None, role: str, text: str, blank: bool, truncated: bool) -> None:
        if turn is not None:
            self.distinct += turn != self.highest
            self.lowest, self.highest = (turn if self.lowest is None else self.lowest), turn
        if self.last is not None:
            self.counts["illegal"] += self.last + role[:1] not in LEGAL_PAIRS
        self.last = role[:1]
        key = hashlib.sha256(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()
        fault = "blank" if blank else "duplicate" if key in self.seen else "truncated" if truncated else None
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        best: dict = {}
        for state, (cost, node, digest) in self.best.items():
            self._offer(best, state, cost + DELETE, node, "D", digest, None)
            if fault in (None, "truncated"):
                cost += TRUNCATED if fault else 0
                if (state, role[:1]) in STEPS:
                    self._offer(best, STEPS[state, role[:1]], cost, node, "K", digest, (role, text))
                self._offer(best, NEEDED[state][0], cost + REROLE, node, "R", digest, (NEEDED[state][1], text))
        self.best = best
        self._insert()

    def result(self) -> dict:
        cost, node, digest = self.best[START]
        if ASSISTANT in self.best:
            other = self.best[ASSISTANT]
            if other[0] < cost or other[0] == cost and self.audits.less(other[1], node):
                cost, node, digest = other
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.distinct
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": self.audits.text(node), "repaired_sha256": digest.hexdigest()}


RESULT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]),
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])
RESULT_DDL = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of turns sorted by conversation and place."""
    current, repair, done = None, None, []
    for batch in batches:
        for conv_id, turn, role, text, present, blank, truncated in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conv_id != current:
                if repair is not None:
                    done.append({"conv_id": current, **repair.result()})
                current, repair = conv_id, Repair()
            if present:
                repair.add(turn, role, text, blank, truncated)
        if done:
            yield pa.RecordBatch.from_pylist(done, RESULT)
            done = []
    if repair is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, **repair.result()}], RESULT)


#: The order of a conversation's turns; turns that share a number are ordered by role and text.
PLACE = ["turn", "role", "text"]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text) with its faults, audit and digest.

    A null role or text counts as one space. A turn's first fault counts:
    ``blank`` (white space alone), ``duplicate`` (an earlier turn has its role
    and text) or ``truncated`` (it does not end in a full stop, an exclamation
    mark or a question mark). Blank and duplicate turns are always deleted. An
    optional column ``present`` marks rows that only keep a conversation in the
    result: one without other rows has nothing to repair.

    Turns pass through a task in order and are dropped at once, so a very long
    conversation needs memory for its audit and its turns' digests, not its texts.
    """
    present = F.col("present") if "present" in turns.columns else F.lit(True)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), present.alias("present"))
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    flagged = rows.select("*", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"))
    ordered = flagged.repartition("conv_id").sortWithinPartitions("conv_id", *PLACE)
    return ordered.mapInArrow(repaired, RESULT_DDL)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The conversations as repaired: conv_id, place (from 0), edit letter, role and text of each turn that stays.

    The audit's letters are dealt to the turns in order; inserted turns have an empty text.
    """
    audits = repair_conversations(turns).select("conv_id", "audit")
    so_far = Window.partitionBy("conv_id").orderBy("_at")
    # An odd number of turns stays only where a system turn comes first; the others alternate from the user on.
    letters = (audits.select("conv_id", (F.length(F.replace("audit", F.lit("D"))) % 2).alias("_system"), F.posexplode(F.split("audit", "")).alias("_at", "edit"))
               .filter("edit != ''")
               .select("conv_id", "_system", "edit", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far)).alias("_row"),
                       (F.count_if(F.col("edit") != "D").over(so_far) - 1).alias("place")))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    numbered = rows.select("conv_id", "role", "text", F.row_number().over(Window.partitionBy("conv_id").orderBy(*PLACE)).alias("_row"))
    needed = F.when((F.col("place") - F.col("_system")) % 2 == 0, "user").otherwise("assistant")
    return (letters.filter("edit != 'D'").join(numbered, ["conv_id", "_row"], "left")
            .select("conv_id", "place", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(needed).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def damaged(turns: DataFrame) -> DataFrame:
    """``turns`` with faults put in by checksum of conversation and turn, to measure the repair.

    Of 20 turns about one is lost (its row stays with ``present`` false), one
    has no text, one no sentence ends, one comes twice and one is given to the user.
    """
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(" "))
    fault = F.crc32(F.concat(name("conv_id"), F.lit(":"), name("turn")).cast("binary")) % 20
    text = F.when(fault == 1, F.lit("")).when(fault == 2, F.regexp_replace(name("text"), "[.!?]", "")).otherwise(name("text"))
    rows = turns.select("conv_id", "turn", F.when(fault == 4, F.lit("user")).otherwise(name("role")).alias("role"), text.alias("text"),
                        (fault != 0).alias("present"), F.when(fault == 3, 2).otherwise(1).alias("_times"))
    return rows.select("*", F.explode(F.sequence(F.lit(1), "_times"))).drop("_times", "col")


def damaged_conversation_repairs(spark: SparkSession, base: str) -> DataFrame:
    """The repair of every conversation of the folder after damage, with what it found and cost."""
    return repair_conversations(damaged(spark.read.parquet(f"{base}/conversations.parquet")))
