"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. The turns are aligned by edit distance with every
string of that form whose length can still compete: the cheapest alignment so
far bounds the lengths and the band of cells to fill. Its backtrace is the audit, one letter per edit:
K keeps a turn, R gives it another role, D deletes it and I inserts an empty one.

One pass reads a digest of each turn and finds the edits; a second applies them
to the texts. Both stream a conversation's turns in order through one task, as
its repaired text is one sequence, and hold a byte a turn, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.llm.storage import saved
from mercata.llm.text import WHITE, whole

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLANK, REPEATED, TRUNCATED, SOUND = "brt-"
NEVER = 1 << 60
ROLES = {"u": "user", "a": "assistant"}
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
LEGAL = {"su", "ua", "au"}
ANY, LAST = "-sua", "-a"  # the initials that a piece and a whole conversation may end on
PIECE = 16  # longer conversations are aligned piece by piece, for each role that a piece may end on
REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _least(rows: int, roles: int) -> int:
    """The least cost of turning so many turns into so many."""
    return DELETE * (rows - roles) if rows > roles else INSERT * (roles - rows)


def align(turns: str, roles: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits from ``turns`` (a fault and an initial each) to the initials ``roles``, if within ``limit``.

    Of equally cheap ones the first in ASCII order is returned.
    """
    n, m = len(turns) // 2, len(roles)
    rest = [[NEVER] * (m + 2) for _ in range(n + 2)]  # the cost from turn i and role j on
    rest[n][m] = 0
    kept = [CUT_OFF if f == TRUNCATED else 0 if f == SOUND else NEVER for f in turns[::2]] + [NEVER]
    initials, inserts = turns[1::2] + " ", [NEVER if r == "s" else INSERT for r in roles] + [NEVER]
    reroles = [NEVER if r == "s" else REROLE for r in roles] + [NEVER]
    roles += "."

    deleted, inserted = limit // DELETE, limit // INSERT
    for i in range(n, -1, -1):
        row, below, keep, initial = rest[i], rest[i + 1], kept[i], initials[i]
        first = max(0, i - deleted, m - n + i - inserted)
        for j in range(min(m - (i == n), i + inserted, m - n + i + deleted), first - 1, -1):
            cost = below[j + 1] + keep + (0 if initial == roles[j] else reroles[j])
            row[j] = min(cost, below[j] + DELETE, row[j + 1] + inserts[j])
    if rest[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        here = rest[i][j]
        if here == rest[i + 1][j] + DELETE:
            letter, i = "D", i + 1
        elif here == rest[i][j + 1] + inserts[j]:
            letter, j = "I", j + 1
        else:
            letter, i, j = "K" if initials[i] == roles[j] else "R", i + 1, j + 1
        audit.append(letter)
    return rest[0][0], "".join(audit)


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, before: str, ends: str) -> dict[str, tuple[int, str]]:
    """By the initial that the repaired turns end on, one of ``ends``: the cheapest edits and their cost.

    ``before`` is the initial they follow. A dash in ``ends`` stands for no turn at all so far.
    """
    n = len(turns) // 2
    most = DELETE * n + 2 * INSERT + CUT_OFF  # delete all but a system turn and insert up to two
    pairs, bound = "ua" * (n + most), REROLE
    best: dict[str, tuple[int, str]] = {}
    # Most conversations need few edits, so narrow bands come first. At the end of one only the cheapest way counts.
    while bound < most and not (best and ends == LAST):
        bound = min(2 * bound, most)
        for m in sorted(range(max(0, n - bound // DELETE), n + bound // INSERT + 1), key=lambda m: abs(m - n)):
            forms = [pairs[NEXT[before] == "a":][:m]] + (["s" + pairs[:m - 1]] if m and not before else [])
            for roles in forms:
                end = (roles or before)[-1:]
                limit = best[end][0] if end in best else bound
                if (end or "-") in ends and _least(n, m) <= limit and (found := align(turns, roles, limit)):
                    best[end] = min(best.get(end, found), found)
    return best


class Audit:
    """Faults and edits of one conversation, fed turn by turn."""

    def __init__(self):
        self.faults = dict.fromkeys((BLANK, REPEATED, TRUNCATED, SOUND), 0)
        self.illegal, self.last, self.held = 0, None, []
        self.first_turn = self.last_turn = None
        self.turns = 0
        self.ways = {"": (0, "")}

    def add(self, turn: int | None, fault: str, initial: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        self.faults[fault] += 1
        self.illegal += self.last is not None and self.last + initial not in LEGAL
        self.last = initial
        if len(self.held) == PIECE:
            self._align(ANY)
        self.held.append(fault + initial)

    def _align(self, ends: str) -> None:
        further: dict[str, tuple[int, str]] = {}
        for before, (cost, audit) in self.ways.items():
            for end, (more, edits) in cheapest_edits("".join(self.held), before, ends).items():
                way = (cost + more, audit + edits)
                further[end] = min(further.get(end, way), way)
        self.ways, self.held = further, []

    def report(self) -> tuple:
        self._align(LAST)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (gaps, self.faults[BLANK], self.faults[REPEATED], self.faults[TRUNCATED], self.illegal,
                *min(self.ways.values()))


def _ordered(turns: DataFrame, *between: Column | str) -> DataFrame:
    """Whole conversations per partition, their turns in order."""
    return turns.repartition("conv").sortWithinPartitions(
        "conv", *between, F.col("turn").asc_nulls_first(), "role", "head", "digest")


def _keyed(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = whole(text_col)
    return turns.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"),
                        whole(role_col).alias("role"), text.alias("text"), F.substring(text, 1, 64).alias("head"),
                        F.unhex(F.md5(text.cast("binary"))).alias("digest"))


def audit_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Per conversation: numbering gaps, faulty turns, illegal neighbours, and the cheapest edits that repair it.

    Turns are taken by number, null first, those of one number by role and
    text. A turn is blank without a character that is not white space, else a
    duplicate if its role and text came before, else truncated if it does not
    end in a full stop, exclamation or question mark. Blank and duplicate
    turns must go. Null roles and texts are empty, and an empty or unknown role fits nowhere.
    """
    rows = _keyed(turns, id_col, turn_col, role_col, text_col)
    solid = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    light = rows.select("conv", "turn", "role", "head", "digest", F.when(initial.isin("s", "u", "a"), initial)
                        .otherwise("?").alias("initial"),
                        F.when(solid == "", BLANK).when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
                        .otherwise(SOUND).alias("fault")).repartition("conv")
    same = Window.partitionBy("conv", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    again = (F.col("fault") != BLANK) & (F.row_number().over(same) > 1)
    marked = (light.withColumn("again", again).withColumn("fault", F.when(F.col("again"), REPEATED).otherwise(F.col("fault")))
              .sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "head", "digest", "again")
              .select("conv", "turn", "fault", "initial"))
    kind = marked.schema["conv"].dataType.simpleString()
    names = ["conv", *(f.split()[0] for f in REPORT.split(", "))]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, current, done = None, None, []
        for batch in batches:
            for c, turn, fault, initial in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or c != conv:
                    if current is not None:
                        done.append((conv, *current.report()))
                    conv, current = c, Audit()
                current.add(turn, fault, initial)
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types(batch))], names=names)
                done = []
        if current is not None:
            yield pa.record_batch([pa.array([c], t) for c, t in zip((conv, *current.report()), types(batch))], names=names)

    def types(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.schema.field(0).type, *[pa.int64()] * 6, pa.string()]

    return marked.mapInArrow(audit, f"conv {kind}, {REPORT}").withColumnRenamed("conv", id_col)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, role, text) of each repaired turn; a conversation begins with (conversation, None, None)."""
    conv, audit, at, last = None, "", 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, last
        while audit[at:at + 1] == "I":
            at, last = at + 1, NEXT[last]
            yield conv, ROLES[last], ""

    for batch in batches:
        for c, edits, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            yield from inserted()
            if edits is not None:
                conv, audit, at, last = c, edits, 0, ""
                yield conv, None, None
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                role = ROLES[NEXT[last]] if edit == "R" else role
                last = role[0]
                yield conv, role, text
    yield from inserted()


def _with_audits(turns: DataFrame, audits: DataFrame, *columns: str) -> DataFrame:
    """Each conversation's audit, followed by its turns in order."""
    rows = _keyed(turns, *columns)
    heads = audits.select(F.col(columns[0]).alias("conv"), "audit")
    return (_ordered(heads.unionByName(rows, allowMissingColumns=True), F.col("audit").isNull())
            .select("conv", "audit", "role", "text"))


def repaired_turns(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns after the edits of ``audits`` (from ``audit_conversations``), numbered from 0 in each conversation."""
    rows = _with_audits(turns, audits, id_col, turn_col, role_col, text_col)
    kind = rows.schema["conv"].dataType.simpleString()
    names = [id_col, turn_col, role_col, text_col]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, place = [], 0, 0
        for conv, role, text in _repaired(batches):
            if role is None:
                place = 0
                continue
            out.append({id_col: conv, turn_col: place, role_col: role, text_col: text})
            size, place = size + len(text), place + 1
            if len(out) == 10_000 or size > 8 << 20:
                yield pa.RecordBatch.from_pylist(out)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out)

    return rows.mapInArrow(repair, f"`{id_col}` {kind}, `{turn_col}` bigint, `{role_col}` string, `{text_col}` string").select(*names)


def repaired_digests(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation, the SHA-256 of its repaired turns, written ``role:text`` and joined by line feeds."""
    rows = _with_audits(turns, audits, id_col, turn_col, role_col, text_col)
    kind = rows.schema["conv"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, sha, between = [], None, b""
        for conv, role, text in _repaired(batches):
            if role is None:
                sha, between = hashlib.sha256(), b""
                done.append((conv, sha))
                if len(done) > 10_000:
                    yield finished(done[:-1])
                    done = done[-1:]
            else:
                sha.update(between + f"{role}:{text}".encode())
                between = b"\n"
        if done:
            yield finished(done)

    def finished(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv": c, "sha256": sha.hexdigest()} for c, sha in done])

    return rows.mapInArrow(digest, f"conv {kind}, sha256 string").withColumnRenamed("conv", id_col)
