"""Mixture-controlled packing of documents into training sequences.

Documents are dealt to the tasks, and ordered within each, by a hash, so every
task sees all sources mixed however the table is stored. Each task keeps a queue of documents per source and fills one window after
another by deficit round-robin: every turn credits a source with its share of
a window, and what it cannot use yet is carried to later windows. Documents
that a task cannot mix any more, because other sources ran dry, go on together
with the sources' deficits to a task that packs the rest of several partitions.
"""

from __future__ import annotations

import zlib
from array import array
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.storage import saved
from mercata.llm.text import whole
from mercata.llm.token_counts import load_tokenizer

END_ID = 1
ID_BYTES = 4


class WordIds(dict):
    """Token ids of a word as little-endian 32-bit bytes; a miss is encoded and kept, up to a bound.

    Where the tokenizer hands a lower-cased ASCII word to its model unchanged,
    such words go straight to the model, which spares the general splitting.
    """

    PROBES = ("a", "Word", "sequence", "zqxjk")

    def __init__(self, tokenizer, max_entries: int = 600_000):
        super().__init__()
        self.tokenizer, self.max_entries = tokenizer, max_entries
        self.direct = all(self.encode(w) == self.from_model(w.lower()) for w in self.PROBES)

    def encode(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def from_model(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.max_entries:
            self.clear()
        if self.direct and word.isascii() and word[:-1].isalpha() and word[-1] in ".,":
            found = self[word[:-1]] + self[word[-1]]
        elif self.direct and word.isascii() and word.isalpha():
            lower = word.lower()
            found = self[lower] if lower != word else array("I", self.from_model(word)).tobytes()
        else:
            found = array("I", self.encode(word)).tobytes()
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        """The ids of a whole text. White space never joins two words in such a tokenizer."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class SourceQueues:
    """Documents waiting by source, drawn window by window in proportion to ``shares``."""

    def __init__(self, shares: Mapping[str | None, float], window: int, min_piece: int):
        self.shares, self.window, self.min_piece = dict(shares), window, min_piece
        self.order = sorted(self.shares, key=lambda s: (s is None, s or ""))
        self.queues: dict[str | None, deque] = {s: deque() for s in self.order}
        self.deficits = dict.fromkeys(self.order, 0.0)
        self.tokens, self.turn, self.credited = 0, 0, False
        self.waiting = 0.0  # the share of the sources that have documents

    def add(self, source: str | None, doc: tuple, ids: bytes, start: int = 0) -> None:
        """Queue a document's ids; ``start`` is the place of the first of them in the document."""
        if not self.queues[source]:
            self.waiting += self.shares[source]
        self.queues[source].append([doc, ids, start, 0])
        self.tokens += len(ids) // ID_BYTES

    def fill(self, size: int) -> Iterator[tuple]:
        """The pieces of one sequence of exactly ``size`` tokens, which must be waiting."""
        offset = 0
        while offset < size:
            source = self.order[self.turn]
            queue = self.queues[source]
            if not self.credited:
                # Sources with documents also use the turns of those without.
                scale = 1 / max(self.waiting, self.shares[source]) if queue else 1
                self.deficits[source] += self.window * self.shares[source] * scale
                self.credited = True
            while queue and offset < size:
                doc, ids, start, used = queue[0]
                left = len(ids) // ID_BYTES - used
                n = min(int(self.deficits[source]), left, size - offset)
                if n < min(self.min_piece, left, size - offset):
                    break
                piece = memoryview(ids)[used * ID_BYTES:(used + n) * ID_BYTES]
                yield (*doc, start + used, n, zlib.crc32(piece), offset)
                offset += n
                self.tokens -= n
                self.deficits[source] -= n
                queue[0][3] += n
                if n == left:
                    queue.popleft()
                    if not queue:
                        self.waiting -= self.shares[source]
            if offset < size:
                self.turn, self.credited = (self.turn + 1) % len(self.order), False

    def rest(self) -> Iterator[tuple]:
        """What is still queued: source, document, remaining ids and their start."""
        for source in self.order:
            for doc, ids, start, used in self.queues[source]:
                yield source, doc, ids[used * ID_BYTES:], start + used


PIECE = ("length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
         "source string, deficit double, ids binary, task bigint")


def _batches(rows: Iterable[tuple], schema: pa.Schema, max_rows: int = 20_000,
             max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches of bounded length; the last-but-one column holds the ids."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-2] or b"")
        if len(held) >= max_rows or size >= max_bytes:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def source_shares(docs: DataFrame, text_col: str = "text", source_col: str = "source") -> dict[str | None, float]:
    """Each source's share of all characters, one added per document: near its share of tokens."""
    rows = (docs.groupBy(F.col(source_col).cast("string").alias("source"))
            .agg(F.sum(F.length(whole(text_col)) + 1).alias("chars")).collect())
    total = sum(r["chars"] for r in rows)
    return {r["source"]: r["chars"] / total for r in rows}


def pack(docs: DataFrame, tokenizer_file: str, shares: Mapping[str | None, float] | None = None,
         window: int = 2048, min_piece: int = 128, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", buffered: int = 1_000_000, tasks_per_rest: int = 8) -> DataFrame:
    """Pack every row of ``docs`` into sequences of ``window`` tokens; one row per piece.

    ``shares`` gives every source's target proportion (default: its share of
    the corpus, with which all queues drain together). Each document is its
    tokens and one end token, so a null or empty text is one token. Pieces are
    at least ``min_piece`` tokens where the document and the window allow it.
    A sequence shorter than the window has a power of two as its length and
    needs no padding. Columns: the id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. Repeated rows are packed each for itself.

    A task holds about ``buffered`` tokens; the rest of ``tasks_per_rest``
    partitions meets in one task. The tokenizer must drop white space.
    """
    spark = docs.sparkSession
    if shares is None:
        shares = source_shares(docs, text_col, source_col)
    total = sum(shares.values())
    shares = {s: v / total for s, v in shares.items() if v > 0}
    shared = spark.sparkContext.broadcast((Path(tokenizer_file).read_text(encoding="utf-8"), shares))
    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"),
                        F.col(source_col).cast("string").alias("source"))
    dealt = (texts.withColumn("place", F.xxhash64("id", "text")).repartition("place").sortWithinPartitions("place")
             .select("id", "text", "source"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema_text = f"id {id_type}, start bigint, {PIECE}"
    schema = _arrow_schema(texts.schema["id"].dataType)

    def row(piece: tuple, sequence: int) -> tuple:
        doc_id, doc_tokens, start, n, crc, offset = piece
        return doc_id, start, n, crc, doc_tokens, sequence, offset, None, None, None, None

    def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        words = WordIds(load_tokenizer(shared.value[0]))
        queues = SourceQueues(shared.value[1], window, min_piece)
        task = TaskContext.get().partitionId()
        sequence = task << 32
        end = END_ID.to_bytes(ID_BYTES, "little")
        for batch in batches:
            for doc_id, text, source in zip(*(c.to_pylist() for c in batch.columns)):
                ids = words.of(text) + end
                queues.add(source, (doc_id, len(ids) // ID_BYTES), ids)
                while queues.tokens >= buffered + window:
                    yield from (row(p, sequence) for p in queues.fill(window))
                    sequence += 1
        while queues.tokens >= window and queues.waiting > 0.5:
            yield from (row(p, sequence) for p in queues.fill(window))
            sequence += 1
        for source, deficit in queues.deficits.items():
            yield (None,) * 7 + (source, deficit, None, task)
        for source, (doc_id, doc_tokens), ids, start in queues.rest():
            yield doc_id, start, None, None, doc_tokens, None, None, source, None, ids, task

    def mix_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(mixed(batches), schema)

    def rest_pieces(group: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        queues = SourceQueues(shared.value[1], window, min_piece)
        tasks = set()
        for batch in group:
            for r in batch.to_pylist():
                tasks.add(r["task"])
                if r["ids"] is None:
                    queues.deficits[r["source"]] += r["deficit"]
                else:
                    queues.add(r["source"], (r["id"], r["doc_tokens"]), r["ids"], r["start"])
        sequence = (min(tasks) << 32) + (1 << 31)
        while queues.tokens:
            size = window if queues.tokens >= window else 1 << (queues.tokens.bit_length() - 1)
            yield from (row(p, sequence) for p in queues.fill(size))
            sequence += 1

    def pack_rest(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(rest_pieces(group), schema)

    packed = saved(dealt.mapInArrow(mix_partition, schema_text), "packed-pieces")
    rest = (packed.where("task is not null").groupBy(F.floor(F.col("task") / tasks_per_rest))
            .applyInArrow(pack_rest, schema_text))
    return (packed.where("task is null").unionByName(rest)
            .select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def _arrow_schema(id_type) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.schema([("id", to_arrow_type(id_type)), ("start", pa.int64()), ("length", pa.int64()),
                      ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                      ("offset", pa.int64()), ("source", pa.string()), ("deficit", pa.float64()),
                      ("ids", pa.binary()), ("task", pa.int64())])
