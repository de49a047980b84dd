"""Language-model scores from a Katz back-off model over word pairs.

Every word and every pair of words of the training documents has its own exact
count. Pairs get Good-Turing discounts, and the mass set free by them goes to
unseen pairs through back-off weights that normalise exactly.

Documents are packed into blocks. A block asks about each of its distinct words
and pairs once: it sends what it adds to their sums to the group that has their
range of hashes, and gets the sums over all blocks back. So no task holds a whole
vocabulary, and a word or pair that is everywhere costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.hashing import MULTIPLIER, mix, word_hashes
from mercata.llm.storage import saved, shuffle_partitions
from mercata.llm.text import whole

START, END = np.uint64(2**64 - 2), np.uint64(2**64 - 1)  # stand for the start and the end of a document among the word hashes
BACKOFF = 65_535  # stands for the word in a context's back-off entry
DISCOUNTED = 5  # counts above this are trusted as they are
PART_BYTES = 8 << 20  # about as much text makes a block


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, whose second column is text, cut so that a part has at most ``PART_BYTES`` and one more text."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                yield batch.slice(start, end - start)


def _pack(values: np.ndarray) -> bytes:
    """The array's size and its bytes, like ones together, compressed."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: pa.BinaryScalar, kind: type) -> np.ndarray:
    data = packed.as_py()
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, which take fewer bytes."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: the distinct word hashes, and each document as places among them."""
    for i, batch in enumerate(_parts(batches)):
        texts = [np.concatenate([[START], word_hashes(t.as_py()), [END]]) for t in batch.column(1)]
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        lengths = np.array([len(t) for t in texts], np.int32)
        listed = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(c)) for c in (0, 2)]
        yield pa.record_batch([pa.array([TaskContext.get().partitionId() << 32 | i]), pa.array([len(tokens)]), *listed,
                               *[pa.array([a], pa.binary()) for a in (_pack(lengths), _pack(tokens.astype(np.int32)), _pack_sorted(words))]],
                              names=["block", "size", "ids", "trained", "lengths", "tokens", "words"])


class Block:
    """A block's documents, with its distinct pairs of a context and the word after it."""

    def __init__(self, table: pa.Table | pa.RecordBatch, row: int = 0):
        self.ids, self.trained = (table.column(c)[row].values for c in ("ids", "trained"))
        self.words, tokens = _unpack_sorted(table.column("words")[row]), _unpack(table.column("tokens")[row], np.int32)
        self.lengths = _unpack(table.column("lengths")[row], np.int32)
        after = np.flatnonzero(self.words[tokens] != START)
        pairs, self.pair_at = np.unique(tokens[after - 1].astype(np.int64) << 32 | tokens[after], return_inverse=True)
        self.context, self.word = pairs >> 32, pairs & 0xFFFFFFFF
        self.tokens, self.all_tokens, self.after = tokens[after], tokens, after

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the words and then of the pairs, and how often each occurs in training documents."""
        pairs = mix(self.words[self.context] * np.uint64(MULTIPLIER) + self.words[self.word])
        trained = np.repeat(self.trained.to_numpy(zero_copy_only=False), self.lengths).astype(float)
        return np.concatenate([self.words, pairs]), np.concatenate([
            np.bincount(self.all_tokens, trained, len(self.words)), np.bincount(self.pair_at, trained[self.after])])[None]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each document of a value per token."""
        sizes = self.lengths - 1
        return np.add.reduceat(values, np.cumsum(sizes) - sizes)


def _dealt(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The ascending order of the keys, and the group of each key in that order; a group has one range of keys."""
    order = np.argsort(keys)
    return order, ((keys[order] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)


PACKET = "group int, block bigint, keys binary, parts binary"


def _packets(block: int, keys: np.ndarray, values: np.ndarray, groups: int) -> dict[str, pa.Array]:
    """What a block adds to the sums of its distinct keys, a row per group; ``values`` has a column per key."""
    order, group = _dealt(keys, groups)
    cuts = np.split(order, np.flatnonzero(np.diff(group)) + 1)
    return {"group": pa.array(group[np.cumsum([0, *map(len, cuts[:-1])])]), "block": pa.array([block] * len(cuts), pa.int64()),
            "keys": pa.array([_pack_sorted(keys[c]) for c in cuts], pa.binary()),
            "parts": pa.array([_pack(values[:, c].ravel()) for c in cuts], pa.binary())}


def summed(packets: DataFrame, name: str) -> DataFrame:
    """Sums over all blocks, sent back to each block for its own keys, see ``_answers``.

    A last row of values is 1 in exactly one of the blocks that have the key.
    """
    def add_up(sent: pa.Table) -> pa.Table:
        keys = [_unpack_sorted(k) for k in sent.column("keys")]
        values = np.concatenate([_unpack(v, float).reshape(-1, len(k)) for k, v in zip(keys, sent.column("parts"))], axis=1)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        first = np.concatenate([[True], np.diff(keys[order]) != 0])
        answers = np.empty((len(values) + 1, len(keys)))
        answers[:-1, order] = np.add.reduceat(values[:, order], np.flatnonzero(first), axis=1)[:, np.cumsum(first) - 1]
        answers[-1, order] = first
        return pa.table([sent.column("block"), sent.column("group"), pa.array([name] * len(sent)),
                         pa.array([_pack(a.ravel()) for a in np.split(answers, ends, axis=1)], pa.binary())],
                        names=["block", "group", "name", "sums"])

    return saved(packets.groupBy("group").applyInArrow(add_up, "block bigint, group int, name string, sums binary"), name)


def _answers(answers: pa.Table, name: str, keys: np.ndarray, groups: int, rows: int) -> np.ndarray:
    """The sums of that name that a block got back, in the order of its keys."""
    answers = answers.filter(pc.equal(answers.column("name"), name))
    by_group = np.argsort(answers.column("group").to_numpy())
    out = np.empty((rows + 1, len(keys)))
    out[:, _dealt(keys, groups)[0]] = np.concatenate(
        [_unpack(answers.column("sums")[int(i)], float).reshape(rows + 1, -1) for i in by_group], axis=1)
    return out


def discounts(counts_of_counts: dict[int, int], most: int = DISCOUNTED) -> list[float]:
    """Good-Turing discount ratios for counts 1 to ``most``.

    Where the counts of counts are too few for ratios between 0 and 1, all
    come from one absolute discount.
    """
    n = [counts_of_counts.get(r, 0) for r in range(most + 2)]
    if all(n[1:]):
        tail = (most + 1) * n[most + 1] / n[1]
        ratios = [((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if tail != 1 else 0.0
                  for r in range(1, most + 1)]
        if all(0 < d < 1 for d in ratios):
            return ratios
    absolute = min(max(n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5, 0.1), 0.9)
    return [(r - absolute) / r for r in range(1, most + 1)]


def kept_counts(counts: np.ndarray, ratios: Sequence[float]) -> np.ndarray:
    """Counts of pairs after discounting."""
    return counts * np.array([1.0, *ratios, 1.0])[np.minimum(counts, len(ratios) + 1).astype(int)]


def context_weights(total: np.ndarray, kept: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a context's kept counts are divided by, and its log10 back-off weight.

    ``seen`` is the share that the words seen after the context have among all
    words. A context without discounted counts gives one extra count to unseen
    words, and one that has seen every word needs no discount.
    """
    complete = seen > 1 - 1e-9
    base = np.where(complete, kept, np.where(kept > total - 1e-6, total + 1.0, total))
    with np.errstate(divide="ignore", invalid="ignore"):
        return base, np.where(complete | (total == 0), 0.0, np.log10((1 - kept / base) / (1 - seen)))


def pair_model(pairs: DataFrame, shares: DataFrame, ratios: Sequence[float]) -> DataFrame:
    """The model as a table: log10 probabilities by context and word, and each context's back-off weight.

    ``pairs`` has context, word and n; ``shares`` has word and share.
    """
    def weigh(context: pa.Table) -> pa.Table:
        n = context.column("n").to_numpy().astype(float)
        kept = kept_counts(n, ratios)
        base, weight = context_weights(n.sum(), kept.sum(), context.column("share").to_numpy().sum())
        return pa.table({"context": pa.array([*context.column("context").to_pylist(), context.column("context")[0].as_py()], pa.int64()),
                         "word": pa.array([*context.column("word").to_pylist(), BACKOFF], pa.int64()),
                         "logp": np.append(np.log10(kept / base), weight)})

    return pairs.join(shares, "word").groupBy("context").applyInArrow(weigh, "context bigint, word bigint, logp double")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                tokens_per_group: int = 4_000_000) -> DataFrame:
    """Per row of ``docs``: token counts, a smoothed unigram score and the model's log10 probability.

    Rows where ``training`` holds train the model; all rows are scored. A
    document is its words, A-Z lower-cased, and an end token, so a null or
    empty text has one token. Columns: id, trained, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score and score.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    layout = (f"block bigint, size bigint, ids array<{id_type}>, trained array<boolean>, "
              "lengths binary, tokens binary, words binary")
    blocks = saved(docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"),
                               F.coalesce(training, F.lit(False)).alias("trained")).mapInArrow(_encode, layout), "text-blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    groups = max(2 * shuffle_partitions(docs.sparkSession), size // tokens_per_group)

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield pa.record_batch(_packets(batch.column("block")[row].as_py(), *Block(batch, row).counts(), groups))

    counts = summed(blocks.mapInArrow(send_counts, PACKET), "training-counts")

    def counts_of(block: Block, answers: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The training counts of the block's words and of its pairs, and which of them this block stands for."""
        n, own = _answers(answers, "training-counts", block.counts()[0], groups, 1)
        return np.split(n, [len(block.words)]), np.split(own > 0, [len(block.words)])

    def add_totals(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        (words, pairs), (own_words, own_pairs) = counts_of(block, answers)
        words = words[own_words & (block.words != START)]
        of_counts = np.bincount(np.minimum(pairs[own_pairs], DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 3)
        totals = [int(words.sum()), int(np.count_nonzero(words)), *of_counts[1:DISCOUNTED + 2].tolist()]
        return pa.table({"totals": pa.array([totals], pa.list_(pa.int64()))})

    # The blocks meet their counts three times: saving both together would take more disk than it saves time.
    totals = saved(blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(add_totals, "totals array<bigint>"), "totals")
    total, types, *of_counts = (n or 0 for n in totals.agg(*[F.sum(F.get("totals", F.lit(i))) for i in range(DISCOUNTED + 3)]).first())
    ratios = discounts(dict(enumerate(of_counts, 1)))

    def send_contexts(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        (words, pairs), (_, own) = counts_of(block, answers)
        own &= pairs > 0  # so that each pair adds to its context once
        sums = [np.bincount(block.context[own], values[own], len(block.words))
                for values in (kept_counts(pairs, ratios), words[block.word])]
        return pa.table(_packets(table.column("block")[0].as_py(), block.words, np.stack(sums), groups))

    contexts = summed(blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(send_contexts, PACKET), "context-sums")

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        (words, pairs), _ = counts_of(block, answers)
        smoothed = np.maximum(words, 1)  # words never seen share one count
        kept, seen, _ = _answers(answers, "context-sums", block.words, groups, 2)
        base, weight = context_weights(words, kept, seen / (total + 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            logp = np.where(pairs > 0, np.log10(kept_counts(pairs, ratios) / base[block.context]),
                            weight[block.context] + np.log10(smoothed[block.word] / (total + 1)))
        known = words[block.tokens]
        return pa.table([block.ids, block.trained, pa.array(block.lengths - 1, pa.int64()),
                         pa.array(block.per_text((known > 0).astype(np.int64))),
                         pa.array(block.per_text(np.log10(known + 1) - np.log10(total + types + 1))),
                         pa.array(block.per_text(logp[block.pair_at]))],
                        names=["id", "trained", "n_tokens", "n_known", "base_score", "score"])

    scored = (blocks.groupBy("block").cogroup(counts.union(contexts).groupBy("block"))
              .applyInArrow(score, f"id {id_type}, trained boolean, n_tokens bigint, n_known bigint, base_score double, score double"))
    return scored.select(F.col("id").alias(id_col), "trained", "n_tokens", "n_known", F.lit(int(total)).alias("train_tokens"),
                         "base_score", "score")
