"""Token counts by a two-tier lookup on the map side.

A bounded sample of the texts shows which pre-tokens are frequent; their token
lengths travel to every worker as one small hash table. Rarer pre-tokens are
encoded once per worker and remembered in a bounded cache that outlives tasks. No pre-token is
ever shuffled, and every count equals that of the tokenizer over the whole
text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.text import whole

# A word with the space before it, or white space before the last blank: the places where byte-level
# tokenizers always split, so the pieces can be encoded apart.
# Python's own class of white space also has the separators U+001C to U+001F, which tokenizers take as text.
BLANK, SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
PIECES = re.compile(f" ?{SOLID}+|{BLANK}+(?!{SOLID})|{BLANK}+")
CACHE_ENTRIES = 500_000


class PieceLengths(dict):
    """Token counts by piece: a miss is encoded and kept, up to a bound on the entries."""

    def __init__(self, frequent: dict[str, int], tokenizer, max_entries: int = CACHE_ENTRIES):
        super().__init__(frequent)
        self.frequent, self.tokenizer, self.max_entries = frequent, tokenizer, max_entries + len(frequent)

    def learn(self, frequent: dict[str, int]) -> None:
        """Take over a table of frequent pieces, which no clearing forgets."""
        self.max_entries += len(frequent) - len(self.frequent)
        self.frequent = frequent
        self.update(frequent)

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.max_entries:
            self.clear()
            self.update(self.frequent)
        n = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False))
        return n


def load_tokenizer(definition: str):
    """A tokenizer from its JSON text that neither cuts nor pads."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def worker_lengths(definition: str) -> PieceLengths:
    """This process's tokenizer and the lengths it has found so far."""
    return PieceLengths({}, load_tokenizer(definition))


def special_strings(tokenizer) -> list[str]:
    """The strings that the tokenizer takes out of a text before it splits the rest."""
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512, frequent: int = 10_000, sampled_texts: int = 20_000) -> DataFrame:
    """Per row of ``docs``: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    The tokenizer must be a byte-level one in the tokenizers JSON format. A
    null or empty text has no tokens. Texts that hold one of the tokenizer's
    special strings are encoded whole. The driver alone reads the file. The
    ``frequent`` words of about ``sampled_texts`` texts are looked up without encoding;
    which texts these are changes the time, never a count.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    share = min(1.0, sampled_texts / max(docs.count(), 1))
    top = (docs.select(whole(text_col).alias("text")).sample(share, 1).select(F.explode(F.split("text", " ")).alias("word"))
           .groupBy("word").count().orderBy(F.col("count").desc(), "word").limit(frequent).collect())
    pieces = [" " + r["word"] for r in top if r["word"] and not re.search(r"\s", r["word"])]
    lengths = dict(zip(pieces, map(len, tokenizer.encode_batch(pieces, add_special_tokens=False))))
    shared = spark.sparkContext.broadcast((definition, lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_lengths(shared.value[0])
        known.learn(shared.value[1])
        own = known.tokenizer
        special = special_strings(own)
        for batch in batches:
            counts = []
            for text in batch.column(1):
                text = text.as_py()
                if any(s in text for s in special):
                    counts.append(len(own.encode(text, add_special_tokens=False)))
                else:
                    counts.append(sum(map(known.__getitem__, PIECES.findall(text))))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                  names=["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"),
                        F.octet_length(whole(text_col)).cast("bigint").alias("n_bytes"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
