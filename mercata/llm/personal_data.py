"""Personal data by patterns and a skip-chain conditional random field.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.
Looser ones find further candidates, such as a phone number without its plus
sign. A random field labels all candidates of a document together: neighbours
in the text are linked, and so are distant candidates with the same digits or
name, which share their potentials. Loopy belief propagation then carries the
label of a certain mention to its other forms.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.storage import saved
from mercata.llm.text import whole

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A long unbroken group of digits is a number of its own, also right after a phone number.
NUMBER = re.compile(r"(?<![0-9A-Za-z])(?:[0-9]{13,19}+(?![0-9])|\(?[0-9](?:[ ().-]{0,3}(?<![0-9])(?![0-9]{13})[0-9]|[0-9])++)(?![0-9A-Za-z])")
MARKED_AT = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]+(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]+)*")
CUE = re.compile(r"(?i)(tel|phone|fon|call|mobil|fax|card|visa|ip|host|server|mail|contact)\W{0,3}$")


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in EMAIL_NAME:
            start -= 1
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Certain personal data as (kind, start, end), by kind and then start."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def _features(text: str, start: int, end: int) -> list[int]:
    """Numbers of the features that hold for a candidate: its shape and the words before it."""
    span = text[start:end]
    digits = sum(c.isdigit() for c in span)
    at = "@" in span or "(at)" in span or "[at]" in span
    tests = (True, at, at and "." in span, not at and digits < 8, not at and 8 <= digits <= 12,
             not at and 13 <= digits <= 15, not at and 16 <= digits <= 19, digits > 19,
             not at and span.count(".") == 3, " " in span, "-" in span, "(" in span,
             CUE.search(text, max(0, start - 16), start) is not None)
    return [i for i, holds in enumerate(tests) if holds]


N_FEATURES = 13


def _key(span: str, secret: bytes) -> str:
    """A keyed hash of what other forms of the same data share: the name before an at sign, or the last eight digits."""
    name = re.split(r" ?(?:@|\(at\)|\[at\])", span)
    shared = name[0].lower() if len(name) > 1 else re.sub(r"[^0-9]", "", span)[-8:]
    return hashlib.blake2b(shared.encode(), key=secret, digest_size=12).hexdigest()


def candidates(text: str, secret: bytes = b"") -> list[dict]:
    """Strict spans, and looser ones that overlap none of them, in text order.

    Equal keys mark forms of the same data; without ``secret`` they tell nothing about it.
    """
    strict = strict_spans(text)
    taken = sorted((s, e) for _, s, e in strict)
    loose, i = [], 0
    found = [m.span() for m in NUMBER.finditer(text) if sum(c.isdigit() for c in m[0]) >= 7]
    if "@" in text or "(at)" in text or "[at]" in text:
        found += [m.span() for m in MARKED_AT.finditer(text)]
    for start, end in sorted(found):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if (i == len(taken) or taken[i][0] >= end) and not (loose and loose[-1][2] > start):
            loose.append(("none", start, end))
    return [{"kind": LABELS.index(k), "start": s, "end": e, "key": _key(text[s:e], secret), "features": _features(text, s, e)}
            for k, s, e in sorted(strict + loose, key=lambda x: x[1:])]


def links(keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours, and pairs of each candidate with the next of the same key."""
    last: dict[str, int] = {}
    skip = []
    for i, key in enumerate(keys):
        if key in last:
            skip.append((last[key], i))
        last[key] = i
    chain = [(i, i + 1) for i in range(len(keys) - 1)]
    return np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2)


# Taken as seen before any text: so many pairs of mentions with equal keys agree in their label for each that does not.
AGREEING_PAIRS = 13.0


class SkipChainField:
    """Weights of the random field: unary by feature, pairwise for neighbours and for equal keys."""

    def __init__(self, unary: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.unary, self.chain, self.skip = unary, chain, skip

    @classmethod
    def fit(cls, docs: Sequence[Sequence[dict]], steps: int = 300, rate: float = 0.5,
            decay: float = 1e-3) -> "SkipChainField":
        """Maximise the pseudo-likelihood of the strict labels.

        Loose candidates that share a key with a strict span are of unknown
        label and left out, so the field learns to agree, not to differ. How
        much equal keys bind is learned from how often strict spans with equal
        keys agree.
        """
        n = len(LABELS)
        size = N_FEATURES + 2 * n
        rows, labels = [np.zeros(size)], [0]
        agree, differ = AGREEING_PAIRS, 1.0
        for doc in docs:
            kinds = [c["kind"] for c in doc]
            certain = {c["key"] for c in doc if c["kind"]}
            repeated = [(kinds[a], kinds[b]) for a, b in links([c["key"] for c in doc])[1] if kinds[a] and kinds[b]]
            agree += sum(a == b for a, b in repeated)
            differ += sum(a != b for a, b in repeated)
            known = [bool(c["kind"]) or c["key"] not in certain for c in doc]
            x = np.zeros((len(doc), size))
            for i, c in enumerate(doc):
                x[i, c["features"]] = 1
            for offset, pairs in zip((N_FEATURES, N_FEATURES + n), links([c["key"] for c in doc])):
                for a, b in pairs:
                    if known[a] and known[b]:
                        x[a, offset + kinds[b]] += 1
                        x[b, offset + kinds[a]] += 1
            rows += list(x[known])
            labels += [k for k, ok in zip(kinds, known) if ok]
        x, y = np.array(rows), np.eye(n)[labels]
        weights = np.zeros((size, n))
        for _ in range(steps):
            scores = x @ weights
            p = np.exp(scores - scores.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            weights += rate * (x.T @ (y - p) / len(x) - decay * weights)
        chain = weights[N_FEATURES:N_FEATURES + n]
        # Potentials of a pair don't depend on its direction. A pair can differ in n - 1 ways, but agree in one.
        binding = max(0.0, np.log(agree / differ * (n - 1)))
        return cls(weights[:N_FEATURES], (chain + chain.T) / 2, binding * np.eye(n))

    def label(self, doc: Sequence[dict], rounds: int = 30, damping: float = 0.3,
              certainty: float = 0.9) -> list[int]:
        """Labels by loopy belief propagation; strict ones are fixed, others need ``certainty``."""
        kinds = np.array([c["kind"] for c in doc])
        local = np.array([self.unary[c["features"]].sum(0) for c in doc])
        local[kinds > 0] = -50.0
        local[kinds > 0, kinds[kinds > 0]] = 0.0
        chain, skip = links([c["key"] for c in doc])
        pairs = np.concatenate([chain, skip])
        a, b = np.concatenate([pairs, pairs[:, ::-1]]).T
        potential = np.exp(np.concatenate([np.broadcast_to(self.chain, (len(chain), *self.chain.shape)),
                                           np.broadcast_to(self.skip, (len(skip), *self.skip.shape))]))
        potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
        reverse = np.roll(np.arange(len(a)), len(pairs))
        messages = np.zeros((len(a), len(LABELS)))

        def beliefs() -> np.ndarray:
            total = local.copy()
            np.add.at(total, b, messages)
            return total

        for _ in range(rounds if len(a) else 0):
            sent = beliefs()[a] - messages[reverse]
            sent = np.exp(sent - sent.max(1, keepdims=True))
            fresh = np.log(np.einsum("ei,eij->ej", sent, potential) + 1e-300)
            fresh -= fresh.max(1, keepdims=True)
            change = np.abs(fresh - messages).max()
            messages = damping * messages + (1 - damping) * fresh
            if change < 1e-3:
                break
        total = beliefs()
        p = np.exp(total - total.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        best = p.argmax(1)
        return [int(k) if k else int(y) if p[i, y] >= certainty else 0 for i, (k, y) in enumerate(zip(kinds, best))]


CANDIDATES = "array<struct<kind:int,start:int,end:int,key:string,features:array<int>>>"


def _span_list(spans: Sequence[tuple[int, int, int]]) -> str:
    return ",".join(f"{LABELS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       max_sample: int = 5000) -> DataFrame:
    """Per row of ``docs``: counts of strict spans by kind, their SHA-256, and all spans.

    Spans are written kind:start:end in code points, by kind and then start,
    joined by commas. Null and empty texts have none. What is stored in between
    holds places and keyed hashes, no personal data. The field is trained on
    at most ``max_sample`` documents with candidates, picked by the hash of
    their id, using the first 200 candidates of each.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    secret = secrets.token_bytes(32)  # only the tasks know it, so stored keys can't be guessed

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                     ("key", pa.string()), ("features", pa.list_(pa.int32()))]))
        for batch in batches:
            found = [candidates(t.as_py(), secret) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, struct)], names=["id", "found"])

    found = saved(texts.mapInArrow(collect, f"id {kind}, found {CANDIDATES}"), "personal-data-candidates")
    some = found.where(F.size("found") > 0)
    # Only about as many rows as wanted pass this limit, so the driver does not get that many from every task.
    reach = min(1.0, 1.2 * max_sample / max(some.count(), 1))
    sample = (some.where(F.xxhash64("id") <= min(2**63 - 1, int(-2**63 + reach * 2**64))).select("id", F.slice("found", 1, 200).alias("found"))
              .orderBy(F.xxhash64("id"), "id").limit(max_sample).collect())
    field = SkipChainField.fit([[c.asDict() for c in r["found"]] for r in sample])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc in batch.column(1).to_pylist():
                kinds = [c["kind"] for c in doc]
                labels = kinds if all(kinds) else field.label(doc)
                strict = [(c["kind"], c["start"], c["end"]) for c in doc if c["kind"]]
                every = [(y, c["start"], c["end"]) for y, c in zip(labels, doc) if y]
                digest = hashlib.sha256(_span_list(strict).encode()).hexdigest()
                rows.append((*[kinds.count(k) for k in range(1, len(LABELS))], digest, _span_list(every)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.record_batch([batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:4]],
                                   *[pa.array(c, pa.string()) for c in columns[4:]]],
                                  names=["id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return (found.mapInArrow(label, f"id {kind}, " + ", ".join(f"n_{k} bigint" for k in KINDS)
                             + ", base_sha256 string, spans string").withColumnRenamed("id", id_col))
