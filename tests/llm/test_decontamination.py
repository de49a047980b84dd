"""Benchmark passages found in documents, against a search of every window."""

import random
import re

import pytest

from mercata.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, width):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - width, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + width]), set()).add(item)
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for window, of in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= of - {None}
        out.append((doc_id, len(w), len(hit), sorted(map(str, found))))
    return sorted(out, key=repr)


def leaks(spark, docs, items, width=10):
    docs = spark.createDataFrame([(*d, 1, "p") for d in docs], "doc_id long, text string, row int, pair string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in decontamination.find_leaks(docs, items, width).collect()), key=repr)


@pytest.mark.parametrize("width", [3, 10])
def test_equals_a_search_of_every_window(spark, width):
    rng = random.Random(width)
    text = lambda n: " ".join(rng.choice(["the", "of", "A", "É", "b2", "x-y", "run", "tide"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 4, 12, 30]))) for i in range(12)] + [(12, None), (13, " -- "), (None, text(12))]
    docs = [(i, text(rng.randrange(80)) + "\n" + (rng.choice(items)[1] or "") + "! " + text(9)) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "?!"), (None, items[3][1]), docs[0], docs[0], (63, "the " * 5000 + items[4][1])]
    items += [items[4], (99, items[4][1])]
    assert leaks(spark, docs, items, width) == expected(docs, items, width)


def test_empty_tables(spark):
    assert leaks(spark, [], [(1, "a b")]) == []
    assert leaks(spark, [(1, "a b")], []) == [(1, 2, 0, [])]


def test_a_window_does_not_match_across_other_words_or_parts_of_words(spark):
    docs = [(1, "one two three"), (2, "one x two three"), (3, "someone two three"), (4, "ONE, two; Three.")]
    assert [r[2] for r in leaks(spark, docs, [(1, "One two three")])] == [3, 0, 0, 3]
