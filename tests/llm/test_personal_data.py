"""The random field against labelled texts, with and without links between repeated mentions."""

import random

import numpy as np

from mercata.llm.personal_data import LABELS, SkipChainField, candidates


def labelled_text(draw):
    """A made-up text with contact data and order numbers, and the (start, end) of every mention of contact data."""
    text, spans = "", set()

    def add(part, personal=False):
        nonlocal text
        if personal:
            spans.add((len(text), len(text) + len(part)))
        text += part + " " + " ".join(draw.choices(["then", "we", "spoke", "about", "it", "again"], k=draw.randint(2, 6))) + " "

    number = "".join(draw.choices("123456789", k=8))
    name = "".join(draw.choices("abcdefgh", k=7))
    add("+4930" + number, True)
    add(f"{name}@mail.example", True)
    others = [("+4930" + number, True), ("030 " + number, True), (f"{name} (at) mail (dot) example", True), *[
        ("".join(draw.choices("123456789", k=draw.choice([8, 11]))), False) for _ in range(3)]]
    draw.shuffle(others)
    for part, personal in others:
        add(part, personal)
    return text, spans


def test_links_between_repeated_mentions_raise_recall():
    draw = random.Random(5)
    train = [candidates(labelled_text(draw)[0]) for _ in range(200)]
    field = SkipChainField.fit(train)
    unlinked = SkipChainField(field.unary, field.chain, np.zeros_like(field.skip))
    tests = [labelled_text(draw) for _ in range(200)]

    def quality(model):
        right = found = wanted = 0
        for text, spans in tests:
            doc = candidates(text)
            got = {(c["start"], c["end"]) for c, y in zip(doc, model.label(doc)) if y}
            right, found, wanted = right + len(got & spans), found + len(got), wanted + len(spans)
        return right / found, right / wanted

    precision, recall = quality(field)
    assert precision > 0.97 and recall > 0.95, (precision, recall)
    assert quality(unlinked)[1] < 0.65, quality(unlinked)


def test_binding_follows_the_texts():
    same = lambda *kinds: [{"kind": LABELS.index(k), "start": 9 * i, "end": 9 * i + 8, "key": "k", "features": [0]}
                           for i, k in enumerate(kinds)]
    binding = lambda docs: SkipChainField.fit(docs).skip[1, 1]
    assert binding([same("phone", "phone")] * 50) > binding([]) > binding([same("phone", "card")] * 50)


def test_keys_hide_what_they_stand_for():
    # Made-up numbers for the test.
    keys = lambda secret: [c["key"] for c in candidates("+1 555 0109999 and 1 555 0109999", secret)]
    assert len(set(keys(b"a"))) == 1 and set(keys(b"a")).isdisjoint(keys(b"b")) and "0109999" not in keys(b"a")[0]
