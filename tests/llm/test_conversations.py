"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import collections
import hashlib
import heapq
import random

import pytest

from mercata.llm import conversations

ROLES = {"u": "user", "a": "assistant"}
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}


def expected(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit) and the repaired turns of one conversation."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:  # the cheapest way first, the least audit among equals
        cost, audit, i, last, out = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            break
        want = NEXT[last]
        heapq.heappush(queue, (cost + 5, audit + "I", i, want, out + ((ROLES[want], ""),)))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, out))
            if faults[i] in "-t":
                more = cost + 5 * (faults[i] == "t")
                if role[:1] == want or role[:1] == "s" and not last:
                    heapq.heappush(queue, (more, audit + "K", i + 1, role[0], out + ((role, text),)))
                heapq.heappush(queue, (more + 1, audit + "R", i + 1, want, out + ((ROLES[want], text),)))
    numbers = {t for t, _, _ in turns if t is not None}
    n = collections.Counter(faults)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") or not (a[1] and b[1]) for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, n["b"], n["d"], n["t"], illegal, cost, audit), list(out)


def check(spark, talks):
    rows = [(c, *t, 0, "x") for c, turns in talks.items() for t in turns]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv int, digest string")
    audits = conversations.audit_conversations(df)
    want = {c: expected(turns) for c, turns in talks.items()}
    assert {r[0]: tuple(r)[1:] for r in audits.collect()} == {c: report for c, (report, _) in want.items()}
    repaired = collections.defaultdict(dict)
    for c, place, role, text in conversations.repaired_turns(df, audits).collect():
        repaired[c][place] = (role, text)
    assert {c: [t[i] for i in range(len(t))] for c, t in repaired.items()} == {c: out for c, (_, out) in want.items() if out}
    digests = {c: hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest() for c, (_, out) in want.items()}
    assert dict(map(tuple, conversations.repaired_digests(df, audits).collect())) == digests


def talk(rng, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No?", "cut o", "", " \n", None, "Fine!", "é."]
    return [(rng.choice([i, i, i, i + 1, None]), rng.choice(roles[:rng.choice([2, 4, 8])]), rng.choice(texts) if rng.random() < .4
             else f"Answer {i}.") for i in range(n)]


def test_equals_a_search_over_all_edits(spark):
    rng = random.Random(3)
    check(spark, {c: talk(rng, rng.randrange(1, 12)) for c in range(300)} | {None: talk(rng, 5)})


def test_long_conversations_are_aligned_in_pieces(spark):
    rng = random.Random(4)
    check(spark, {c: talk(rng, n) for c, n in enumerate((63, 64, 65, 128, 129, 700))})


def test_a_sound_conversation_is_kept_and_an_empty_table_gives_nothing(spark):
    sound = [(0, "system", "Be brief."), (1, "user", "Hello?"), (2, "assistant", "Hello.")]
    assert expected(sound)[0] == (0, 0, 0, 0, 0, 0, "KKK")
    check(spark, {1: sound, 2: [(0, "user", "x" * 300_000 + ".")]})
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.audit_conversations(empty).count() == 0


@pytest.mark.parametrize("turns, roles, limit, want", [
    ("-u-a", "ua", 9, (0, "KK")), ("-a", "ua", 9, (5, "IK")), ("-u-u-a", "ua", 9, (2, "DKK")),
    ("-a", "ua", 4, None), ("-u", "su", 9, None), ("bu", "", 2, (2, "D"))])
def test_alignment(turns, roles, limit, want):
    assert conversations.align(turns, roles, limit) == want
