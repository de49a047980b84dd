"""Corpus operators against brute-force versions on small documents."""

import collections
import hashlib
import math
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.llm import exact_dedup, katz, line_dedup, mixing, near_dedup, packing, personal_data, quality_rules, token_counts
from mercata.llm.hashing import shingle_set, word_hashes


def texts(df):
    return [(r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_exact_duplicates(odd_docs):
    groups = collections.defaultdict(list)
    for doc_id, text in texts(odd_docs):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id is None, doc_id))
    want = collections.Counter((i, min(g)[2], len(g), hashlib.sha256(n.encode()).hexdigest())
                               for n, g in groups.items() for _, _, i in g)
    got = exact_dedup.exact_duplicates(odd_docs).collect()
    assert collections.Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)
    assert exact_dedup.exact_duplicates(odd_docs.limit(0)).count() == 0


def test_only_texts_with_many_copies_are_split(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 400, id div 2, -1L) AS tag")
    pieces = collections.defaultdict(set)
    for r in exact_dedup.in_pieces(rows, 100, 8).collect():
        pieces[r["tag"]].add(r["piece"])
    assert pieces.pop(-1) == set(range(6)) and len(pieces) == 200 and all(p == {0} for p in pieces.values())


def test_text_statistics(odd_docs):
    docs = odd_docs.unionByName(odd_docs.sparkSession.createDataFrame(
        [(20, "a b c d a b c e b c e #$\n\nx y\nx y\n x y", "a", 0, "n", True)], odd_docs.schema))
    for row, (_, text) in zip(quality_rules.quality_decisions(docs, []).collect(), texts(docs)):
        w = words(text)
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if seen[g] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert tuple(row)[1:6] == (len(w), sum(map(len, w)), sum(text.count(s) for s in "#*$%&|<>"),
                                   len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_rules_separate_poor_documents_and_need_labels():
    draw = random.Random(1)
    rows = [({f: draw.random() for f in quality_rules.FEATURES}, False) for _ in range(600)]
    for row, _ in rows[:200]:
        row["symbols_per_word"] += 2
    rows = [(r, r["symbols_per_word"] > 1.5) for r, _ in rows]
    draw.shuffle(rows)
    rules = quality_rules.learn_rules(rows[:400])
    verdict = [any(all(c.holds(r) for c in rule) for rule in rules) for r, _ in rows[400:]]
    assert np.mean([v == y for v, (_, y) in zip(verdict, rows[400:])]) > 0.97
    assert quality_rules.learn_rules([]) == [] and quality_rules.learn_rules([(rows[0][0], False)] * 9) == []


def test_boilerplate_lines_keep_one_copy(spark, odd_docs):
    shared = "accept all cookies to read on"
    docs = spark.createDataFrame([(i, f"{shared}\nonly document {i} has this line\nok", f"s{i % 6}") for i in range(12)]
                                 + [(90, None, "s1"), (91, "", None)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(docs, removed_col="gone").collect()}
    assert len(got) == 14 and got[0]["text"].startswith(shared) and got[90]["text"] is None
    assert all(got[i]["text"] == f"only document {i} has this line" and got[i]["gone"] == 2 for i in range(1, 12))
    same = line_dedup.remove_boilerplate(odd_docs)
    assert same.columns == odd_docs.columns and same.exceptAll(odd_docs).isEmpty() and same.count() == odd_docs.count()


def test_short_lines_count_by_their_sites(spark):
    docs = spark.createDataFrame([(i, f"All rights reserved.\n\n \t\nMenu\n{'Rare' if i < 3 else i}", f"s{i}") for i in range(8)],
                                 "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(docs).collect()}
    assert got == {0: "All rights reserved.\n\n \t\nMenu\nRare"} | {i: f"\n \t\n{'Rare' if i < 3 else i}" for i in range(1, 8)}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_rules_hold_on_labels_that_they_were_not_learned_from(spark, data_root, folder):
    docs, labels = (spark.read.parquet(f"{data_root}/{folder}/{name}.parquet") for name in ("documents", "labels"))
    rules = quality_rules.fit_rules(docs, labels.where("doc_id % 2 = 0"))
    judged = (quality_rules.quality_decisions(docs, rules).where("not base_failed")
              .join(labels.where("doc_id % 2 = 1 and quality is not null"), "doc_id"))
    poor, dropped, both = judged.selectExpr("count_if(quality = 0)", "count_if(not kept)", "count_if(quality = 0 and not kept)").first()
    assert both >= 0.9 * dropped and both >= 0.9 * poor > 0


def test_learning_goes_on_after_a_weak_rule():
    rng = random.Random(5)
    row = lambda **own: {f: rng.random() for f in quality_rules.FEATURES} | own
    # A large mixed region that no threshold separates, and a small one that is all poor.
    rows = [(row(symbols_per_word=5 + rng.random()), rng.random() < .8) for _ in range(300)]
    rows += [(row(mean_word_chars=9 + rng.random()), True) for _ in range(60)] + [(row(), False) for _ in range(600)]
    rng.shuffle(rows)
    rules = quality_rules.learn_rules(rows)
    covered = lambda r: any(all(c.holds(r) for c in rule) for rule in rules)
    assert all(covered(r) for r, _ in rows if r["mean_word_chars"] > 9)
    hit = [poor for r, poor in rows if covered(r)]
    assert sum(hit) >= 0.95 * len(hit)


def test_near_duplicates(spark, odd_docs):
    got = near_dedup.near_duplicates(odd_docs).collect()
    of = {r["doc_id"]: r for r in got}
    assert [of[i]["component_id"] for i in (1, 2, 3, 4, 5, 7, 8)] == [1, 1, 1, 4, 5, 7, 8]
    sizes = {i: len({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}) if (w := words(t.lower())) else 0
             for i, t in texts(odd_docs)}
    assert {i: r["n_shingles"] for i, r in of.items()} == sizes
    kept = near_dedup.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect() if r["text"]) == [0, 1, 6, 7, 8, 9, 10]


def test_different_texts_stay_though_they_share_an_id_or_have_none(spark):
    text = lambda k: " ".join(f"{k}{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text("a")), (None, text("b")), (None, text("b") + "\n"), (5, text("c")), (5, text("d")),
                                  (6, text("d"))], "doc_id long, text string")
    kept = near_dedup.keep_one(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"].strip()) for r in kept) == [
        (0, text("a")), (0, text("b")), (5, text("c")), (5, text("d"))]


def test_edited_copies_link_through_their_source(spark):
    draw = random.Random(3)
    base = [f"w{draw.randrange(5000)}" for _ in range(300)]
    copies = []
    for _ in range(150):
        words_ = list(base)
        for at in draw.sample(range(300), 4):
            words_[at] = f"edit{draw.randrange(10**6)}"
        copies.append(" ".join(words_))
    rows = list(enumerate([" ".join(base), *copies, *(" ".join(f"q{draw.randrange(9999)}" for _ in range(80)) for _ in range(40))]))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), crowded=32).collect()
    assert all(r["component_id"] == (0 if r["doc_id"] <= 150 else r["doc_id"]) for r in got)


def test_texts_from_one_template_link_where_they_share_more(spark):
    # Made-up texts: all share a template but stay below the threshold, except for planted pairs.
    draw = random.Random(4)
    template = [f"t{i}" for i in range(180)]
    own = lambda n: [f"own{draw.randrange(10**9)}" for _ in range(n)]
    rows = []
    for i in range(300):
        first = own(20)
        rows += [(2 * i, " ".join(template + first + own(6))), (2 * i + 1, " ".join(template + first + own(6)))]
    sets = [set(shingle_set(t).tolist()) for _, t in rows]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(sets[0], sets[1]) > 0.9 > alike(sets[0], sets[2])
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=90, crowded=32).collect()
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in got)


def test_word_hashes_do_not_depend_on_the_block():
    long = " ".join(f"Word{i}" for i in range(60_000))
    assert len(set(word_hashes(long).tolist())) == 60_000
    assert (word_hashes(long)[-3:] == word_hashes("word59997\tWORD59998\nword59999")).all()
    assert len(shingle_set("")) == 0 and len(shingle_set("one two")) == 1


def test_token_counts_and_packing(odd_docs, tokenizers, spark):
    special = spark.createDataFrame([(30, "a  <|endoftext|>  b   c", "a", 0, "n", True)], odd_docs.schema)
    docs = odd_docs.where("doc_id is null or doc_id != 10").unionByName(special)
    bytes_ = token_counts.load_tokenizer(open(f"{tokenizers}/byte_bpe_50k.json", encoding="utf-8").read())
    want = [(i, len(t.encode()), len(bytes_.encode(t, add_special_tokens=False))) for i, t in texts(docs)]
    got = token_counts.count_tokens(docs, f"{tokenizers}/byte_bpe_50k.json").collect()
    assert [tuple(r)[:3] for r in got] == want

    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), f"{tokenizers}/word_bpe_49k.json", window=64, min_piece=8).collect()
    tokenizer = token_counts.load_tokenizer(open(f"{tokenizers}/word_bpe_49k.json", encoding="utf-8").read())
    for doc_id, text in texts(docs):
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 1], 0
        for p in sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"]):
            own = ids[at:at + p["length"]]
            assert (p["start"], p["doc_tokens"]) == (at, len(ids)) and p["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(own)}I", *own))
            at += p["length"]
        assert at == len(ids)
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64 and ends[-1].bit_count() == 1


def test_sequences_mix_sources_of_a_table_stored_by_source(spark, tokenizers):
    docs = spark.range(0, 4000, 1, 4).selectExpr("id AS doc_id", "repeat('the word ', 20) AS text", "concat('s', id div 1000) AS source")
    pieces = packing.pack(docs, f"{tokenizers}/word_bpe_49k.json", window=512, min_piece=8, buffered=2000).collect()
    sources = collections.defaultdict(set)
    for p in pieces:
        sources[p["sequence_id"]].add(p["doc_id"] // 1000)
    assert sum(p["length"] for p in pieces) == 4000 * 41
    assert np.mean([len(s) >= 3 for s in sources.values()]) > 0.9


def test_pieces_keep_the_tokenizer_count_at_odd_separators(tokenizers):
    tokenizer = token_counts.load_tokenizer(open(f"{tokenizers}/byte_bpe_50k.json", encoding="utf-8").read())
    lengths = token_counts.PieceLengths({}, tokenizer)
    parts = [" ", "  ", "\t", "\n", "\r", "\x1c", "\x1f", "\x85", "\xa0", "\u3000", "\u200b", "a", "Word", "'s", "12", "!"]
    draw = random.Random(3)
    for text in ("".join(draw.choices(parts, k=10)) for _ in range(2000)):
        assert sum(map(lengths.__getitem__, token_counts.PIECES.findall(text))) == len(
            tokenizer.encode(text, add_special_tokens=False)), repr(text)


def test_queues_serve_sources_in_proportion():
    queues = packing.SourceQueues({"a": 0.5, "b": 0.3, None: 0.2}, 100, 10)
    for i in range(300):
        for s in ("a", "b", None):
            queues.add(s, (s, 40), bytes(4 * 40))
    served = collections.Counter()
    for _ in range(60):
        for source, _, _, n, _, _ in queues.fill(100):
            served[source] += n
        assert all(abs(served[s] - share * served.total()) < 100 for s, share in queues.shares.items())


def test_strict_and_linked_personal_data(spark):
    # Made-up contact data and card numbers for the test.
    text = "Mail a.b+c@ex-1.example.org, call +1 (555) 010-9999 or 1 555 010-9999. Card 4111 1111 1111 1111, host 10.0.0.256 10.0.0.25."
    spans = personal_data.strict_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "a.b+c@ex-1.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 50_000 + "@"), (5, "nothing to find here, 12 of 30")],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [got[1][f"n_{k}"] for k in personal_data.KINDS] == [1, 1, 1, 1]
    assert f"phone:{text.index('1 555')}" in got[1]["spans"]  # labelled through the number it repeats
    assert all(got[i]["spans"] == "" for i in (2, 3, 4, 5))


def test_scores_are_normalised_and_better_than_unigrams(spark, odd_docs):
    draw = random.Random(2)
    rows = [(i, " ".join(w for _ in range(40) for w in draw.choice(["the cat sat", "a dog ran", "the dog sat"]).split())) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = katz.score_texts(docs, F.col("doc_id") < 50).collect()
    held = [r for r in got if not r["trained"]]
    assert len(held) == 10 and sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)
    counts = collections.Counter(w for i, t in rows if i < 50 for w in [*t.split(), None])
    total = counts.total()
    for r in held[:3]:
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*rows[r["doc_id"]][1].split(), None])
        assert r["base_score"] == pytest.approx(want) and r["train_tokens"] == total
    odd = katz.score_texts(odd_docs, F.col("doc_id") < 5).collect()
    assert len(odd) == odd_docs.count() and all(math.isfinite(r["score"]) for r in odd)


def test_every_word_has_its_own_pairs(spark):
    # Made-up words: 70,000 that occur once or twice, each in a fixed order, so that what follows a word is known.
    names = [f"w{i}" for i in range(70_000)]
    rows = [(i, " ".join(names[i * 1000:(i + 1) * 1000])) for i in range(70)]
    rows += [(100 + i, " ".join(names[i * 1500:i * 1500 + 1000])) for i in range(30)]
    held = [(200, " ".join(names[69_000:69_050])), (201, " ".join(reversed(names[69_000:69_050]))), (202, "w5 new w69999"), (203, None)]
    docs = spark.createDataFrame(rows + held, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["score"] for r in katz.score_texts(docs, F.col("doc_id") < 200).collect()}

    def pairs_of(text):
        tokens = ["<start>", *(text or "").split(), "<end>"]
        return list(zip(tokens, tokens[1:]))

    pairs = collections.Counter(p for _, text in rows for p in pairs_of(text))
    words = collections.Counter(w for _, text in rows for _, w in pairs_of(text))
    ratios = katz.discounts(collections.Counter(pairs.values()))
    total = words.total()
    share = lambda w: max(words[w], 1) / (total + 1)
    after = collections.defaultdict(list)
    for (context, w), n in pairs.items():
        after[context].append((n, n * ratios[n - 1] if n <= len(ratios) else n, share(w)))

    def logp(context, w):
        if context not in after:
            return math.log10(share(w))
        n, kept, seen = map(sum, zip(*after[context]))
        base = n + 1 if kept > n - 1e-6 else n
        if (count := pairs[context, w]):
            return math.log10((count * ratios[count - 1] if count <= len(ratios) else count) / base)
        return math.log10((1 - kept / base) / (1 - seen) * share(w))

    for i, text in held + rows[:2] + rows[-2:]:
        assert got[i] == pytest.approx(sum(logp(*p) for p in pairs_of(text)), rel=1e-6)


def test_pair_probabilities_sum_to_one(spark):
    pairs = spark.createDataFrame([(3, 3, 1), (3, 4, 2), (3, 5, 9), (4, 3, 50), (5, 3, 1), (5, 4, 1), (5, 5, 1), (5, 6, 7)],
                                  "context int, word int, n long")
    share = {3: 0.4, 4: 0.3, 5: 0.2, 6: 0.1}
    table = katz.pair_model(pairs, spark.createDataFrame(list(share.items()), "word int, share double"),
                            katz.discounts({1: 4, 2: 1, 7: 1})).collect()
    model = {(r["context"], r["word"]): 10 ** r["logp"] for r in table}
    for context in (3, 4, 5):
        assert sum(model.get((context, w), model[context, katz.BACKOFF] * share[w]) for w in share) == pytest.approx(1)


def test_targets_and_flow():
    targets = mixing.capped_targets({"a": 100, "b": 10, None: 100})
    assert targets == {"a": 45.0, "b": 30.0, None: 135.0}
    ab, b = frozenset("ab"), frozenset("b")
    flow = mixing.route({ab: 100, b: 50}, {"a": 90, "b": 60})
    assert flow[ab, "a"] == 90 and flow[ab, "b"] + flow[b, "b"] == 60
    assert flow[ab, "a"] + flow[ab, "b"] <= 100  # nothing is repeated while fresh words are left


def test_mix_meets_targets(odd_docs):
    got = mixing.mix_sources(odd_docs).collect()
    assert len(got) == odd_docs.count() and sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(odd_docs).collect()))
    taken = collections.Counter()
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert mixing.repeat_documents(odd_docs).columns == odd_docs.columns


def test_mix_does_not_depend_on_the_shuffle_width(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "repeat('w ', int(id % 17 + 1)) AS text", "concat('s', id % 3) AS source")
    before, got = spark.conf.get("spark.sql.shuffle.partitions"), []
    for width in ("3", "40"):
        spark.conf.set("spark.sql.shuffle.partitions", width)
        got.append(sorted(mixing.mix_sources(docs).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got[0] == got[1]
