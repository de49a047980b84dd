"""Quality rules: a learned decision list over text statistics.

Sequential covering learns the list from labelled documents: a rule grows by
the threshold condition that best separates poor documents from good ones, is
pruned on held-back rows, and the documents it covers leave before the next
rule is grown. The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.text import WHITE, let, whole, without, without_white, words

SYMBOLS = "#*$%&|<>"
FEATURES = {
    "mean_word_chars": lambda s: s.word_chars / s.n_words,
    "symbols_per_word": lambda s: s.n_symbols / s.n_words,
    "dup_line_share": lambda s: s.n_dup_lines / s.n_lines,
    "repeat_word_share": lambda s: s.n_repeat_words / s.n_words,
    "distinct_word_share": lambda s: s.n_distinct_words / s.n_words,
}


def repeated_words(tokens: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the text."""
    grams = F.when(F.size(tokens) < width, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(tokens) - width),
                    lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)])))

    def covered(starts: Column) -> Column:
        # Sorted windows overlap where they start less than ``width`` words apart.
        steps = F.transform(starts, lambda p, i: F.least(
            F.lit(width), p - F.coalesce(F.get(starts, i - 1), F.lit(-width))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated_starts(ordered: Column) -> Column:
        same = F.filter(ordered, lambda g, i: g.gram.eqNullSafe(F.get(ordered, i - 1).gram)
                        | g.gram.eqNullSafe(F.get(ordered, i + 1).gram))
        return F.sort_array(F.transform(same, lambda g: g.start))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("gram"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(ordered, repeated_starts), covered))

    return let(grams, count)


def text_stats(text: Column) -> Column:
    """A struct of counts over the whole text; zeros for a null or empty one."""
    text = whole(text)
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.ltrim(x, F.lit(WHITE))) > 0)

    def stats(tokens: Column, lines: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.length(without_white(text)).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(without(text, SYMBOLS))).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            repeated_words(tokens).cast("bigint").alias("n_repeat_words"),
            F.size(F.array_distinct(tokens)).cast("bigint").alias("n_distinct_words"),
            F.size(lines).cast("bigint").alias("n_lines"))

    return let(words(text), lambda tokens: let(lines, lambda x: stats(tokens, x)))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] > self.threshold) == self.above

    def column(self, stats: Column) -> Column:
        value = FEATURES[self.feature](stats)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, row: dict[str, float]) -> bool:
    return all(c.holds(row) for c in rule)


def _counts(rule: Rule, rows: list[tuple[dict, bool]]) -> tuple[int, int]:
    hit = [poor for row, poor in rows if _covers(rule, row)]
    return sum(hit), len(hit) - sum(hit)


def _best_condition(rows: list[tuple[dict, bool]]) -> tuple[float, Condition | None]:
    """The condition with the largest information gain for poor rows."""
    poor = sum(y for _, y in rows)
    before = math.log2(poor / len(rows))
    best: tuple[float, Condition | None] = (1e-9, None)
    for feature in FEATURES:
        ordered = sorted((row[feature], y) for row, y in rows)
        p = n = 0
        for (value, y), (following, _) in zip(ordered, ordered[1:]):
            p, n = p + y, n + (not y)
            if value == following:
                continue
            cut = (value + following) / 2
            for above, a, b in ((False, p, n), (True, poor - p, len(rows) - poor - n)):
                gain = a * (math.log2(a / (a + b)) - before) if a else 0.0
                if gain > best[0]:
                    best = (gain, Condition(feature, above, cut))
    return best


def learn_rules(rows: Sequence[tuple[dict[str, float], bool]], min_precision: float = 0.95,
                min_cover: int = 5, max_conditions: int = 4) -> list[Rule]:
    """Rules for poor rows, in order; each is a conjunction of thresholds.

    Every third row is held back to prune rules. Of a grown rule and its
    beginnings, the one that separates the held-back rows best stays, if it
    covers ``min_cover`` poor rows and its share of poor rows reaches
    ``min_precision``, also among the held-back ones. Where none does, the poor
    rows that the rule covers are set aside and learning goes on with the
    others. No rows, or rows of one kind, give no rules.
    """
    left, rules = list(rows), []
    while True:
        grow = [r for i, r in enumerate(left) if i % 3]
        held = left[::3]
        rule: Rule = ()
        covered = grow
        while len(rule) < max_conditions and 0 < sum(y for _, y in covered) < len(covered):
            _, condition = _best_condition(covered)
            if condition is None:
                break
            rule += (condition,)
            covered = [r for r in covered if condition.holds(r[0])]
        if not rule:
            return rules

        def worth(r: Rule) -> float:
            p, n = _counts(r, held)
            return (p - n) / (p + n) if p + n else -1.0

        def holds(r: Rule) -> bool:
            (p, n), (held_p, held_n) = _counts(r, left), _counts(r, held)
            return p >= min_cover and p >= min_precision * (p + n) and held_p >= min_precision * (held_p + held_n)

        beginnings = sorted((rule[:k] for k in range(1, len(rule) + 1)), key=worth, reverse=True)
        if found := next(filter(holds, beginnings), None):
            rules.append(found)
            left = [r for r in left if not _covers(found, r[0])]
        else:
            left = [r for r in left if not (r[1] and _covers(rule, r[0]))]


def rule_verdict(rules: Sequence[Rule], stats: Column) -> Column:
    """True for documents that no rule rejects, as one ordered conditional."""
    verdict = F.when(stats.n_words == 0, F.lit(False))
    for rule in rules:
        condition = rule[0].column(stats)
        for c in rule[1:]:
            condition = condition & c.column(stats)
        verdict = verdict.when(condition, F.lit(False))
    return verdict.otherwise(F.lit(True))


def base_failure(stats: Column) -> Column:
    """Fewer than 50 words, or more than half of the words repeated."""
    return (stats.n_words < 50) | (100 * stats.n_repeat_words > 50 * stats.n_words)


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, id_col: str = "doc_id",
              text_col: str = "text", label_col: str = "quality") -> list[Rule]:
    """Learn the list from at most ``max_labelled`` labelled documents, picked by id hash.

    A label of 0 marks a poor document; repeated labels of one id count as
    poor if any is. Null labels and documents without words are left out.
    """
    tag = F.xxhash64("id")
    sample = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
              .agg(F.min(label_col).alias("label")).orderBy(tag, "id").limit(max_labelled))
    # The sample has a fixed bound on its rows, so its broadcast has one on its size.
    stats = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .where(without_white(whole("text")) != "").join(F.broadcast(sample), "id")
             .select("id", "label", text_stats(F.col("text")).alias("stats")))
    rows = (stats.select(tag.alias("tag"), (F.col("label") == 0).alias("poor"),
                         *[f(F.col("stats")).alias(n) for n, f in FEATURES.items()])
            .orderBy("tag", "poor", *FEATURES).limit(max_labelled).collect())
    return learn_rules([({n: r[n] for n in FEATURES}, r["poor"]) for r in rows])


def quality_decisions(docs: DataFrame, rules: Sequence[Rule], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its statistics, whether the base checks fail, and the verdict."""
    stats = F.col("stats")
    return (docs.select(F.col(id_col), text_stats(F.col(text_col)).alias("stats"))
            .select(id_col, "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                    "stats.n_repeat_words", base_failure(stats).alias("base_failed"),
                    (~base_failure(stats) & rule_verdict(rules, stats)).alias("kept")))


def keep_good(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base checks and the rules, columns unchanged."""
    return docs.where(let(text_stats(F.col(text_col)),
                          lambda s: ~base_failure(s) & rule_verdict(rules, s)))
