"""Readable quality rules, learnt from labelled statistics.

Every text is described by a few statistics. Rules are then found one after
another (sequential covering): a rule grows by the threshold that best
separates the bad documents still uncovered, up to a few thresholds, and is
pruned on documents set aside. If it proves imprecise there, a rule that starts
from the next best statistic is tried. The rules form an ordered list, which
becomes one conditional expression. Spark does all counting; only a few hundred
counts reach the driver for each threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.runs import covered, joined_hash, with_runs
from cropsignal.llm.stored import stored

WINDOW = 8
#: Thresholds are tried between documents at these shares of the bad and of the others: even
#: steps, halved again and again towards both ends, where rare kinds of junk lie.
STEPS = 40
_TAILS = [1 / STEPS / 2 ** k for k in range(1, 15)]
SHARES = sorted([i / STEPS for i in range(STEPS + 1)] + _TAILS + [1 - x for x in _TAILS])
CONDITIONS = 3
RULES = 8
#: Share of bad documents that a rule must reach among those set aside, and how many it must find.
PRECISION = 0.9
LEAST_FOUND = 5

_SPACE = r"[\x20\x09-\x0D]+"
#: Statistics that rules may test; all are shares or means, so that text length alone decides little.
TESTED = ("symbol_share", "capital_share", "repeat_share", "echo_share", "mean_word", "dup_line_share")


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and shares of every row's whole text; a null text has no words.

    Words are runs outside white space. ``n_symbols`` counts ``# * $ % & | < >``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words within windows of eight that occur more than once.
    Shares of nothing are 0; ``echo_share`` is that of words equal to the next. Other columns are ignored.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    df = docs.select(F.col(doc_id).alias("doc_id"), words.alias("words"), lines.alias("lines"))
    df = df.select("doc_id", F.array_join("words", "").alias("letters"),
                   F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
                   F.size("lines").alias("n_lines"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"))
    df = with_runs(df, "codes", WINDOW, joined_hash, "runs")
    df = df.withColumn("runs", F.slice("runs", 1, F.greatest(F.lit(0), F.size("codes") - (WINDOW - 1))))
    placed = F.array_sort(F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    df = df.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    again = F.filter("placed", lambda x, i: F.coalesce(F.get("placed", i - 1).run == x.run, F.lit(False))
                     | F.coalesce(F.get("placed", i + 1).run == x.run, F.lit(False)))
    df = df.withColumn("again", F.array_sort(F.transform(
        again, lambda x: F.struct(x.at.alias("at"), F.lit(WINDOW).alias("span")))))
    echoes = F.zip_with("codes", F.slice("codes", 2, F.greatest(F.size("codes") - 1, F.lit(0))), lambda x, y: x == y)
    only = lambda kept: F.length(F.regexp_replace("letters", kept, ""))
    df = df.select(
        "doc_id", F.size("codes").cast("bigint").alias("n_words"), F.length("letters").cast("bigint").alias("word_chars"),
        only(r"[^#*$%&|<>]+").cast("bigint").alias("n_symbols"), F.col("n_dup_lines").cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered("again"), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        only(r"[^\p{Lu}]+").alias("n_capitals"), F.size(F.filter(echoes, lambda x: x)).alias("n_echoes"), "n_lines")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_capitals", "word_chars").alias("capital_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"), share("n_echoes", "n_words").alias("echo_share"),
        share("word_chars", "n_words").alias("mean_word"), share("n_dup_lines", "n_lines").alias("dup_line_share"))


@dataclass(frozen=True)
class Condition:
    """``name`` above or not above a threshold."""

    name: str
    above: bool
    threshold: float

    def test(self) -> Column:
        value = F.col(self.name)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass
class DecisionList:
    """Rules in order; a document is rejected by the first that holds."""

    rules: list[tuple[Condition, ...]] = field(default_factory=list)

    def verdict(self) -> Column:
        """The text of the first rule that holds, or null."""
        found = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            found = F.when(_all(rule), F.lit(" and ".join(map(str, rule)))).otherwise(found)
        return found


def _all(rule: tuple[Condition, ...]) -> Column:
    test = F.lit(True)
    for condition in rule:
        test = test & condition.test()
    return test


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Values that lie between the bad and the other ``rows`` or among them; none if either are missing."""
    cuts = rows.groupBy("bad").agg(*[F.percentile_approx(n, SHARES, 10_000).alias(n) for n in TESTED]).collect()
    if len(cuts) < 2:
        return {}
    # Halfway between neighbours, so that rules keep their distance from either side.
    return {n: [(a + b) / 2 for a, b in pairwise(sorted({x for r in cuts for x in r[n]}))] for n in TESTED}


def _best(rows: DataFrame) -> list[Condition]:
    """The threshold with the greatest information gain for the bad among ``rows``, for each
    statistic and side, best first."""
    steps = _thresholds(rows)
    if not any(steps.values()):
        return []
    # The place of a value among the sorted thresholds is the number of thresholds below it.
    place = lambda n: F.array_position(
        F.sort_array(F.array_append(F.lit(steps[n]).cast("array<double>"), F.col(n))), F.col(n)) - 1
    bins = F.array(*[F.struct(F.lit(n).alias("name"), place(n).alias("bin")) for n in TESTED if steps[n]])
    counts = (rows.select("bad", F.inline(bins)).groupBy("name", "bin")
              .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect())
    best: dict[tuple[str, bool], tuple[float, Condition]] = {}
    for name in TESTED:
        own = {r.bin: (r.bad, r.n) for r in counts if r.name == name}
        bad, n = (sum(x[k] for x in own.values()) for k in (0, 1))
        low_bad = low_n = 0
        for i, threshold in enumerate(steps[name]):
            low_bad, low_n = low_bad + own.get(i, (0, 0))[0], low_n + own.get(i, (0, 0))[1]
            for above, b, m in ((False, low_bad, low_n), (True, bad - low_bad, n - low_n)):
                if b:
                    gain = b * (math.log2(b / m) - math.log2(bad / n))
                    if gain > max(1e-9, best.get((name, above), (0.0,))[0]):
                        best[name, above] = gain, Condition(name, above, threshold)
    return [c for _, c in sorted(best.values(), key=lambda x: -x[0])]


def _pruned(rule: tuple[Condition, ...], rows: DataFrame) -> tuple[Condition, ...] | None:
    """The most precise beginning of ``rule``, if one is precise enough.

    It must be so both for all documents set aside, among which it must find enough bad ones,
    and for the documents that no earlier rule covers. What earlier rules left of a kind of
    junk may be too little to judge by, but the whole kind is not.
    """
    tests = [_all(rule[:k + 1]) for k in range(len(rule))]
    count = lambda test: F.struct(F.count_if(test & (F.col("bad") == 1)).alias("bad"), F.count_if(test).alias("n"))
    counts = rows.agg(F.array(*[count(t & F.col("aside")) for t in tests]).alias("aside"),
                      F.array(*[count(t & ~F.col("covered")) for t in tests]).alias("fresh")).first()
    good = [k for k, (a, f) in enumerate(zip(counts.aside, counts.fresh))
            if a.bad >= LEAST_FOUND and a.bad >= PRECISION * a.n and f.bad >= PRECISION * f.n]
    return rule[:max(good, key=lambda k: (counts.aside[k].bad / counts.aside[k].n, -k)) + 1] if good else None


def _next_rule(rows: DataFrame) -> tuple[Condition, ...] | None:
    """The first rule that holds on the documents set aside, from the best start to the worst."""
    grown_on = rows.where("not aside and not covered")
    for start in _best(grown_on):
        rule = (start,)
        while len(rule) < CONDITIONS and (best := _best(grown_on.where(_all(rule)))):
            rule += (best[0],)
        if kept := _pruned(rule, rows):
            return kept
    return None


def learn(statistics: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality") -> DecisionList:
    """Learn rules that find documents of label 0 from all labelled rows of ``statistics``.

    Of several labels of an id the least counts; null ids and labels are left
    out. A third of the ids, by hash, is set aside for pruning. Without bad
    documents the list is empty.
    """
    known = (labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("doc_id"))
             .agg((F.min(label) == 0).cast("int").alias("bad")))
    rows = stored(statistics.join(known, "doc_id").select(
        "bad", *TESTED, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("aside"),
        F.lit(False).alias("covered")), "labelled")
    found = DecisionList()
    while len(found.rules) < RULES and (rule := _next_rule(rows)):
        found.rules.append(rule)
        rows = rows.withColumn("covered", F.col("covered") | _all(rule))
    return found
