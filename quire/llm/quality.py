"""Quality rules: text statistics, a fixed base rule, and a decision list learned from labels.

The decision list is learned by sequential covering (Fürnkranz and Widmer's incremental
reduced-error pruning, 1994). Labelled documents are split into a growing and a pruning
part. A rule starts empty and gains, one at a time, the threshold condition that best
separates rejected from kept documents, then loses conditions that do not pay off on the
pruning part. The documents it covers are set aside and the next rule is grown, until no
rule is precise enough. The finished list is an ordinary Spark conditional expression,
so judging a corpus is one narrow pass without Python.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import log2
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.words import ASCII_SPACE, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATS = "_quality_stats"

# What the rules may test. A document without words has no shares (null), and no condition on them holds for it.
FEATURES = {
    "n_words": lambda s: s["n_words"],
    "chars_per_word": lambda s: F.try_divide(s["word_chars"], s["n_words"]),
    "symbols_per_word": lambda s: F.try_divide(s["n_symbols"], s["n_words"]),
    "dup_lines_per_word": lambda s: F.try_divide(s["n_dup_lines"], s["n_words"]),
    "repeated_share": lambda s: F.try_divide(s["n_repeat_words"], s["n_words"]),
}


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_quality_stats`` of the whole text's statistics.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``# * $ % & | < >``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside a three-word window that occurs at least twice). A null
    text counts as empty and has zeros throughout.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    # Window hashes carry their place in the low bits: sorted, equal windows are neighbours.
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("_quality_words").cast("long")))) - 1
    hashed = F.slice(
        F.transform(
            "_quality_words",
            lambda w, i: F.xxhash64(w, F.get("_quality_words", i + 1), F.get("_quality_words", i + 2))
            .bitwiseAND(F.bitwise_not(F.col("_quality_place")))
            .bitwiseOR(i.cast("long")),
        ),
        1,
        F.greatest(F.size("_quality_words") - 2, F.lit(0)),
    )
    same = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(F.bitwise_not(F.col("_quality_place"))) == 0, F.lit(False))
    repeated = F.filter(
        "_quality_sorted", lambda x, i: same(x, F.get("_quality_sorted", i + 1)) | same(x, F.get("_quality_sorted", i - 1))
    )
    covered = F.array_distinct(F.flatten(F.transform(
        "_quality_repeated", lambda x: F.transform(F.array(*map(F.lit, range(3))), lambda d: x.bitwiseAND(F.col("_quality_place")) + d)
    )))
    return (
        docs.withColumns({"_quality_words": words(text), "_quality_lines": lines})
        .withColumn("_quality_place", place)
        .withColumn("_quality_sorted", F.sort_array(hashed))
        .withColumn("_quality_repeated", repeated)
        # Exploding one struct keeps filters on it above this step, so it is computed once.
        .withColumn(STATS, F.explode(F.array(F.struct(
            F.size("_quality_words").cast("long").alias("n_words"),
            F.char_length(F.array_join("_quality_words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("_quality_lines") - F.size(F.array_distinct("_quality_lines"))).cast("long").alias("n_dup_lines"),
            F.size(covered).cast("long").alias("n_repeat_words"),
        ))))
        .drop("_quality_words", "_quality_lines", "_quality_place", "_quality_sorted", "_quality_repeated")
    )


def base_failed(stats: Column) -> Column:
    """The fixed rule: too short, or more than half of the words repeated."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self, stats: Column) -> Column:
        value = FEATURES[self.feature](stats)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


class Cell(NamedTuple):
    """Labelled documents whose features fall between the same thresholds."""

    bins: dict[str, int]
    rejected: int
    kept: int


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    thresholds: int = 24,
    min_precision: float = 0.9,
    text_col: str = "text",
) -> list[Rule]:
    """Rules that reject documents, in order, learned from ``labels`` (``doc_id, quality`` 0 or 1).

    About ``max_labelled`` labelled documents are used at most, picked by a hash of the id;
    this bounds the table sent to every executor and the counts the driver reads. Only
    documents that pass the base rule teach, since no others are judged by the list. Null
    ids and labels are ignored, contradicting labels all count. Without labels of both
    kinds the list is empty, and an empty list keeps everything.
    """
    labelled = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = max_labelled / max(1, labelled.count())
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    known = (
        with_statistics(docs.select("doc_id", F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id"))
        .where(~base_failed(F.col(STATS)))
        .select("quality", (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0).alias("prune"),
                *(make(F.col(STATS)).cast("double").alias(name) for name, make in FEATURES.items()))
    )
    known = known.persist()
    try:
        steps = [i / thresholds for i in range(thresholds + 1)]
        # Each class has its own quantiles, so a rare kind of document gets thresholds too.
        cuts = {name: set() for name in FEATURES}
        for row in known.groupBy("quality").agg(*(F.percentile_approx(n, steps).alias(n) for n in FEATURES)).collect():
            for name in FEATURES:
                cuts[name].update(row[name] or [])
        cuts = {name: _midpoints(sorted(found)) for name, found in cuts.items()}
        below = lambda n: F.filter(F.array(*map(F.lit, cuts[n])).cast("array<double>"), lambda cut: cut < F.col(n))
        bins = [F.size(below(n)).alias(n) for n in FEATURES]
        counted = known.select("prune", "quality", *bins).groupBy("prune", *FEATURES).agg(
            F.count_if(F.col("quality") == 0).alias("rejected"), F.count_if(F.col("quality") != 0).alias("kept")
        ).collect()
    finally:
        known.unpersist()
    parts = {True: [], False: []}
    for row in counted:
        parts[row["prune"]].append(Cell({n: row[n] for n in FEATURES}, row["rejected"], row["kept"]))
    return _cover(parts[False], parts[True], cuts, min_precision)


def _midpoints(values: list[float]) -> list[float]:
    return [(a + b) / 2 for a, b in zip(values, values[1:])]


def _cover(grow: list[Cell], prune: list[Cell], cuts: dict[str, list[float]], min_precision: float) -> list[Rule]:
    rules: list[Rule] = []
    while any(cell.rejected for cell in grow):
        tests = _grown(grow, cuts)
        tests = max((tests[:n] for n in range(len(tests), 0, -1)), key=lambda t: _worth(prune, t), default=[])
        rejected, kept = _covered(grow + prune, tests)
        if not tests or rejected < 5 or rejected < min_precision * (rejected + kept) or _worth(prune, tests) < 0:
            break
        rules.append(tuple(Condition(name, above, cuts[name][at]) for name, above, at in tests))
        grow, prune = ([c for c in part if not _holds(c, tests)] for part in (grow, prune))
    return rules


Test = tuple[str, bool, int]


def _holds(cell: Cell, tests: Iterable[Test]) -> bool:
    """Bin b of a feature lies above exactly its first b thresholds."""
    return all((cell.bins[name] > at) == above for name, above, at in tests)


def _covered(cells: list[Cell], tests: Iterable[Test]) -> tuple[int, int]:
    inside = [c for c in cells if _holds(c, tests)]
    return sum(c.rejected for c in inside), sum(c.kept for c in inside)


def _worth(cells: list[Cell], tests: list[Test]) -> float:
    rejected, kept = _covered(cells, tests)
    return (rejected - kept) / max(1, rejected + kept)


def _grown(cells: list[Cell], cuts: dict[str, list[float]]) -> list[Test]:
    """Add the condition of the largest information gain until no kept document is covered."""
    tests: list[Test] = []
    rejected, kept = _covered(cells, tests)
    while kept:
        best, best_gain = None, 1e-9
        for name, values in cuts.items():
            totals = [[0, 0] for _ in range(len(values) + 1)]
            for cell in cells:
                totals[cell.bins[name]][0] += cell.rejected
                totals[cell.bins[name]][1] += cell.kept
            low = [0, 0]
            for at in range(len(values)):
                low = [low[0] + totals[at][0], low[1] + totals[at][1]]
                for above, (r, k) in ((False, low), (True, (rejected - low[0], kept - low[1]))):
                    gain = r * (log2(r / (r + k)) - log2(rejected / (rejected + kept))) if r else 0
                    if gain > best_gain:
                        best, best_gain = (name, above, at), gain
        if best is None:
            break
        tests.append(best)
        cells = [c for c in cells if _holds(c, [best])]
        rejected, kept = _covered(cells, [])
    return tests


def rejected_by(rules: list[Rule], stats: Column) -> Column:
    """Place (from 1) of the first rule that rejects a document; null when none does."""
    found = F.lit(None).cast("int")
    for place, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(reduce(and_, (c.column(stats) for c in rule)), place).otherwise(found)
    return found


def judged(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every document's statistics and verdict.

    Returns ``doc_id``, the statistics of :func:`with_statistics`, ``base_failed``, ``kept`` and
    ``rule`` (the place of the rejecting rule, else null). A row is judged by its own
    text alone, so repeated rows get equal verdicts; an empty or null text fails the base
    rule. Other columns of ``docs`` are ignored.
    """
    failed, rule = base_failed(F.col(STATS)), rejected_by(rules, F.col(STATS))
    return with_statistics(docs.select("doc_id", "text")).select(
        "doc_id", f"{STATS}.*", failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"), rule.alias("rule")
    )


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that pass the base rule and the decision list, columns unchanged."""
    stats = F.col(STATS)
    return with_statistics(docs).where(~base_failed(stats) & rejected_by(rules, stats).isNull()).select(*docs.columns)
