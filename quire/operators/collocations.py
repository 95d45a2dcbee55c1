"""Two-word phrases whose words stand together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import tokens
from quire.session import settled


def _log_likelihood(together: Column, first: Column, second: Column, n: Column) -> Column:
    """Dunning's log-likelihood ratio (1993) for the four cells of a pair's contingency table."""
    cells = [
        (together, first, second), (first - together, first, n - second),
        (second - together, n - first, second), (n - first - second + together, n - first, n - second),
    ]
    part = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * n / (row.cast("double") * column))).otherwise(0.0)
    return 2 * sum((part(*cell) for cell in cells[1:]), part(*cells[0]))


def collocations(docs: DataFrame, min_llr: float = 10.83) -> DataFrame:
    """``first, second, together, first_count, second_count, llr`` of neighbouring words that belong together.

    Pairs run on across lines, and order counts. A pair must occur twice, more often than its
    words' frequencies explain, and with a log-likelihood of ``min_llr`` (10.83 is the 0.1% level).
    Pairs are counted before they are sent, so a common word costs one row for each word beside it.
    """
    text = docs.select(tokens("text").alias("t"))
    neighbours = F.transform(
        F.slice("t", 2, F.greatest(F.size("t"), F.lit(1))), lambda word, i: F.struct(F.get("t", i).alias("first"), word.alias("second"))
    )
    pairs = settled(text.select(F.explode(neighbours).alias("p")).groupBy("p.first", "p.second").agg(F.count("*").alias("together")))
    total = lambda word: pairs.groupBy(word).agg(F.sum("together").alias(f"{word}_count"))
    n = pairs.agg(F.sum("together").alias("n"))
    counted = pairs.where("together > 1").join(total("first"), "first").join(total("second"), "second").crossJoin(F.broadcast(n))
    llr = _log_likelihood(*(F.col(c) for c in ("together", "first_count", "second_count", "n")))
    expected = F.col("first_count").cast("double") * F.col("second_count")
    return (
        counted.where(F.col("together").cast("double") * F.col("n") > expected)
        .select("first", "second", "together", "first_count", "second_count", llr.alias("llr"))
        .where(F.col("llr") >= min_llr)
    )
