"""How quality filters interact: what each removes, alone and after others, in every order.

A table-driven transducer reads the UTF-8 bytes of a text once. Its two states are inside and
between words, and every step looks up what to do: begin or end a word, count a capital, a
symbol or a code point. The words it marks go into a hash table that compares a word with the
entry it meets, so two words count as one only if they are equal.

Documents that fail the same filters are alike to the audit. They are counted first, and the
orders of the filters are played through on these counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import settled

# What fails each filter, over the columns of ``text_counts`` and ``is_copy``.
FILTERS = {
    "A": "words < 100",
    "B": "100 * distinct_words < 80 * words",
    "C": "100 * capitals > 10 * characters",
    "D": "symbols > 0",
    "E": "is_copy",
}

SPACES, SYMBOLS = b" \t\n\x0b\x0c\r", b"#$%&*|"
BEGINS, ENDS, CAPITAL, SYMBOL, CHARACTER = (1 << bit for bit in range(5))


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte (1 inside a word), and the actions for every state and byte."""
    inside = np.array([byte not in SPACES for byte in range(256)], np.uint8)
    actions = np.zeros((2, 256), np.uint8)
    actions[0, inside == 1] |= BEGINS
    actions[1, inside == 0] |= ENDS
    actions[:, ord("A") : ord("Z") + 1] |= CAPITAL
    actions[:, list(SYMBOLS)] |= SYMBOL
    # All bytes but the second to fourth of a character.
    actions[:, [byte for byte in range(256) if byte >> 6 != 0b10]] |= CHARACTER
    return inside, actions


_STATE_AFTER, _ACTIONS = _transducer()
_ACTION_SETS = np.arange(32)


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """``words, distinct_words, capitals, characters, symbols`` of one text, all 0 for a null one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    read = np.frombuffer(data, np.uint8)
    state = np.zeros(len(read) + 1, np.uint8)
    state[1:] = _STATE_AFTER[read]
    done = _ACTIONS[state[:-1], read]
    times = np.bincount(done, minlength=len(_ACTION_SETS))
    count = lambda action: int(times[_ACTION_SETS & action > 0].sum())
    starts, ends = np.flatnonzero(done & BEGINS).tolist(), np.flatnonzero(done & ENDS).tolist()
    if state[-1]:
        ends.append(len(data))
    distinct = {data[start:end] for start, end in zip(starts, ends)}
    return len(starts), len(distinct), count(CAPITAL), count(CHARACTER), count(SYMBOL)


def text_counts(text: Column) -> Column:
    """The counts of :func:`count_text` as a struct."""

    @F.pandas_udf("words long, distinct_words long, capitals long, characters long, symbols long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [count_text(t) for t in texts], columns=["words", "distinct_words", "capitals", "characters", "symbols"]
        )

    # Declared nondeterministic, the function runs once however many filters use it.
    return counts.asNondeterministic()(text)


def failed_filters(docs: DataFrame, filters: dict[str, str] = FILTERS, part: str = "lang") -> DataFrame:
    """``doc_id, part, failed`` per row of ``docs``; ``failed`` joins the letters of the filters it fails.

    A text is a copy if a row with a smaller id has the same one. Null texts count as empty,
    and so do null parts. Rows without an id are never copies. Rows that repeat an id and its
    text are each judged as that document.
    """
    text = F.coalesce("text", F.lit(""))
    read = settled(
        docs.select(
            "doc_id",
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            text_counts(text).alias("counts"),
        )
    )
    # Joined on digest and id, the copies of one text are spread over all tasks.
    first = read.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    judged = read.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", "counts.*", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("is_copy")
    )
    failed = F.concat(*(F.when(F.expr(rule), name).otherwise("") for name, rule in filters.items()))
    return judged.select("doc_id", "part", failed.alias("failed"))


def filter_audit(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS, part: str = "lang") -> DataFrame:
    """What every filter does at its step of every order, per ``part`` of the documents.

    ``filters`` maps one letter each to the condition that fails it. ``labels`` has ``doc_id,
    quality, toxic``; a document with several labels is good or toxic if any says so, and one
    without is neither. A step counts the documents it keeps and removes, those it would have
    removed had no earlier filter done so (``redundant``), those that fail no other filter
    (``unique_fails``), and the good and toxic ones it removes. ``shapley`` sums what the
    filter removes over all orders. No documents give no rows.
    """
    marked = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad")
    )
    alike = (
        failed_filters(docs, filters, part)
        .join(marked, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("bad").alias("n_toxic"))
    )
    orders = F.array(*(F.lit("".join(order)) for order in permutations(filters)))
    steps = (
        alike.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("gone", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed"))
        .withColumn("fails", F.col("failed").contains(F.col("filter")))
    )
    total = lambda rule, n="n": F.sum(F.when(F.expr(rule), F.col(n)).otherwise(0))
    counted = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("not gone and not fails").alias("kept"),
        total("not gone and fails").alias("removed"),
        total("gone and fails").alias("redundant"),
        total("failed = filter").alias("unique_fails"),
        total("not gone and fails", "n_good").alias("good_lost"),
        total("not gone and fails", "n_toxic").alias("toxic_lost"),
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


# The same audit with the default filters, as SQL over ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
WITH read AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, {
        'A': len(words) < 100,
        'B': 100 * len(list_distinct(words)) < 80 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': doc_id > min(doc_id) OVER (PARTITION BY text)
    } AS fails
    FROM read
), failed AS (
    SELECT doc_id, part,
        list_filter(['A', 'B', 'C', 'D', 'E'], lambda f: CASE f WHEN 'A' THEN fails.A WHEN 'B' THEN fails.B
            WHEN 'C' THEN fails.C WHEN 'D' THEN fails.D ELSE fails.E END) AS failed
    FROM judged
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
    SELECT [a.l, b.l, c.l, d.l, e.l] AS o
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
    SELECT part, failed, o, step, list_contains(failed, o[step]) AS fails, len(list_intersect(failed, o[:step - 1])) > 0 AS gone,
        coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS bad
    FROM failed LEFT JOIN labels USING (doc_id), orders, (SELECT unnest([1, 2, 3, 4, 5])::INTEGER AS step)
), counted AS (
    SELECT part, array_to_string(o, '') AS filter_order, step, o[step] AS f,
        count(*) FILTER (NOT gone AND NOT fails) AS kept,
        count(*) FILTER (NOT gone AND fails) AS removed,
        count(*) FILTER (gone AND fails) AS redundant,
        count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
        count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
        count(*) FILTER (NOT gone AND fails AND bad) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley
FROM counted
"""
