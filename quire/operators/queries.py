"""Query strings to clauses.

Syntax: clauses are joined by the exact string ' AND ' (upper case, single spaces),
even inside quotes. A clause that, once stripped of whitespace, starts with 'NOT '
is excluded. Single and double quotes are stripped from both ends of each clause.
Several words in a clause form a phrase, quoted or not. 'OR', lower-case 'and',
parentheses and a NOT elsewhere are ordinary text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import strip_quotes, strip_whitespace, tokens


def parse_clauses(queries: DataFrame, key: Sequence[str] = ("query_id",), query: str = "query") -> DataFrame:
    """One row per clause: ``key..., clause_id int (1-based), negated, phrase, terms``.

    ``terms`` are the phrase's tokens, lower-cased like document tokens, possibly
    empty. A null query gives no rows; an empty one gives one clause with an empty
    phrase.
    """
    key = list(key)
    parts = queries.where(F.col(query).isNotNull()).select(
        *key, F.posexplode(F.split(F.col(query), " AND ", -1)).alias("p", "part")
    )
    stripped = parts.select(*key, "p", strip_whitespace("part").alias("s"))
    flagged = stripped.select(*key, "p", F.col("s").startswith("NOT ").alias("negated"), "s")
    body = F.when(F.col("negated"), strip_whitespace(F.substring("s", 5, 1 << 30))).otherwise(F.col("s"))
    phrases = flagged.select(
        *key,
        (F.col("p") + 1).cast("int").alias("clause_id"),
        "negated",
        strip_quotes(body).alias("phrase"),
    )
    return phrases.withColumn("terms", tokens("phrase"))


def phrase_key(terms: str = "terms"):
    """A string that identifies a phrase by its terms. Terms never contain whitespace,
    so joining them with single spaces is unambiguous."""
    return F.array_join(F.col(terms), " ")
