"""Answers to very many queries at once, without a row for every query and match.

A log's queries and a corpus grow together, and the matches grow with their product. So matches
stay inside the tasks: documents are dealt into blocks, queries into slices, and a task answers one
slice over one block. Only the number of matches and the best of them leave it. Queries that
ask for the same phrases are one query here.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.queries import phrase_key
from quire.operators.ranking import SCORE_DECIMALS, query_vector, ranked, score_order, top_k
from quire.session import settled

TOKENS_PER_BLOCK = 2_000_000
QUERIES_PER_SLICE = 500_000
_PHRASES_KEPT = 100_000
_ROWS_AT_ONCE = 10_000
_NONE = np.zeros(0)


class _Block:
    """The postings of some documents as arrays. Documents are numbered by ``place``, their order among equal scores."""

    def __init__(self, rows: pa.Table):
        documents = rows.filter(pc.is_null(rows["term"])).sort_by("place")
        self.places, norms = documents["place"].to_numpy(), documents["norm"].to_numpy()
        self.scale = np.divide(1, norms, out=np.zeros(len(norms)), where=norms > 0)
        postings = rows.filter(pc.is_valid(rows["term"])).combine_chunks()
        doc = pc.index_in(postings["doc"], value_set=documents["doc"]).to_numpy().astype(np.int64)
        words = postings["term"].combine_chunks().dictionary_encode()
        self.numbers = {word: i for i, word in enumerate(words.dictionary.to_pylist())}
        word = words.indices.to_numpy()
        lists = postings["positions"].combine_chunks()
        tf = lists.value_lengths().to_numpy()
        ends = np.arange(len(self.numbers) + 1)
        by_word = np.lexsort((doc, word))
        self.docs, self.log_tf = doc[by_word], 1 + np.log10(tf[by_word])
        self.first = np.searchsorted(word[by_word], ends)
        # Every position that holds a token is a spot. Stored index text can have several tokens at one.
        spot = np.repeat(doc << 32, tf) + lists.flatten().to_numpy()
        order = np.argsort(spot, kind="stable")
        spot, held = spot[order], np.repeat(word, tf)[order]
        self.spots, start, at = np.unique(spot, return_index=True, return_inverse=True)
        nth = np.arange(len(spot)) - start[at]
        self.layers = [np.full(len(self.spots), -1, np.int32) for _ in range(nth.max(initial=-1) + 1)]
        for i, layer in enumerate(self.layers):
            layer[at[nth == i]] = held[nth == i]
        by_word = np.argsort(held, kind="stable")
        self.found_at, self.first_at = at[by_word], np.searchsorted(held[by_word], ends)
        self.phrase = lru_cache(_PHRASES_KEPT)(self._phrase)

    def _phrase(self, phrase: str) -> np.ndarray:
        """The documents that hold the phrase, ascending."""
        words = [self.numbers.get(word) for word in phrase.split(" ")]
        if None in words:
            return self.docs[:0]
        if len(words) == 1:
            return self.docs[self.first[words[0]] : self.first[words[0] + 1]]
        rarest = min(range(len(words)), key=lambda i: self.first_at[words[i] + 1] - self.first_at[words[i]])
        at = self.found_at[self.first_at[words[rarest]] : self.first_at[words[rarest] + 1]] - rarest
        at = at[(at >= 0) & (at + len(words) <= len(self.spots))]
        at = at[self.spots[at + len(words) - 1] - self.spots[at] == len(words) - 1]
        for i, word in enumerate(words):
            if i != rarest and len(at):
                held = self.layers[0][at + i] == word
                for layer in self.layers[1:]:
                    held |= layer[at + i] == word
                at = at[held]
        docs = self.spots[at] >> 32
        return docs[np.flatnonzero(np.diff(docs, prepend=-1))] if len(docs) > 1 else docs

    def scores(self, docs: np.ndarray, words: list[str], weights: list[float]) -> np.ndarray:
        """Cosine scores of documents that hold all the words."""
        total = np.zeros(len(docs))
        for word, weight in zip(words, weights):
            first, end = self.first[self.numbers[word] :][:2]
            total += weight * self.log_tf[first + np.searchsorted(self.docs[first:end], docs)]
        return total * self.scale[docs]


def _held(docs: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``docs`` are among ``others``; both ascend."""
    if not len(others):
        return np.zeros(len(docs), bool)
    return others[np.minimum(np.searchsorted(others, docs), len(others) - 1)] == docs


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` greatest rounded scores are, the earlier of equal ones first."""
    rounded = -np.round(scores, SCORE_DECIMALS)
    if len(rounded) == 1:
        return np.zeros(1, int)
    if len(rounded) > k:
        able = np.flatnonzero(rounded <= np.partition(rounded, k - 1)[k - 1])
        return able[np.argsort(rounded[able], kind="stable")[:k]]
    return np.argsort(rounded, kind="stable")


def _answers(block: _Block, queries: pa.Table, k: int):
    """``form, found, matches, places, scores`` of every query with a match before exclusions."""
    for batch in queries.to_batches(_ROWS_AT_ONCE):
        columns = (batch.column(c).to_pylist() for c in ("form", "included", "excluded", "words", "weights"))
        for form, included, excluded, words, weights in zip(*columns):
            if not all(word in block.numbers for word in words):
                continue
            docs, *others = sorted(map(block.phrase, set(included)), key=len)
            for other in others:
                docs = docs[_held(docs, other)]
            found = len(docs)
            if not found:
                continue
            for phrase in excluded:
                docs = docs[~_held(docs, block.phrase(phrase))]
            scores = block.scores(docs, words, weights) if k else _NONE
            best = _best(scores, k) if k else _NONE.astype(int)
            yield form, found, len(docs), block.places[docs[best]], scores[best]


def _compared(k: int):
    kinds = pa.schema([("form", pa.int64()), ("found", pa.int64()), ("matches", pa.int64()),
                       ("places", pa.list_(pa.int32())), ("scores", pa.list_(pa.float64()))])

    def compared(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not rows.num_rows or not queries.num_rows:
            return kinds.empty_table()
        columns = list(zip(*_answers(_Block(rows), queries, k))) or [[]] * len(kinds)
        return pa.table([pa.array(column, kind.type) for column, kind in zip(columns, kinds)], schema=kinds)

    return compared


class Answers:
    """Every query's number of matches and its ``k`` best, over the whole index.

    ``clauses`` are parsed queries named by the column ``key``. Queries without an included clause, or
    with one that has no terms, match nothing.
    """

    def __init__(self, index, clauses: DataFrame, key: str, k: int):
        self.index, self.key, self.k = index, key, k
        phrase = phrase_key()
        asked = clauses.groupBy(key).agg(
            F.sort_array(F.collect_list(F.when(~F.col("negated"), phrase))).alias("included"),
            F.sort_array(F.collect_set(F.when(F.col("negated") & (phrase != ""), phrase))).alias("excluded"),
        ).where((F.size("included") > 0) & ~F.array_contains("included", ""))
        asked = settled(asked)
        forms = settled(asked.select("included", "excluded").distinct().withColumn("form", F.monotonically_increasing_id()))
        self.forms = asked.join(forms, ["included", "excluded"]).select(key, "form")
        self.documents = settled(
            ranked(index.norms.select(F.col(index.doc).alias("doc"), F.col(index.doc), "norm"), [], index.doc_order(), "place")
            .select("doc", "norm", "place")
        )
        self.by_block = settled(self._by_block(forms))

    def _by_block(self, forms: DataFrame) -> DataFrame:
        tokens = self.index.postings.agg(F.sum(F.col("tf").cast("bigint"))).first()[0] or 0
        blocks, slices = tokens // TOKENS_PER_BLOCK + 1, forms.count() // QUERIES_PER_SLICE + 1
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        # Few large groups would share tasks if there were as many tasks as groups.
        dealt = lambda rows: rows.repartition(4 * blocks * slices, "block", "slice").groupBy("block", "slice")
        words = F.flatten(F.transform("included", lambda p: F.split(p, " ")))
        weights = query_vector(forms.select("form", F.explode(words).alias("term")), self.index.term_stats, ["form"]).groupBy("form").agg(
            F.collect_list("term").alias("words"), F.collect_list(F.col("normalized") * F.col("idf")).alias("weights")
        )
        queries = forms.join(weights, "form").withColumn("slice", F.pmod(F.xxhash64("form"), F.lit(slices)).cast("int"))
        postings = self.index.postings.select("term", F.col(self.index.doc).alias("doc"), "positions")
        rows = postings.unionByName(self.documents, allowMissingColumns=True)
        rows = rows.withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int"))
        return dealt(rows.withColumn("slice", every(slices))).cogroup(dealt(queries.withColumn("block", every(blocks)))).applyInArrow(
            _compared(self.k), "form bigint, found bigint, matches bigint, places array<int>, scores array<double>"
        )

    def counts(self) -> DataFrame:
        """``key, found, matches`` of queries with a match before exclusions (``found``); ``matches`` are left after them."""
        total = self.by_block.groupBy("form").agg(F.sum("found").alias("found"), F.sum("matches").alias("matches"))
        return self.forms.join(total, "form").select(self.key, "found", "matches")

    def best(self) -> DataFrame:
        """``key, doc, score, rank``: the ``k`` best matches, ranked as among all."""
        each = self.by_block.select("form", F.inline(F.arrays_zip("places", "scores"))).toDF("form", "place", "score")
        best = top_k(each, ["form"], [score_order(), F.col("place")], self.k)
        named = best.join(self.documents.select("place", F.col("doc").alias(self.index.doc)), "place")
        return self.forms.join(named, "form").select(self.key, self.index.doc, "score", "rank")
