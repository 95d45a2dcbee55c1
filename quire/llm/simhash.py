"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

A 64-bit fingerprint holds, bit by bit, the majority over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits (Charikar 2002; Manku et
al. 2007). To find all fingerprints within ``max_bits`` of each other without comparing
every pair, a fingerprint is cut into ``max_bits // 2 + 1`` segments. Two fingerprints
within the distance then have a segment in which they differ by at most one bit. Each
segment is indexed once for each of its bits with that bit blanked out, and an equality
join on these signatures meets every such pair; the full distance is checked afterwards.

With two segments a signature keeps 31 bits, so unrelated fingerprints rarely meet.
Equal fingerprints are folded into one before the join: a text copied a million times
costs as much as one that occurs once.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quire.llm.components import connected_components
from quire.session import settled

FINGERPRINT_BITS = 64
HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_OFFSETS = np.arange(8) * 256


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned fingerprint of one text; 0 when it has no word.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle is hashed as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    by_byte = hashes.astype("<u8", copy=False).view(np.uint8).reshape(n, 8) + _BYTE_OFFSETS
    ones = np.bincount(by_byte.ravel(), minlength=8 * 256).reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * ones.ravel() > n, bitorder="little").tobytes(), "little")


def simhash_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprint(text)


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits."""
    segments = max_bits // 2 + 1
    cuts = [FINGERPRINT_BITS * i // segments for i in range(segments + 1)]
    blank = F.col("blank")
    segment = F.coalesce(*(
        F.when(blank < hi, F.lit(_signed((1 << hi) - (1 << lo)))) for lo, hi in zip(cuts, cuts[1:])
    ))
    # A signature is a segment without its blanked bit, and that bit's place names both.
    blanked = F.expr("~shiftleft(1L, blank)")
    indexed = (
        fingerprints.select(F.col(fingerprints.columns[0]).alias("fp"))
        .distinct()
        .select("fp", F.explode(F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1))).alias("blank"))
        .select("fp", "blank", F.col("fp").bitwiseAND(segment).bitwiseAND(blanked).alias("kept"))
    )
    # Spark estimates this table without the 64 rows made of each fingerprint, and would broadcast gigabytes.
    other = indexed.withColumnRenamed("fp", "other").hint("merge")
    distance = F.bit_count(F.col("fp").bitwiseXOR(F.col("other")))
    return (
        indexed.join(other, ["blank", "kept"])
        .where((F.col("fp") < F.col("other")) & (distance <= max_bits))
        .select(F.col("fp").alias("a"), F.col("other").alias("b"))
        .distinct()
    )


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's ``doc_id, simhash, component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over such links, the row's own included.
    A null text counts as empty, and all texts without words share fingerprint 0. Rows
    with a null id take part; their component is null when it holds no other id. Repeated
    rows stay repeated, and other columns are ignored.
    """
    marked = settled(docs.select(F.col(id_col).alias("doc_id"), simhash_column(F.col(text_col), shingle_words).alias("simhash")))
    first = settled(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    joined = connected_components(close_fingerprints(first.select("simhash"), max_bits))
    placed = first.join(joined.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("simhash", "component_id")
    return marked.join(named, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    An id that occurs in several rows names one document: its rows go only if none of them
    is its group's first. Rows with a null id cannot be named and all stay. Columns are
    unchanged, also any beside ``doc_id`` and ``text``.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    later = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first")).where("not first")
    return docs.join(later.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
