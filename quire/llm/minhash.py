"""Near-duplicate detection with MinHash signatures, banding and exact checks.

The least values of many universal hash functions over a text's word shingles agree, from one
text to another, as often as the sets of shingles overlap (Broder 1997). The signature is cut
into bands, and texts that agree in a whole band meet in a bucket. Pairs from the buckets are
checked on the signatures first and then on their full sets, and linked documents are grouped
by alternating large-star and small-star.

A bucket does not give all its pairs. The member that meets most others, over all its buckets,
leads it and is compared with the rest, which as a rule links them all. Only where members of
a bucket are still in different groups are more of them compared, ever more at a time, until
every pair from different groups has been: no link between groups is lost, and a group of n near
copies costs n checks. Those comparisons count shared shingles block by block inside the tasks,
so that only links leave them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_128_digest, xxh64_intdigest

from quire.llm.components import connected_components
from quire.session import settled

# Sets that overlap by 80% share no band with a probability of 3 in a million.
BANDS, BAND_ROWS = 32, 5
# Signatures keep one byte of each minimum. Of sets that overlap by 80%, one pair in many millions agrees in less than this.
MIN_AGREEMENT = 0.6
FIRST_LEADERS, MORE_LEADERS = 64, 16
# A block of a bucket's members has at most so many, and fewer where their sets are long.
MEMBERS_PER_BLOCK, SHINGLES_PER_BLOCK = 1024, 2_000_000
MEMBERS_PER_TASK = 2000
# So few pairs are sent to all tasks instead of sending all texts to them.
BROADCAST_PAIRS = 500_000

_BLOCK = 512
_BASE = 0x9E3779B97F4A7C15
_numbers = np.random.default_rng(1997)
_FACTORS = _numbers.integers(0, 1 << 63, (BANDS * BAND_ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _numbers.integers(0, 1 << 63, (BANDS * BAND_ROWS, 1), np.uint64)
_BAND_FACTORS = _numbers.integers(0, 1 << 63, BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_NAMES = _numbers.integers(0, 1 << 63, BANDS, np.uint64)


def shingle_set(text: str | None, shingle_words: int = 4) -> np.ndarray:
    """The hashes of a text's distinct word shingles in ascending order.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle, and one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    joined = np.full(count, width, np.uint64)
    for at in range(width):
        joined = joined * np.uint64(_BASE) + hashes[at : at + count]
    return np.unique(joined ^ joined >> np.uint64(31))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The upper half of the least value of every hash function over a set that is not empty."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        np.minimum(least, (shingles[at : at + _BLOCK] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return least >> np.uint64(32)


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, signature`` per row; the last three are null without words."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, signatures = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), bands.append(None), signatures.append(None)
                    continue
                least = minima(shingles)
                buckets = (least.reshape(BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                keys.append(xxh3_128_digest(shingles.tobytes()))
                bands.append((buckets ^ buckets >> np.uint64(29)) * np.uint64(_BASE) ^ _BAND_NAMES)
                signatures.append(least.astype(np.uint8).tobytes())
            bands = [None if b is None else b.view(np.int64) for b in bands]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {id_type}, n_shingles bigint, set_key binary, bands array<bigint>, signature binary"
    )


def _agree(a: Column, b: Column) -> Column:
    """Whether two signatures agree often enough for their sets to be worth a comparison."""

    @F.pandas_udf("boolean")
    def agree(a: pd.Series, b: pd.Series) -> pd.Series:
        side = lambda s: np.frombuffer(b"".join(s), np.uint8).reshape(-1, BANDS * BAND_ROWS)
        return pd.Series((side(a) == side(b)).mean(axis=1) >= MIN_AGREEMENT)

    return agree(a, b)


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` of ids (``leader, member``) whose full sets overlap by at least ``percent``.

    Texts are sent once for each pair's member and once for each leader and
    MEMBERS_PER_TASK of its members, so a leader of very many is compared by many tasks.
    """
    side = lambda name: sets.select(
        F.col("doc_id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("set_key", "n_shingles", "signature"))
    )
    n = [F.col("leader_n_shingles"), F.col("member_n_shingles")]
    likely = settled(
        pairs.join(side("leader"), "leader").join(side("member"), "member")
        .where((100 * F.least(*n) >= percent * F.greatest(*n)) & _agree(F.col("leader_signature"), F.col("member_signature")))
        .select("leader", "member", "leader_set_key", "member_set_key")
    )
    tasks = likely.groupBy("leader").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).alias("tasks"))
    dealt = likely.join(tasks, "leader").withColumn("task", F.pmod(F.xxhash64("member"), "tasks"))
    to_read = lambda name: dealt.select(
        "leader_set_key", "leader", "task", F.col(name).alias("doc_id"), F.col(f"{name}_set_key").alias("set_key")
    )
    wanted = to_read("member").unionByName(to_read("leader").distinct())
    if likely.count() <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, np.empty(0, np.uint64)
        for batch in batches:
            a, b = [], []
            for leader_key, leader_id, doc_id, key, text in zip(*batch.columns):
                leader_key, key = leader_key.as_py(), key.as_py()
                shingles = shingle_set(text.as_py(), shingle_words)
                # An id that occurs with several texts brings them all; only one is meant.
                if xxh3_128_digest(shingles.tobytes()) != key:
                    continue
                if key == leader_key:
                    leader, own = key, shingles
                elif leader == leader_key:
                    shared = len(np.intersect1d(own, shingles, assume_unique=True))
                    if 100 * shared >= percent * (len(own) + len(shingles) - shared):
                        a.append(leader_id), b.append(doc_id)
            ids = batch.schema.field("leader").type
            yield pa.RecordBatch.from_arrays([pa.array(a, ids), pa.array(b, ids)], ["leader", "member"])

    # The leader's text comes first in its group.
    group = ["leader_set_key", "task"]
    met = docs.select("doc_id", "text").join(wanted, "doc_id").repartition(*group)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        met.sortWithinPartitions(*group, F.col("set_key") != F.col("leader_set_key"))
        .select("leader_set_key", "leader", "doc_id", "set_key", "text")
        .mapInArrow(compared, f"leader {id_type}, member {id_type}")
    )


def _apart(members: DataFrame, groups: DataFrame, sets: DataFrame, compared: int) -> DataFrame:
    """Members of the buckets with several groups, but for buckets whose pairs have all been compared.

    Leaders are left out, as they have met all others: a bucket whose other members are in one group
    is done. ``place`` spreads a bucket's members evenly over its size; those below ``compared`` have
    met all others. ``per_block`` is how many places make a block.
    """
    grouped = (
        members.where((F.col("size") > max(2, compared)) & (F.col("member") != F.col("leader")))
        .join(groups.withColumnRenamed("node", "member"), "member", "left")
        .join(sets.select(F.col("doc_id").alias("member"), "n_shingles"), "member")
        .withColumn("component", F.coalesce("component", "member"))
    )
    fitting = F.floor(SHINGLES_PER_BLOCK / F.max("n_shingles"))
    several = grouped.groupBy("bucket").agg(
        F.min("component").alias("a"), F.max("component").alias("b"),
        F.greatest(F.lit(1), F.least(F.lit(MEMBERS_PER_BLOCK), fitting)).alias("per_block"),
    ).where("a != b").drop("a", "b")
    place = F.pmod(F.xxhash64("member"), "size")
    return settled(grouped.join(several, "bucket").withColumn("place", place))


def _short_hashes(members: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """``member, shingles`` for every distinct id among ``members``: half of each shingle's hash, as bytes."""
    wanted = settled(sets.join(members.select(F.col("member").alias("doc_id")).distinct(), "doc_id").select("doc_id", "set_key"))
    if wanted.count() <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, key in zip(batch.column(1), batch.column(2)):
                shingles = shingle_set(text.as_py(), shingle_words)
                meant = xxh3_128_digest(shingles.tobytes()) == key.as_py()
                found.append(shingles.astype(np.uint32).tobytes() if meant else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], ["member", "set_key", "shingles"])

    met = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "set_key")
    found = met.mapInArrow(rows, f"member {id_type}, set_key binary, shingles binary").where("shingles is not null")
    return found.dropDuplicates(["member", "set_key"]).drop("set_key")


def _links_in_block(members: list[tuple], low: int, high: int, percent: int) -> Iterator[tuple]:
    """Pairs of ids from different groups whose sets overlap enough, as far as halves of the hashes tell.

    ``members`` are ``(i, j, own, place, group, id, shingles)``: those of block ``i`` at the places
    from ``low`` to ``high`` are compared with those of block ``j`` after them. Equal halves of
    different hashes can only add pairs.
    """
    i, j = members[0][:2]
    own, places, groups = (np.array([m[at] for m in members]) for at in (2, 3, 4))
    sets = [np.frombuffer(m[6], np.uint32) for m in members]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    # Shingles are numbered, so that those of one set can be looked up in a table of flags.
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    flags = np.zeros(len(distinct), np.uint8)
    for a in np.flatnonzero((own == i) & (places >= low) & (places < high)):
        others = (own == j) & (places >= places[a]) & (groups != groups[a])
        others &= 100 * np.minimum(sizes, sizes[a]) >= percent * np.maximum(sizes, sizes[a])
        if not others.any():
            continue
        mine = numbers[ends[a] - sizes[a] : ends[a]]
        flags[mine] = 1
        shared = np.add.reduceat(flags[numbers], ends - sizes, dtype=np.int64)
        flags[mine] = 0
        for b in np.flatnonzero(others & (100 * shared >= percent * (sizes[a] + sizes - shared))):
            yield members[a][5], members[b][5]


def _pairs_between_groups(apart: DataFrame, hashes: DataFrame, low: int, high: int, percent: int) -> DataFrame:
    """Links between different groups of a bucket: its members at the places from ``low`` to ``high``, and those after them.

    A bucket's members are dealt into blocks by place, and a task compares two blocks, so a
    large bucket is spread over many tasks.
    """
    block = lambda place: F.floor(place / F.col("per_block"))
    own, last = block(F.col("place")), block(F.col("size") - 1)
    as_leader = F.transform(F.sequence(own, last), lambda j: F.struct(own.alias("i"), j.alias("j")))
    first, final = block(F.lit(low)), F.least(own, block(F.lit(high - 1)))
    as_member = F.transform(F.sequence(first, final), lambda i: F.struct(i.alias("i"), own.alias("j")))
    blocks = F.when(F.col("place") < high, F.array_union(as_leader, as_member)).otherwise(as_member)
    dealt = apart.where(F.col("place") >= low).select(
        "bucket", F.explode(blocks).alias("blocks"), own.alias("own"), "place", F.xxhash64("component").alias("group"), "member"
    )
    id_type = apart.schema["member"].dataType

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(rows, itemgetter(0, 1, 2)):
            links = list(_links_in_block([m[1:] for m in members], low, high, percent))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, kind) for side in zip(*links)], ["leader", "member"])

    kind = to_arrow_type(id_type)
    task = ["bucket", "i", "j"]
    return (
        dealt.join(hashes, "member").select("bucket", "blocks.*", "own", "place", "group", "member", "shingles")
        .repartition(*task).sortWithinPartitions(*task)
        .mapInArrow(compared, f"leader {id_type.simpleString()}, member {id_type.simpleString()}")
    )


def minhash_groups(docs: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """Every row's ``doc_id, n_shingles, component_id``.

    Documents are linked when their sets of word shingles overlap by at least ``percent`` of
    their union (80 or more; the bands are made for that). ``component_id`` is the smallest id
    reachable over such links, the row's own included. Texts that are null or without words
    have no shingles and stand alone, and so do rows with a null id. Repeated rows stay
    repeated, and other columns are ignored. An id that comes with several texts, and is the
    smallest of each, links them.
    """
    sketches = settled(_sketches(docs, shingle_words))
    # Equal sets are one from here on, named by the smallest id.
    sets = settled(
        sketches.where("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "signature")).alias("s"))
        .select("set_key", "s.*")
    )
    met = sets.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("member"))
    shared = settled(met.join(met.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket"))
    # The text that others were copied from meets more of them than they meet each other, so it leads.
    central = shared.groupBy("member").agg(F.sum("size").alias("met"))
    lead = shared.join(central, "member").groupBy("bucket").agg(F.max(F.struct("met", "member")).alias("lead"))
    members = settled(shared.join(lead, "bucket").select("bucket", "size", "member", F.col("lead.member").alias("leader")))
    confirmed = lambda pairs: settled(_confirmed(pairs.distinct(), sets, docs, shingle_words, percent))
    links = confirmed(members.where("member != leader").select("leader", "member"))
    groups = connected_components(links)
    low, high = 0, FIRST_LEADERS
    apart = _apart(members, groups, sets, low)
    hashes = None if apart.isEmpty() else settled(_short_hashes(apart, sets, docs, shingle_words))
    while not apart.isEmpty():
        more = confirmed(_pairs_between_groups(apart, hashes, low, high, percent))
        low, high = high, high * MORE_LEADERS
        if more.isEmpty():
            apart = apart.where(F.col("size") > low)
            continue
        links = links.unionByName(more)
        groups = connected_components(links)
        # Groups only grow, so a bucket that is in one group stays so.
        apart = _apart(apart.select(*members.columns), groups, sets, low)
    named = sets.select("set_key", F.col("doc_id").alias("node")).join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id")
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id")
    )
