"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document should then occur ``target / size of
its source`` times in the mix, a number between 0 and ``max_copies`` that is rarely whole.
Pivotal rounding (Deville and Tillé 1998) makes it whole without moving the source's total:
two documents with fractional copies exchange words, in a random direction with fair odds,
until one of them has a whole number of copies. Documents of like size meet in small blocks;
what a block leaves over, one document at most, moves up a tree of blocks, so no task ever
holds more than one block. The last document of each size class is rounded from the largest
class to the smallest, each making up for the words its predecessors took too many or few.

All randomness comes from hashes of the documents and a seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import settled
from quire.llm.words import words

BLOCK_ROWS = 64
CLASSES_PER_DOUBLING = 8


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], max_copies: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn and divide ``share``
    times all words by them. No target exceeds ``max_copies`` times its source; what is cut
    off there is divided among the others by weight, until none is above.
    """
    # One row per source, sorted by how soon it fills up.
    everyone = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(filled), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1)))
        .withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everyone) * share - before("most"))
                    / (F.sum("weight").over(everyone) - before("weight")))
        # The first source that the level does not fill sets the level of all that follow.
        .withColumn("level", F.min_by("level", F.when(F.col("full_at") > F.col("level"), F.col("full_at"))).over(everyone))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row."""
    return F.transform(F.array(value), body)[0]


def _exchange(state: Column, doc: Column) -> Column:
    """One pivotal step between the open document of ``state`` and ``doc``.

    ``state`` has ``done``, the documents with whole copies so far, and ``open``, at most one
    document with a fraction. Words move up to the open document or down from it; the odds
    keep every document's expected copies, and one of the two ends at 0 or 1.
    """
    held = state["open"]
    up = F.least((1 - held["part"]) * held["mass"], doc["part"] * doc["mass"])
    down = F.least(held["part"] * held["mass"], (1 - doc["part"]) * doc["mass"])
    chance = F.pmod(F.xxhash64(held["key"], doc["key"]), F.lit(1 << 40)) / F.lit(float(1 << 40))
    moved = lambda x, words_in: x.withField("part", _snapped(x["part"] + words_in / x["mass"]))
    whole = lambda x: (x["part"] == 0) | (x["part"] == 1)
    settle = lambda pair: F.struct(
        F.concat(state["done"], F.filter(pair, whole)).alias("done"),
        F.get(F.filter(pair, lambda x: ~whole(x)), F.lit(0)).alias("open"),
    )
    exchanged = _let(
        F.struct(up.alias("up"), down.alias("down")),
        lambda m: _let(
            F.when(chance * (m["up"] + m["down"]) < m["down"], m["up"]).otherwise(-m["down"]),
            lambda words_in: _let(F.array(moved(held, words_in), moved(doc, -words_in)), settle),
        ),
    )
    return F.when(held.isNull(), F.struct(state["done"].alias("done"), doc.alias("open"))).otherwise(exchanged)


def _snapped(part: Column) -> Column:
    return F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part)


def _rounded(docs: DataFrame) -> DataFrame:
    """``source, doc`` with ``doc.part`` made 0 or 1, from ``source, doc`` with parts between."""
    kind = "struct<key:bigint,doc_id:{id},size:bigint,rows:bigint,mass:double,part:double>".format(
        id=docs.schema["doc"].dataType["doc_id"].dataType.simpleString()
    )
    size_class = F.floor(F.log2(F.col("doc.mass")) * CLASSES_PER_DOUBLING)
    classed = docs.withColumn("class", size_class)
    counts = settled(classed.groupBy("source", "class").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")))
    blocks = counts.agg(F.max("blocks")).first()[0] or 0
    left = (
        classed.alias("d")
        .join(counts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.class") == F.col("c.class")))
        .select("d.source", "d.class", "doc", F.pmod(F.col("doc.key"), F.col("blocks")).alias("block"))
    )
    start = F.struct(F.array().cast(f"array<{kind}>").alias("done"), F.lit(None).cast(kind).alias("open"))
    done = []
    while blocks:
        level = settled(
            left.groupBy("source", "class", "block")
            .agg(F.sort_array(F.collect_list("doc")).alias("docs"))
            .select("source", "class", "block", F.aggregate("docs", start, _exchange).alias("state"))
        )
        done.append(level.select("source", F.explode("state.done").alias("doc")))
        left = level.where("state.open is not null").select(
            "source", "class", F.col("state.open").alias("doc"), F.floor(F.col("block") / BLOCK_ROWS).alias("block")
        )
        blocks = 0 if blocks == 1 else -(-blocks // BLOCK_ROWS)
    # One document is left per size class; the words owed pass from large to small.
    owing = F.struct(F.array().cast(f"array<{kind}>").alias("done"), F.lit(0.0).alias("owed"))
    pay = lambda state, doc: _let(
        state["owed"] + doc["part"] * doc["mass"],
        lambda owed: _let(
            F.when(owed * 2 >= doc["mass"], 1.0).otherwise(0.0),
            lambda taken: F.struct(
                F.concat(state["done"], F.array(doc.withField("part", taken))).alias("done"),
                (owed - taken * doc["mass"]).alias("owed"),
            ),
        ),
    )
    last = (
        left.groupBy("source")
        .agg(F.sort_array(F.collect_list(F.struct("class", "doc")), asc=False).alias("docs"))
        .select("source", F.explode(F.aggregate(F.col("docs.doc"), owing, pay)["done"]).alias("doc"))
    )
    return reduce(DataFrame.unionByName, done, last)


def mix_plan(
    docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), max_copies: float = 2, seed: int = 42
) -> DataFrame:
    """How often each document occurs in a mix of all sources.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` with one row per row
    of ``docs``; ``size`` is the number of words (null text: 0) and ``taken`` is ``copies *
    size``. Rows that repeat the id, source and size of another share its number of copies.
    A document without words is copied as often as its source's whole copies say. A null
    source is a source of its own, and an empty table gives an empty plan.
    """
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    entries = settled(sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")))
    sources = source_targets(
        entries.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size")), share, weights, max_copies
    )
    sources = settled(
        sources.withColumn("each", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor(F.col("each") + 1e-9))
        .withColumn("part", F.greatest(F.col("each") - F.col("whole"), F.lit(0.0)))
    )
    doc = F.struct(
        F.xxhash64("doc_id", "size", F.lit(seed)).alias("key"),
        "doc_id",
        "size",
        "rows",
        (F.col("size") * F.col("rows")).cast("double").alias("mass"),
        _snapped(F.col("part")).alias("part"),
    )
    placed = entries.alias("e").join(sources.alias("s"), F.col("e.source").eqNullSafe(F.col("s.source")))
    placed = placed.select("e.source", doc.alias("doc"))
    open_part = (F.col("doc.part") > 0) & (F.col("doc.part") < 1) & (F.col("doc.mass") > 0)
    rounded = _rounded(placed.where(open_part)).unionByName(placed.where(~open_part))
    copies = (F.col("whole") + F.when(F.col("doc.size") > 0, F.col("doc.part")).otherwise(0)).cast("long")
    return (
        rounded.alias("r")
        .join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .select("doc.doc_id", "r.source", "doc.size", "source_size", "target", copies.alias("copies"),
                F.explode(F.sequence(F.lit(1), F.col("doc.rows"))).alias("row"))
        .drop("row")
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` repeated as :func:`mix_plan` says, columns unchanged."""
    plan = mix_plan(docs, **settings).select("doc_id", "source", "size", "copies").distinct().where("copies > 0")
    size = F.size(words(docs["text"])).cast("long")
    same = docs["doc_id"].eqNullSafe(plan["doc_id"]) & docs["source"].eqNullSafe(plan["source"]) & (size == plan["size"])
    return docs.join(plan, same).select(
        *(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), plan["copies"])).alias("_copy")
    ).drop("_copy")
