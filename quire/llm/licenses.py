"""Find licence notices in documents by MinHash bands over overlapping text windows.

A template of n shingles is looked for in windows of twice its (rounded up) length that
overlap by half, so every occurrence lies whole in some window. If a window has at least
80% of a template's shingles, the two share at least 36% of all their shingles, which is
the chance that one MinHash agrees. With BANDS bands of one MinHash each, a template is missed
in less than one case in ten thousand. Every retrieved template is then checked by counting
its shingles in the window. Licences of one family share most of their words, so of
relatives found at one place only the one that fits best is reported.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 24

# Notices of common public licences: short references and the opening terms of the full texts.
_GNU = (
    ("AGPL-3.0", "Affero General", "3"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Released under the BSD License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC0-1.0", "Released under CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"),
    *((name, f"licensed under the GNU {kind} Public License, version {version}") for name, kind, version in _GNU),
    *((name, f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by "
             f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version")
      for name, kind, version in _GNU),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}")
      for short in _CREATIVE_COMMONS for version in _CC_VERSIONS),
    *((f"CC-{short}-{version}", f"licensed under a Creative Commons {kind} {version} {scope} License")
      for short, kind in _CREATIVE_COMMONS.items() for version, scope in _CC_VERSIONS.items()),
)


def shingles(text: Column) -> Column:
    """Hashes of all five-word sequences; a word is a run of a-z and 0-9, whatever its case."""
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \n\t.")), "[^a-z0-9]+", -1)
    return F.transform(
        F.array(words),
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(0))),
            lambda first, i: F.xxhash64(first, *(F.get(w, i + n) for n in range(1, SHINGLE_WORDS))),
        ),
    )[0]


def _bands(hashes: Column) -> Column:
    """One ``band, value`` for every band: the smallest of the hashes under the band's own order."""
    least = lambda band: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(band))))
    return F.array(*(F.struct(F.lit(band).alias("band"), least(band).alias("value")) for band in range(BANDS)))


def _prepared(spark: SparkSession, templates: Iterable[tuple[str, str]]) -> DataFrame:
    """``license, wanted, length``: a template's distinct shingles and the least power of two that holds them."""
    read = spark.createDataFrame(list(templates), "license string, text string").select(
        "license", F.array_distinct(shingles(F.col("text"))).alias("wanted")
    )
    doubling = F.ceil(F.log2(F.size("wanted").cast("double")))
    return read.where(F.size("wanted") > 0).withColumn("length", F.pow(F.lit(2.0), doubling).cast("int"))


def _families(templates: list[set[int]]) -> list[int]:
    """A number for each template, the same for those that share half of the shorter one's shingles, directly or not."""
    family = list(range(len(templates)))
    for at, one in enumerate(templates):
        for before in range(at):
            if 2 * len(one & templates[before]) >= min(len(one), len(templates[before])):
                old, new = family[at], family[before]
                family = [new if f == old else f for f in family]
    return family


def license_notices(docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id, license, containment, word`` for every licence a document mentions.

    ``containment`` is the share (0.8 or more) of a template's five-word shingles that stand
    together in the text, and ``word`` roughly where, from 0; the best place counts, the first
    among equals. A licence is left out where a relative, such as another version of it, has
    a greater share at the same place; equals are all reported. Documents without notices, with null or empty texts included, have no
    row, and rows with one id, or without any, are reported as one document. ``templates``
    are ``(license, text)`` pairs; those under five words cannot be found and are ignored.
    """
    known = _prepared(docs.sparkSession, templates).collect()
    if not known:
        return docs.sparkSession.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                     "license string, containment double, word int")
    families = _families([set(t["wanted"]) for t in known])
    reach = 2 * max(t["length"] for t in known)
    # The templates are a short list given by the caller, so they go to every task.
    wanted = F.broadcast(
        docs.sparkSession.createDataFrame(
            [(*t, family) for t, family in zip(known, families)],
            "license string, wanted array<bigint>, length int, family int",
        )
        .select("license", "wanted", "length", "family", F.inline(_bands(F.col("wanted"))))
    )
    any_wanted = F.split(F.lit(",".join(sorted({str(h) for t in known for h in t["wanted"]}))), ",").cast("array<bigint>")
    cut = lambda length: F.transform(
        F.sequence(F.lit(0), F.size("hashes") - 1, F.lit(length)),
        lambda at: F.struct(
            F.lit(length).alias("length"), at.alias("word"), F.slice("hashes", at + 1, 2 * length).alias("window")
        ),
    )
    starts = F.flatten(F.array(*map(cut, sorted({t["length"] for t in known}))))
    # A text or window without a single wanted shingle cannot contain a template; exploding the
    # array as one value keeps this filter from computing the shingles again.
    texts = docs.select("doc_id", F.explode(F.array(shingles(F.col("text")))).alias("hashes"))
    windows = (
        texts.where(F.arrays_overlap("hashes", any_wanted))
        .select("doc_id", F.inline(starts))
        .where(F.arrays_overlap("window", any_wanted))
        .select("doc_id", "length", "word", "window", F.inline(_bands(F.col("window"))))
    )
    containment = F.size(F.array_intersect("wanted", "window")) / F.size("wanted")
    near = Window.partitionBy("doc_id", "family").orderBy("word").rangeBetween(-reach, reach)
    return (
        windows.join(wanted, ["length", "band", "value"])
        .select("doc_id", "license", "family", containment.alias("containment"), "word")
        .where(F.col("containment") >= MIN_CONTAINMENT)
        .groupBy("doc_id", "license", "family", "word")
        .agg(F.max("containment").alias("containment"))
        .withColumn("best", F.max("containment").over(near))
        .where("containment = best")
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min_by("word", F.struct(-F.col("containment"), F.col("word"))).alias("word"))
    )
