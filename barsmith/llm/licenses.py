"""Licence scans: notices found by TF-IDF cosine, and licence files that cover the directories below them.

Every passage of a file is compared with templates of licence notices.  Weights
come from the number of files a word occurs in, counted over all files.  A
template's heaviest words are its telling ones: a passage without any of them
can't reach the threshold, so only passages that hold one are compared.  Files
without a notice of their own take the licence of the nearest directory above
them that has a licence file.  Everything is SQL functions: no Python runs on
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.lineage import checkpointed

#: Lowest cosine at which a passage counts as a template's notice.
THRESHOLD = 0.75
#: Bins in which files are counted by word; the counts are one row of as many numbers whatever the corpus holds.
BINS = 1 << 16
#: Parts into which the files of one directory are dealt when they look up their directory's licence.
PARTS = 16
#: What a licence file stands for that resembles no template.
UNKNOWN = "unknown"

#: Usual one-sentence notices by licence.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
    "proprietary": "All rights reserved.",
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Titles of whole licence texts, and the sentences that stand in them or in the usual file headers.
STANDARD_TEXTS = [
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public License", 3)),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-1.0", _GNU_HEADER.format("General Public License", 1)),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", _GNU_HEADER.format("General Public License", 2)),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", 3)),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.0", _GNU_HEADER.format("Library General Public License", 2)),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", 3)),
    ("MIT", "MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|copyright)([-_.][^/]*)?\z"
_PASSAGE_END = r"\n|(?<=[.!?;])[ \t\r]+"
_NOT_WORD = r"[\x00-/:-@\[-`{-\x7F]+"
#: A line without words, such as an empty line of a comment, or the end of a sentence.
_BLOCK_END = r"\n[\x00-/:-@\[-`{-\x7F]*\n|(?<=[.!?])[ \t\r\n]+"


def notice_templates(spark: SparkSession) -> DataFrame:
    """``license, text`` of the usual notices and standard texts; add rows to know more licences."""
    return spark.createDataFrame([*NOTICES.items(), *STANDARD_TEXTS], "license string, text string")


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; anything beyond ASCII counts as a letter."""
    return F.array_remove(F.split(F.lower(text), _NOT_WORD), "")


def _bin(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BINS)).cast("int")


def license_model(files: DataFrame, templates: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row: ``rarity`` of words by bin, ``templates`` as unit vectors, and all their ``telling`` words.

    Templates without a word are ignored, and repeated ones don't matter.  They
    are held in memory by every task: a few hundred notices or licence texts.
    """
    own = F.array_distinct(F.transform(_words(F.coalesce("text", F.lit(""))), _bin))
    # Bin -1 counts the files.
    counts = files.select(F.explode(F.concat(F.array(F.lit(-1)), own)).alias("bin")).groupBy("bin").agg(F.count("*").alias("n"))
    bins = files.sparkSession.range(-1, BINS).select(F.col("id").cast("int").alias("bin")).join(counts, "bin", "left")
    table = bins.agg(F.array_sort(F.collect_list(F.struct("bin", F.coalesce("n", F.lit(0)).alias("n")))).alias("bins"))
    rarity = table.select(
        F.transform(F.slice("bins", 2, BINS), lambda x: 1 + F.log((1 + F.get("bins", F.lit(0))["n"]) / (1 + x["n"]))).alias("rarity")
    )
    terms = (
        templates.select("license", F.col("text").alias("template"), F.explode(_words(F.col("text"))).alias("word"))
        .groupBy("license", "template", "word")
        .agg(F.count("*").alias("n"))
        .withColumn("rarity", rarity.scalar())
        .withColumn("weight", F.col("n") * F.get("rarity", _bin(F.col("word"))))
    )
    vectors = (
        terms.groupBy("license", "template")
        .agg(F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("terms"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
        .select(
            "license",
            F.transform("terms", lambda x: F.struct((x["weight"] / F.col("norm")).alias("weight"), x["word"].alias("word"))).alias("terms"),
        )
    )
    # A word is telling if it and the lighter ones together could reach the threshold.
    rest = lambda i: F.aggregate(F.slice("terms", i + 1, F.size("terms")), F.lit(0.0), lambda total, x: total + x["weight"] ** 2)
    telling = F.filter("terms", lambda _, i: rest(i) >= threshold**2 - 1e-9)
    known = vectors.select(
        F.struct("license", F.map_from_entries(F.transform("terms", lambda x: F.struct(x["word"], x["weight"]))).alias("weights")).alias("vector"),
        F.transform(telling, lambda x: x["word"]).alias("telling"),
    )
    return known.agg(
        F.collect_list("vector").alias("templates"), F.array_distinct(F.flatten(F.collect_list("telling"))).alias("telling")
    ).withColumn("rarity", rarity.scalar())


def _closest(words: Column) -> Column:
    """The template nearest to a passage's sorted words: ``distance`` (the cosine, negated) and ``license``."""
    rarity = lambda word: F.get("model.rarity", _bin(word))
    # The k-th occurrence of a word adds 2k - 1, so that n occurrences add up to n squared.
    start = F.struct(F.lit("").alias("last"), F.lit(0).alias("k"), F.lit(0.0).alias("total"))

    def add(state: Column, word: Column) -> Column:
        k = F.when(state["last"] == word, state["k"] + 1).otherwise(1)
        return F.struct(word.alias("last"), k.alias("k"), (state["total"] + (2 * k - 1) * rarity(word) ** 2).alias("total"))

    norm = F.aggregate(words, start, add, lambda state: F.sqrt(state["total"]))
    product = lambda weights: F.aggregate(
        words, F.lit(0.0), lambda total, word: total + rarity(word) * F.coalesce(F.try_element_at(weights, word), F.lit(0.0))
    )
    products = F.transform("model.templates", lambda t: F.struct((-product(t["weights"])).alias("distance"), t["license"].alias("license")))
    return F.transform(F.array(F.array_min(products)), lambda x: F.struct((x["distance"] / norm).alias("distance"), x["license"].alias("license")))[0]


def find_notices(files: DataFrame, model: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``file, path, notices, similarity``: the licences whose notices a file's text holds.

    ``file`` is the row without its text.  A passage is a line or a sentence, also
    one that runs over several lines; of a licence file, the whole text is one more.  Each passage counts for the
    nearest template only, ties for the first licence by name.
    """
    text = F.lower(F.coalesce("text", F.lit("")))
    telling = lambda passage: F.exists("model.telling", lambda word: F.contains(passage, word))
    others = [name for name in files.columns if name not in ("text", "path")]
    # Generated columns aren't computed again where later steps use them.
    split = files.select(F.struct("path", *others).alias("file"), "path", F.explode(F.array(text)).alias("text")).withColumn(
        "model", model.select(F.struct("*")).scalar()
    )
    passages = F.when(telling(F.col("text")), F.filter(F.array_union(F.split("text", _PASSAGE_END), F.split("text", _BLOCK_END)), telling)).otherwise(F.array().cast("array<string>"))
    whole = F.when(F.col("path").rlike(_LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    worded = split.withColumn(
        "passages", F.explode(F.array(F.filter(F.transform(F.concat(passages, whole), lambda p: F.sort_array(_words(p))), lambda w: F.arrays_overlap(w, "model.telling"))))
    )
    near = worded.select(
        "file", "path", F.explode(F.array(F.filter(F.transform("passages", _closest), lambda x: x["distance"] <= 1e-9 - threshold))).alias("found")
    )
    return near.select(
        "file", "path",
        F.array_sort(F.array_distinct(F.transform("found", lambda x: x["license"]))).alias("notices"),
        (-F.array_min("found")["distance"]).alias("similarity"),
    )


def _directory(path: Column) -> Column:
    """The part of a path before its last slash; empty at the top, and for a null path."""
    return F.coalesce(F.regexp_extract(path, r"(?s)\A(.*)/", 1), F.lit(""))


def scan_licenses(files: DataFrame, templates: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``file, licenses, covered_by, similarity`` for every row of ``files`` (``path, text`` and any others).

    A file's own notices count first; ``covered_by`` is then its own path.  Else
    it takes all licences of the nearest directory above it with licence files,
    and ``covered_by`` names that directory.  A licence file like no template
    makes its directory's licence "unknown" instead of passing on that of a
    directory further up.  Without either, ``licenses`` is empty and
    ``covered_by`` null.  A null text is empty, a null path lies at the top, and
    repeated rows stay, each with its result.
    """
    noticed = checkpointed(
        find_notices(files, license_model(files, templates, threshold), threshold).withColumn("directory", _directory(F.col("path")))
    )
    licensed = (
        noticed.where(F.col("path").rlike(_LICENSE_FILE))
        .select("directory", F.explode(F.when(F.size("notices") > 0, F.col("notices")).otherwise(F.array(F.lit(UNKNOWN)))).alias("license"))
        .groupBy(F.col("directory").alias("above"))
        .agg(F.array_sort(F.collect_set("license")).alias("inherited"))
    )
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        noticed.select("directory").distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "inherited"), F.length("above")).alias("cover"))
        .select("directory", "cover", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    )
    placed = noticed.withColumn("part", F.pmod(F.xxhash64("path"), F.lit(PARTS)).cast("int"))
    own = F.size("notices") > 0
    return placed.join(nearest, ["directory", "part"], "left").select(
        "file",
        F.when(own, F.col("notices")).otherwise(F.coalesce("cover.inherited", F.array().cast("array<string>"))).alias("licenses"),
        F.when(own, F.col("path")).otherwise(F.col("cover.above")).alias("covered_by"),
        "similarity",
    )
