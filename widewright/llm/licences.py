"""Find the licence of every file from its own notices or its nearest licensed folder, with Spark SQL functions only.

Around every word that licence notices turn on (license, permission and the
like) a file is compared with known notices by the cosine of TF-IDF vectors.
Only as many words as the notice has are compared, laid so that this word falls
on the notice's own: line breaks, comment marks and the text around a notice
make no difference.  The words that name a licence and its version must be
there.  Document frequencies come from all files.  A denied notice ("not
licensed under ...") doesn't count, and a choice of licences is given as such
("MIT OR Apache-2.0").  A file without a notice of
its own takes the licence of the nearest folder above it that has a licence
file (LICENSE, COPYING, NOTICE and the like).
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names by which notices call a licence, after "licensed under" and the like.
_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    *((f"{name}-{version}.0", f"the {name} version {version}") for name, version in (
        ("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3),
    )),
    ("LGPL-2.0", "the GNU Library General Public License, version 2"),
    ("LGPL-2.1", "the LGPL version 2.1"),
    *((f"GFDL-{version}", f"the GNU Free Documentation License, version {version}") for version in ("1.2", "1.3")),
    ("CC0-1.0", "CC0 1.0"),
    *((f"CC-BY{short}-{version}", name) for short, long in (
        ("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"),
        ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"),
    ) for version in ("3.0", "4.0") for name in (
        f"CC BY{short} {version}", f"a Creative Commons Attribution{long} {version} International License",
    )),
)
_GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)
# Standard headers and titles, each with the words that tell it from others.
_HEADERS = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "hereby charge obtaining"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "purpose fee hereby"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License", "apache 2"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "apache 2 2004"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source binary permitted"),
    ("BSD-3-Clause", "contributors may be used to endorse or promote products derived from this software without specific prior written permission", "endorse promote"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions", "mozilla 2 definitions"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")", "contents mozilla 1"),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions", "mozilla 1 definitions"),
    ("Artistic-1.0", "The \"Artistic License\" Preamble The intent of this document is to state the conditions under which a Package may be copied", "artistic intent package"),
    ("CC0-1.0", "Public License Fallback. Should any part of the Waiver for any reason be judged legally invalid or ineffective", "fallback waiver invalid"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002", "documentation 1 2 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008", "documentation 1 3 2008"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989", "general public 1 1989"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991", "library public 2 1991"),
    ("GPL-2.0", _GNU.format("program", "General Public", "2"), "general public 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991", "general public 2 1991"),
    ("GPL-3.0", _GNU.format("program", "General Public", "3"), "general public 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007", "general public 3 june 2007"),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public", "2.1"), "lesser public 2 1"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999", "lesser public 2 1999"),
    ("LGPL-3.0", _GNU.format("library", "Lesser General Public", "3"), "lesser public 3"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007", "lesser public 3 2007"),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public", "3"), "affero public 3"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", "affero public 3 2007"),
)
# Words of names that don't tell licences apart.
_COMMON = {"the", "a", "license", "gnu", "version", "international", "0"}
# Every notice holds one of these words.
_ANCHORS = ("license", "licensed", "permission", "redistribution", "redistribute", "released", "distributed")
_STEMS = r"(?i)licen[cs]e|permission|redistribut|released|distributed"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|copyright)[^/]*$"
_PARTS = r"[^\p{L}\p{N}]+|v(?=[0-9])"  # "v2.0" and "GPLv3" hold the numbers 2 and 3


# A notice after one of these words, or after one of them and an auxiliary, is denied.
_DENIALS = ("not", "never", "no", "isn", "aren", "wasn", "neither", "nor", "cannot")
_BETWEEN = ("be", "been", "being", "longer", "yet", "t")


class Notice(NamedTuple):
    """A notice's words, and those among them that a text must hold."""

    licence: str
    words: list[str]
    needed: list[str]


def words(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+|v(?=[0-9])", text.lower()) if w]


def _notices() -> list[Notice]:
    found = [Notice(licence, words(text), needed.split()) for licence, text, needed in _HEADERS]
    for licence, name in _NAMES:
        needed = [w for w in words(name) if w not in _COMMON]
        found += [Notice(licence, [verb, "under", *words(name)], ["under", *needed]) for verb in ("licensed", "released", "distributed")]
    for licence in sorted({n.licence for n in found}):
        found.append(Notice(licence, ["spdx", "license", "identifier", *words(licence)], ["spdx", *words(licence)]))
    return found


NOTICES = _notices()
_MIDDLE = max(len(n.words) for n in NOTICES) + 2  # words on either side of an anchor: a notice and the two before it


def _short_names() -> dict[str, str]:
    """The licence of each way to name one in a list: with or without "license" and "version", or by identifier."""
    found = {}
    for licence, name in _NAMES:
        full = " ".join(w for w in words(name) if w not in ("the", "a"))
        for form in (full, full.removesuffix(" license"), full.replace(" version", ""), " ".join(words(licence))):
            found[form] = licence
    return found


SHORT_NAMES = _short_names()


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), _PARTS), "")


def _surroundings(files: DataFrame) -> DataFrame:
    """The words around each anchor, which stands in the middle: ``path, around``."""
    edge = F.array_repeat(F.lit(""), _MIDDLE)
    found = files.where(F.col("text").rlike(_STEMS)).select("path", F.concat(edge, _terms(F.col("text")), edge).alias("terms"))
    places = F.filter(F.transform("terms", lambda t, i: F.when(t.isin(*_ANCHORS), i)), lambda i: i.isNotNull())
    around = F.transform(places, lambda i: F.slice("terms", i + 1 - _MIDDLE, F.lit(2 * _MIDDLE + 1)))
    return found.select("path", F.explode(around).alias("around"))


def _combined(around: DataFrame) -> DataFrame:
    """Licences that a file names together, joined by "or" or "and": ``path, names, expression``."""
    name = "(?:" + "|".join(sorted(SHORT_NAMES, key=len, reverse=True)) + ")(?: license)?(?= |$)"
    said = F.array_join(F.array_remove(F.slice("around", _MIDDLE + 1, _MIDDLE + 1), ""), " ")
    licences = F.create_map(*[F.lit(x) for pair in SHORT_NAMES.items() for x in pair])
    found = around.select("path", said.alias("said")).where(F.col("said").rlike(" (or|and) "))
    forms = []
    for joint in ("or", "and"):
        listed = F.regexp_extract("said", rf"^(?:\S+ ){{1,5}}?({name}(?: {joint} (?:the |a )?{name})+)", 1)
        names = F.transform(F.split(listed, f" {joint} (?:the |a )?"), lambda n: F.coalesce(licences[n], licences[F.regexp_replace(n, " license$", "")]))
        forms.append(F.when(listed != "", F.struct(names.alias("names"), F.array_join(names, f" {joint.upper()} ").alias("expression"))))
    return (
        found.select("path", F.coalesce(*forms).alias("form")).where("form IS NOT NULL")
        .groupBy("path").agg(F.max_by("form", F.struct(F.size("form.names"), "form.expression")).alias("form")).select("path", "form.*")
    )


def declared(files: DataFrame, at_least: float = 0.6) -> DataFrame:
    """The closest licence of each file with a notice: ``path, licence, score``; of equally close ones the longest notice's.

    Where the file names that licence in one list with others, all are given: ``MIT OR Apache-2.0``.
    """
    spark = files.sparkSession
    notices = spark.createDataFrame([(i, *n) for i, n in enumerate(NOTICES)], "notice int, licence string, words array<string>, needed array<string>")
    terms = notices.select(F.explode("words").alias("term")).distinct()
    # How many files hold each notice term; the result has one row per term.
    found = files.select(F.explode(F.array_distinct(_terms(F.coalesce("text", F.lit(""))))).alias("term"))
    frequency = found.join(F.broadcast(terms), "term").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    total = files.count()

    def weighted(df: DataFrame, *keys: str) -> DataFrame:
        """TF-IDF weights; a term outside all notices weighs as little as one that every file holds."""
        return (
            df.select(*keys, F.explode("words").alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))
            .join(F.broadcast(terms.withColumn("known", F.lit(True))), "term", "left").join(F.broadcast(frequency), "term", "left")
            .select(*keys, "term", (F.col("tf") * (1 + F.when(
                F.col("known"), F.log((1 + total) / (1 + F.coalesce("df", F.lit(0))))
            ).otherwise(0))).alias("w"))
        )

    model = weighted(notices, "notice")
    norms = model.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("notice_norm"))
    model = model.withColumnRenamed("w", "notice_w")
    # Each notice laid on the text by each of its anchors.
    laid = spark.createDataFrame(
        [(i, w, at, len(n.words), n.needed) for i, n in enumerate(NOTICES) for at, w in enumerate(n.words) if w in _ANCHORS],
        "notice int, anchor string, at int, size int, needed array<string>",
    )
    around = _surroundings(files)
    start = F.lit(_MIDDLE + 1) - F.col("at")
    window = F.slice("around", start, F.col("size"))
    before, earlier = (F.try_element_at("around", start - i) for i in (1, 2))
    denied = before.isin(*_DENIALS) | (before.isin(*_BETWEEN) & earlier.isin(*_DENIALS))
    # Equal windows are compared once, however many files hold them.
    windows = (
        around.withColumn("anchor", F.col("around")[_MIDDLE]).join(F.broadcast(laid), "anchor")
        .where(~F.coalesce(denied, F.lit(False)))
        .select("path", "notice", "needed", F.array_remove(window, "").alias("words"))
        .where(F.size(F.array_except("needed", "words")) == 0)
        .select("path", "notice", "words", F.xxhash64("words").alias("key"))
    )
    weights = weighted(windows.select("key", "notice", "words").distinct(), "key", "notice")
    scores = (
        weights.join(F.broadcast(model), ["notice", "term"], "left").groupBy("key", "notice")
        .agg(F.sum(F.col("w") * F.col("notice_w")).alias("product"), F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
        .join(F.broadcast(norms), "notice")
        .withColumn("score", F.least(F.lit(1.0), F.round(F.col("product") / F.col("norm") / F.col("notice_norm"), 9)))
        .where(F.col("score") >= at_least)
        .join(F.broadcast(notices.select("notice", "licence", F.size("words").alias("size"))), "notice")
    )
    closest = (
        windows.select("path", "key", "notice").join(scores, ["key", "notice"])
        .groupBy("path").agg(F.max(F.struct("score", "size", "licence")).alias("best"))
    )
    together = F.when(F.array_contains("names", F.col("best.licence")), F.col("expression"))
    return closest.join(_combined(around), "path", "left").select("path", F.coalesce(together, "best.licence").alias("licence"), "best.score")


def file_licences(files: DataFrame, at_least: float = 0.6) -> DataFrame:
    """The licence of every file of ``files`` (``path, text``): ``path, licence, score, origin``.

    ``origin`` is ``file`` for a notice of its own, else the folder whose
    licence file applies.  Without either, and for a NULL path, licence and
    origin are NULL.  Of several licence files in a folder the closest match
    counts, ties by name.  Rows that repeat a path keep their number and share
    the closest match of their texts.
    """
    own = declared(files, at_least)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    roots = own.where(F.col("path").rlike(_LICENCE_FILE)).groupBy(folder.alias("origin")).agg(
        F.max(F.struct("score", "licence")).alias("best")
    )
    # Folders, far fewer than files, look for the nearest licensed one above them.
    folders = files.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    inherited = (
        folders.select("folder", F.posexplode(above).alias("depth", "origin")).join(roots, "origin")
        .groupBy("folder").agg(F.max(F.struct("depth", "origin", "best")).alias("nearest"))
    )
    joined = files.select("path", folder.alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
    has_own = F.col("licence").isNotNull()
    return joined.select(
        "path",
        F.coalesce("licence", "nearest.best.licence").alias("licence"),
        F.coalesce("score", "nearest.best.score").alias("score"),
        F.when(has_own, F.lit("file")).otherwise(F.col("nearest.origin")).alias("origin"),
    )
