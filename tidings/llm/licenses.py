"""Licences of files: notices matched to templates by TF-IDF cosine, else inherited from a directory above."""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import text_or_empty, written

# Short notices as authors put them at the top of files or into licence files, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU General Public License as published by the Free Software Foundation, either version 3"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Licensed under the BSD 3-Clause License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
for code, words in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    TEMPLATES[f"CC-{code}-4.0"] = [f"Licensed under CC {code} 4.0",
                                   f"This work is licensed under a Creative Commons {words} 4.0 International License",
                                   f"Creative Commons {words} 4.0 International Public License"]
LEAST_COSINE = 0.8
TERM = r"[a-z0-9]+"
# Words of any English text; they say nothing about a licence.
COMMON_WORDS = ("a an and any are as at be but by for from has have if in is it may no not of on or other such that the "
                "then this to under was which will with you your").split()
LICENCE_FILES = r"(?i)^(licen[cs]e|copying)([-.].*)?$"
COPYRIGHT_LINE = r"(?im)^[^a-z0-9\n©]*+(?:copyright|c\)|©)[^a-z0-9\n<]*+(?:c\)|[0-9]{4}|<)[^\n]*+$"
COMMENT_LINES = r"(?m)(?:^[\t\x20]*+(?:#|//|\*|--|;|%)[^\n]*+\n?)++"
COMMENT_ENDS = r"/\*|\*/|<!--|-->|\"{3}|'{3}"
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*+(?=\n)"


def idf(templates_with: int, templates: int) -> float:
    return 1 + math.log((1 + templates) / (1 + templates_with))


def all_templates() -> list[tuple[str, str]]:
    """Licence and text of each template: short notices, file headers, their first paragraphs, and whole licences."""
    found = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    for file in sorted(package_files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), re.sub(COPYRIGHT_LINE, "", file.read_text("utf-8"))
        found.append((name.removesuffix(".header"), text))
        if name.endswith(".header"):
            found.append((name.removesuffix(".header"), text.split("\n\n")[0]))
        if name == "GPL-3.0":  # the Affero licence is this text under its own name, but for one section
            found.append(("AGPL-3.0", re.sub(r"(?i)GNU General", "GNU Affero General", text)))
    return found


def template_vectors() -> tuple[list[tuple[str, dict[str, float]]], dict[str, float]]:
    """Unit TF-IDF vector of each template with its licence, and the inverse document frequency of each term."""
    counted = [(name, Counter(t for t in re.findall(TERM, text.lower()) if t not in COMMON_WORDS))
               for name, text in all_templates()]
    weights = {term: idf(n, len(counted)) for term, n in Counter(t for _, counts in counted for t in counts).items()}
    vectors = []
    for name, counts in counted:
        vector = {term: n * weights[term] for term, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in vector.values()))
        vectors.append((name, {term: w / norm for term, w in vector.items()}))
    return vectors, weights


def anchor_terms(vectors: list[tuple[str, dict[str, float]]]) -> list[str]:
    """Terms of which every text close to a template has at least one.

    A text without them shares only the rest of the template's vector, whose length is below
    LEAST_COSINE. Terms that serve many templates are taken first, which keeps the list short.
    """
    anchors: set[str] = set()
    while True:
        gains = Counter()
        for _, vector in vectors:
            if sum(w * w for term, w in vector.items() if term not in anchors) >= LEAST_COSINE ** 2 - 1e-6:
                gains.update({term: w * w for term, w in vector.items() if term not in anchors})
        if not gains:
            return sorted(anchors)
        anchors.add(max(gains, key=lambda term: (gains[term], term)))


def possible_notices(text: Column, anchors: list[str]) -> Column:
    """The parts of a text that may be a notice: lines, comments, paragraphs of either, and the whole text.

    Lines that only name a copyright holder are left out of the longer parts. Null without any anchor term.
    """
    anchor = rf"(?i)(?<![a-z0-9])(?:{'|'.join(anchors)})(?![a-z0-9])"
    unix = F.regexp_replace(text, r"\r\n?", "\n")
    bare = F.regexp_replace(unix, COPYRIGHT_LINE, "")
    longer = F.concat(F.array(bare), F.split(bare, COMMENT_ENDS), F.regexp_extract_all(bare, F.lit(COMMENT_LINES), F.lit(0)))
    parts = F.concat(F.split(unix, "\n"), longer, F.flatten(F.transform(longer, lambda part: F.split(part, BLANK_LINE))))
    return F.when(text.rlike(anchor), F.array_distinct(F.filter(parts, lambda part: part.rlike(anchor))))


def match_notices(files: DataFrame) -> DataFrame:
    """The best licence of each file with a notice close to a template: (row, licence, cosine).

    ``files`` has ``row`` and ``notices``, the parts of its text that may be one.
    """
    spark = files.sparkSession
    vectors, weights = template_vectors()
    shares: dict[str, list[tuple[int, str, float]]] = {term: [] for term in weights}
    for n, (name, vector) in enumerate(vectors):
        for term, share in vector.items():
            shares[term].append((n, name, share))
    known = spark.createDataFrame([(term, weights[term], shares[term]) for term in sorted(weights)],
                                  "term string, idf double, shares array<struct<template:int,licence:string,share:double>>")
    lines = files.select("row", F.posexplode("notices").alias("line", "notice"))
    terms = (lines.select("row", "line", F.explode(F.regexp_extract_all(F.lower("notice"), F.lit(TERM), F.lit(0))).alias("term"))
             .where(~F.col("term").isin(COMMON_WORDS)).groupBy("row", "line", "term").count()
             .join(F.broadcast(known), "term", "left")
             .withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(idf(0, len(vectors))))))
    # The product of a notice with itself, under no template, gives its length; so terms are shuffled once.
    itself = F.array(F.struct(F.lit(None).cast("int").alias("template"), F.lit(None).cast("string").alias("licence"),
                              F.col("weight").alias("share")))
    dots = (terms.select("row", "line", "weight", F.explode(F.concat(itself, F.coalesce("shares", F.array()))).alias("with"))
            .groupBy("row", "line", "with.template", "with.licence").agg(F.sum(F.col("weight") * F.col("with.share")).alias("dot")))
    close = (dots.groupBy("row", "line")
             .agg(F.max(F.when(F.col("template").isNull(), F.sqrt("dot"))).alias("norm"),
                  F.max(F.when(F.col("template").isNotNull(), F.struct(F.round("dot", 9).alias("dot"), "licence"))).alias("best"))
             .select("row", "best.licence", F.round(F.col("best.dot") / F.col("norm"), 9).alias("cosine")))
    best = F.max(F.struct("cosine", "licence"))
    return (close.where(F.col("cosine") >= LEAST_COSINE).groupBy("row").agg(best.alias("best"))
            .select("row", "best.licence", "best.cosine"))


def inherit_licences(licensed: DataFrame, folders: DataFrame) -> DataFrame:
    """The licence of the nearest folder at or above each folder: (folder, inherited, inherited_from)."""
    parts = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("ancestor"))))
    return (folders.select("folder").distinct().select("folder", above.alias("above")).select("folder", "above.*")
            .join(licensed.select(F.col("folder").alias("ancestor"), "licence"), "ancestor")
            .groupBy("folder").agg(F.max(F.struct("depth", "ancestor", "licence")).alias("nearest"))
            .select("folder", F.col("nearest.licence").alias("inherited"), F.col("nearest.ancestor").alias("inherited_from")))


def scan_licences(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """The licence of each file: path, licence, cosine (of its own notice) and inherited_from (a folder).

    A file's own notice is the line, comment, paragraph or whole text closest to a template. A file without one takes the licence of
    the nearest folder at or above its own that has a licence file; where folders have several, the
    closest notice counts. Files under no licensed folder, with a null path or without any text and
    folder have a null licence. Repeated paths keep one row each, other columns are ignored, and an
    empty table gives no rows.
    """
    notices = possible_notices(text_or_empty(text), anchor_terms(template_vectors()[0]))
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    rows = written(files.select(
        F.col(path).alias("path"), F.monotonically_increasing_id().alias("row"), notices.alias("notices"),
        F.regexp_replace(F.regexp_replace(path, r"[^/]*$", ""), "/$", "").alias("folder"),
        name.rlike(LICENCE_FILES).alias("is_licence")), "notices")
    own = written(rows.drop("notices").join(match_notices(rows), "row", "left"), "licences")
    licensed = (own.where("is_licence AND licence IS NOT NULL").groupBy("folder")
                .agg(F.max(F.struct("cosine", "licence")).alias("best")).select("folder", "best.licence"))
    inherited = written(inherit_licences(licensed, own.where("licence IS NULL AND folder IS NOT NULL")), "inherited")
    return own.join(inherited, "folder", "left").select(
        "path", F.coalesce("licence", "inherited").alias("licence"), "cosine",
        F.when(F.col("licence").isNull(), F.col("inherited_from")).alias("inherited_from"))
