"""Licence notices in whole texts, found by an exact set-similarity join with licence templates.

A text block is any run of as many words as a template has, and half as many again for a long template,
so that words may be added or changed. It matches if it holds enough of the template's distinct words; all
blocks that do so are found. For that, the words of all templates are put in order of their frequency in
the whole corpus, rarest first. A block that misses at most m of a template's words must hold one of its
m + 1 rarest, its prefix. So blocks are compared only around prefix words, in texts that are long enough,
and only if the words around could make up a match at all.

Notices of related licences differ in a word or two, fewer than a match may miss. So a block of a long
template counts for a licence only if it also holds the words that tell it from its relatives.

The templates are few and fixed, so they travel with the query as literals: the join runs within each
document's row, moves no text between machines, and uses Spark's own functions only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
THRESHOLD = 0.85
# Templates of so few distinct words must stand whole: one word can be the name of another licence.
SHORT = 8

# Phrases that name a licence wherever their words stand one after the other.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

GNU_NOTICE = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
              "Free Software Foundation, either version {} of the License")
CC_NOTICE = "licensed under a Creative Commons {} 4.0 International License"

# Customary notices and opening sentences of common licences.
TEMPLATES = [
    ("mit", "under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache-2", "Apache License, Version 2.0"),
    ("gpl-3", "GNU General Public License version 3"),
    ("gpl-3", GNU_NOTICE.format("General Public License", "3")),
    ("gpl-2", "GNU General Public License version 2"),
    ("gpl-2", GNU_NOTICE.format("General Public License", "2")),
    ("lgpl-3", "GNU Lesser General Public License version 3"),
    ("lgpl-3", GNU_NOTICE.format("Lesser General Public License", "3")),
    ("lgpl-2.1", "GNU Lesser General Public License version 2.1"),
    ("lgpl-2.1", GNU_NOTICE.format("Lesser General Public License", "2.1")),
    ("lgpl-2", "GNU Library General Public License version 2"),
    ("lgpl-2", GNU_NOTICE.format("Library General Public License", "2")),
    ("agpl-3", "GNU Affero General Public License version 3"),
    ("agpl-3", GNU_NOTICE.format("Affero General Public License", "3")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nc-sa", "CC BY-NC-SA"),
    ("cc-by-nc-nd", "CC BY-NC-ND"),
    ("cc-by", CC_NOTICE.format("Attribution")),
    ("cc-by-nc", CC_NOTICE.format("Attribution-NonCommercial")),
    ("cc-by-sa", CC_NOTICE.format("Attribution-ShareAlike")),
    ("cc-by-nd", CC_NOTICE.format("Attribution-NoDerivatives")),
    ("cc-by-nc-sa", CC_NOTICE.format("Attribution-NonCommercial-ShareAlike")),
    ("cc-by-nc-sa", CC_NOTICE.format("Attribution-Non-Commercial-Share-Alike")),
    ("cc-by-nc-nd", CC_NOTICE.format("Attribution-NonCommercial-NoDerivatives")),
    ("cc-by-nc-nd", CC_NOTICE.format("Attribution-Non-Commercial-No-Derivatives")),
]

# What the words of a long passage, joined by spaces, must hold to count for a licence that has close relatives.
VERSION = r"\b(version|v|license) ?"
GPL = r"(?=.*((?<!\b(lesser|library|affero) (general )?)public license|\bgpl\b))"
BY, NC, SA, ND = r"\b(attribution|commons by)", r" (non ?commercial|nc)\b", r" (share ?alike|sa)\b", r" (no ?deriv\w*|nd)\b"
TELLING = {
    "gpl-3": rf"(?s)^{GPL}.*{VERSION}3\b",
    "gpl-2": rf"(?s)^{GPL}.*{VERSION}2\b",
    "lgpl-3": rf"(?s)^(?=.*\b(lesser|lgpl)\b).*{VERSION}3\b",
    "lgpl-2.1": rf"(?s)^(?=.*\b(lesser|lgpl)\b).*{VERSION}2 1\b",
    "lgpl-2": rf"(?s)^(?=.*\b(lesser|library) general\b).*{VERSION}2\b(?! 1\b)",
    "agpl-3": rf"(?s)^(?=.*\b(affero|agpl)\b).*{VERSION}3\b",
    "mpl-2": r"(?s)\bmozilla\b.*\b2\b",
    "cc-by": rf"{BY}\b(?!{NC}|{SA}|{ND})",
    "cc-by-nc": rf"{BY}{NC}(?!{SA}|{ND})",
    "cc-by-sa": rf"{BY}{SA}",
    "cc-by-nd": rf"{BY}{ND}",
    "cc-by-nc-sa": rf"{BY}{NC}{SA}",
    "cc-by-nc-nd": rf"{BY}{NC}{ND}",
}


def words_of(text: Column) -> Column:
    """Words in order; null counts as empty. No letter outside ASCII turns into a separator when lower-cased."""
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), SEPARATORS), lambda w: w != "")


def template_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def word_counts(texts: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """How often each template word occurs in all texts; ``texts`` has the array column ``words``."""
    each = texts.select(F.explode("words").alias("word")).where(F.col("word").isin(*vocabulary))
    return {r["word"]: r["count"] for r in each.groupBy("word").count().collect()}


def block_length(words: Sequence[str]) -> int:
    """Words of a text block that is compared with this template."""
    return len(words) + (len(words) // 2 if len(set(words)) > SHORT else 0)


def template_index(counts: dict[str, int], templates: Sequence[tuple[str, str]], threshold: float) -> list[tuple]:
    """(prefix word, label, distinct words, words needed, length of a block) for each prefix word."""
    index = []
    for label, text in templates:
        words = template_words(text)
        distinct = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        needed = len(distinct) if len(distinct) <= SHORT else math.ceil(threshold * len(distinct) - 1e-9)
        index += [(w, label, distinct, needed, block_length(words)) for w in distinct[: len(distinct) - needed + 1]]
    return index


def find_notices(
    docs: DataFrame, text: str = "text", templates: Sequence[tuple[str, str]] = tuple(TEMPLATES), threshold: float = THRESHOLD,
) -> DataFrame:
    """Adds ``notices``: n_words, places (start and label of each phrase), matches (start, label and share of template words).

    Texts that are null or hold no word get no places and no matches. An own column ``notices`` is replaced;
    all others and repeated rows stay.
    """
    vocabulary = sorted({w for _, t in templates for w in template_words(t)})
    texts = docs.withColumn("notices", words_of(F.col(text)))
    index = template_index(word_counts(texts.select(F.col("notices").alias("words")), vocabulary), templates, threshold)
    anchors = sorted({entry[0] for entry in index} | {p.split()[-1] for p in PHRASES.values()})
    entries = F.array(*(
        F.struct(F.lit(w).alias("word"), F.lit(label).alias("label"), F.array(*map(F.lit, distinct)).alias("distinct"), F.lit(needed).alias("needed"),
                 F.lit(length).alias("length"), F.lit(TELLING.get(label, "") if len(distinct) > SHORT else "").alias("telling"))
        for w, label, distinct, needed, length in index))
    words = F.col("notices")
    some = F.arrays_overlap(words, F.array(*map(F.lit, anchors)))

    def shared(entry: Column, start: Column, length: Column) -> Column:
        return F.size(F.array_intersect(entry["distinct"], F.slice(words, start + 1, length)))

    def enough(entry: Column, start: Column) -> Column:
        held = F.array_join(F.slice(words, start + 1, entry["length"]), " ")
        return (shared(entry, start, entry["length"]) >= entry["needed"]) & ((entry["telling"] == "") | F.regexp_like(held, entry["telling"]))

    def best_block(place: Column, entry: Column) -> Column:
        """Start, label and share of the best matching block that the prefix word lies in, the first of equals; else a null start."""
        first = F.greatest(place - entry["length"] + 1, F.lit(0))
        around = shared(entry, first, place + entry["length"] - first)
        starts = F.when(around >= entry["needed"], F.filter(F.sequence(first, place), lambda s: enough(entry, s)))
        best = F.array_max(F.transform(starts, lambda s: F.struct(shared(entry, s, entry["length"]).alias("shared"), (-s).alias("before"))))
        return F.struct((-best["before"]).alias("start"), entry["label"].alias("label"), (best["shared"] / F.size(entry["distinct"])).alias("share"))

    standing = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("i"), w.alias("w"))), lambda x: x["w"].isin(*anchors))
    fitting = lambda x: F.filter(entries, lambda e: (e["word"] == x["w"]) & (F.size(words) >= e["needed"]))
    matches = F.filter(F.flatten(F.transform(F.col("standing"), lambda x: F.transform(fitting(x), lambda e: best_block(x["i"], e)))), lambda m: m["start"].isNotNull())

    def phrase_places(label: str, phrase: str) -> Column:
        """A phrase stands where its last word does and the others come before it."""
        parts = phrase.split()
        starts = F.filter(F.col("standing"), lambda x: reduce(and_, (
            F.get(words, x["i"] - (len(parts) - 1 - k)).eqNullSafe(F.lit(p)) for k, p in enumerate(parts))))
        return F.transform(starts, lambda x: F.struct((x["i"] - (len(parts) - 1)).alias("start"), F.lit(label).alias("label")))

    places = F.concat(*(phrase_places(label, phrase) for label, phrase in PHRASES.items()))
    own = [c for c in docs.columns if c != "notices"]
    found = texts.select(F.struct(*own).alias("own"), "notices", F.when(some, standing).alias("standing"))
    return found.select("own.*", F.struct(
        F.size("notices").alias("n_words"), F.when(F.col("standing").isNotNull(), places).alias("places"),
        F.when(F.col("standing").isNotNull(), matches).alias("matches")).alias("notices"))


def run_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document: places of the fixed phrases, and all labels with the best match."""
    found = find_notices(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "notices")
    places = F.coalesce("notices.places", F.array().cast("array<struct<start:int,label:string>>"))
    starts, base = F.transform(places, lambda p: p["start"].cast("long")), F.transform(places, lambda p: p["label"])
    matches = F.coalesce("notices.matches", F.array().cast("array<struct<start:int,label:string,share:double>>"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", F.col("notices.n_words").cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform(matches, lambda m: m["label"]))).alias("labels"),
        F.greatest(F.when(F.size(places) > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max(F.transform(matches, lambda m: m["share"])), F.lit(0.0))).alias("score"))
