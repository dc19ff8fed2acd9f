"""Licence notices against a plain search of every passage."""

import random
import re

import regex

from lossaudit.llm import license_notices as notices

MIT = notices.TEMPLATES[1][1]
TEXTS = [
    "Released under the MIT License.", "UNDER_the--MIT\nlicense; under the mit license under the mit", "cc by nc cc by nc", "Apache License, Version 2.0",
    "apache license version 22", "GNU General Public License, version 3.", "the GNU Lesser General Public License, version 3", MIT,
    "Some words before. " * 40 + MIT.replace(" hereby", "").replace("charge", "cost") + " and after" * 30, MIT[: len(MIT) // 2], "", None, "...", "É under thé mit license",
    "mit " * 3000 + "under the mit license",
]


def plain_words(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_phrases_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, notices string")
    got = {r.doc_id: r for r in notices.find_notices(docs).collect()}
    for i, text in enumerate(TEXTS):
        words, places = plain_words(text), []
        for label, phrase in notices.PHRASES.items():
            parts = phrase.split()
            places += [(k, label) for k in range(len(words)) if words[k : k + len(parts)] == parts]
        assert got[i].notices.n_words == len(words) and got[i].text == text
        assert sorted((p.start, p.label) for p in got[i].notices.places or []) == sorted(places), text
    labels = [sorted({m.label for m in got[i].notices.matches or []}) for i in range(len(TEXTS))]
    assert labels[:10] == [["mit"], ["mit"], ["cc-by-nc"], ["apache-2"], [], ["gpl-3"], ["lgpl-3"], ["mit"], ["mit"], []]
    assert labels[10:] == [[], [], [], [], ["mit"]]


def test_templates_equal_a_plain_search_of_all_blocks(spark):
    r = random.Random(4)
    gnu, isc = notices.GNU_NOTICE.format("General Public License", "3"), dict(reversed(notices.TEMPLATES))["isc"]
    texts = []
    for source in (MIT, gnu, isc, "under the MIT License", notices.CC_NOTICE.format("Attribution-ShareAlike")) * 12:
        words = source.split()
        for _ in range(r.randrange(0, 16)):  # words added, dropped and moved
            at = r.randrange(len(words))
            if r.random() < 0.6:
                words.insert(at, r.choice(["also", "here", "software", "2", "or"]))
            elif len(words) > 3:
                words.insert(r.randrange(len(words)), words.pop(at))
        texts.append(" ".join(["Some words before."] * r.randrange(0, 9) + words + ["and after"] * r.randrange(0, 9)))
    texts.append("Permission is hereby granted, free of charge, to any person obtaining a copy of this software (which we wrote in our own spare time, "
                 "over many years) and associated documentation files, to deal in the Software without restriction")

    def plain(text):
        words, found = plain_words(text), set()
        for label, template in notices.TEMPLATES:
            own = notices.template_words(template)
            needed = len(set(own)) if len(set(own)) <= notices.SHORT else 0.85 * len(set(own)) - 1e-9
            told = regex.compile(notices.TELLING.get(label, "") if len(set(own)) > notices.SHORT else "")
            blocks = (words[i : i + notices.block_length(own)] for i in range(len(words)))
            if any(len(set(own) & set(b)) >= needed and told.search(" ".join(b)) for b in blocks):
                found.add(label)
        return found

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {m.label for m in r.notices.matches or []} for r in notices.find_notices(docs).collect()}
    want = [plain(t) for t in texts]
    assert [got[i] for i in range(len(texts))] == want and want[-1] == {"mit"} and 10 < sum(not w for w in want) + 10 < len(want)


def test_prefix_is_rarest_first_and_misses_nothing():
    counts = {"permission": 5, "deal": 1, "restriction": 2}
    entries = notices.template_index(counts, [("mit", MIT)], 0.85)
    distinct, needed = entries[0][2], entries[0][3]
    assert [counts.get(w, 0) for w in distinct] == sorted(counts.get(w, 0) for w in distinct)
    assert len(entries) == len(distinct) - needed + 1


def test_empty_table(spark):
    assert notices.find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_related_licences_are_told_apart(spark):
    gnu = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    cc = "This work is licensed under a Creative Commons {} 4.0 International License."
    wanted = [
        (gnu.format("General", "3"), "gpl-3"), (gnu.format("General", "2"), "gpl-2"), (gnu.format("Lesser General", "2.1"), "lgpl-2.1"),
        (gnu.format("Lesser General", "3"), "lgpl-3"), (gnu.format("Library General", "2"), "lgpl-2"), (gnu.format("Lesser General", "2"), "lgpl-2"),
        (gnu.format("Affero General", "3"), "agpl-3"), ("GNU General Public License, version 2", "gpl-2"),
        ("GNU Lesser General Public License, version 2.1", "lgpl-2.1"), (cc.format("Attribution"), "cc-by"),
        (cc.format("Attribution-NonCommercial"), "cc-by-nc"), (cc.format("Attribution-Non Commercial"), "cc-by-nc"),
        (cc.format("Attribution-ShareAlike"), "cc-by-sa"), (cc.format("Attribution-NoDerivatives"), "cc-by-nd"),
        (cc.format("Attribution-NonCommercial-ShareAlike"), "cc-by-nc-sa"), (cc.format("Attribution-Non-Commercial-Share Alike"), "cc-by-nc-sa"),
        (cc.format("Attribution-NonCommercial-NoDerivatives"), "cc-by-nc-nd"),
        (cc.format("Attribution") + " Pictures are " + cc.format("Attribution-NonCommercial")[13:], "cc-by,cc-by-nc"),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(wanted)], "doc_id long, text string")
    got = {r.doc_id: ",".join(sorted({m.label for m in r.notices.matches or []})) for r in notices.find_notices(docs).collect()}
    assert [got[i] for i in range(len(wanted))] == [label for _, label in wanted]
