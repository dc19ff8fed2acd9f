"""Fingerprints and their likeness against plain sets of chains."""

import re
from collections import Counter

from pyspark.sql import functions as F

from lossaudit.llm import spot_signatures as spots

# Made up for the test.
TEXTS = ["The cat sat on the mat, and the dog saw the cat.", "the CAT sat on the mat -- and the dog saw the cat", "Menu. The cat sat on the mat, and the dog saw a bird.",
         "the the the", "no anchor here", "", None, "...", "É thé the été", "the " * 2000 + "end", "word"]


def words_of(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("É", "é")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def chains(text, common):
    words = words_of(text)
    after = lambda i: tuple([w for w in words[i:] if w not in common][:2])
    return {("", after(0)), *((w, after(i)) for i, w in enumerate(words) if w in common)} if words else set()


def test_signatures_and_likeness_equal_plain_sets(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    counted = Counter(w for t in TEXTS for w in words_of(t))
    common = spots.common_words(docs, most=2)
    assert common == sorted(counted, key=lambda w: (-counted[w], w))[:2]
    each = spots.add_signatures(docs, common)
    assert each.columns == ["doc_id", "text", "words", "signatures"]
    sets = [chains(t, common) for t in TEXTS]
    assert [len(r.signatures) for r in each.orderBy("doc_id").collect()] == [len(s) for s in sets]
    pairs = each.alias("x").join(each.alias("y"), F.lit(True)).select(
        F.col("x.doc_id"), F.col("y.doc_id"), spots.likeness(F.col("x.signatures"), F.col("y.signatures"), 0.2),
        spots.fingerprint(F.col("x.signatures")) == spots.fingerprint(F.col("y.signatures")))
    for i, j, got, same in pairs.collect():
        both = len(sets[i] | sets[j])
        want = len(sets[i] & sets[j]) / both if both else 1.0
        assert abs(got - want) < 1e-12 or (got == 0 and want < 0.2), (i, j)
        assert same == (sets[i] == sets[j])


def test_sets_of_very_different_length_are_passed_over(spark):
    sizes = spark.range(1, 300).select(F.sequence(F.lit(1), F.col("id")).alias("s"))
    for least in (0.05, 0.5):
        for r in sizes.select(F.size("s").alias("n"), spots.length_part(F.col("s"), least).alias("part"), spots.likeness(
                F.col("s"), F.sequence(F.lit(1), F.lit(40).cast("long")), least).alias("got")).collect():
            want = min(r.n, 40) / max(r.n, 40)
            assert abs(r.got - want) < 1e-12 if want >= least + 1e-9 else r.got in (0, want)


def test_empty_table_and_no_common_words(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert spots.common_words(docs.limit(0)) == [] and spots.add_signatures(docs.limit(0), []).count() == 0
    assert len(spots.add_signatures(docs, []).first().signatures) == 1
