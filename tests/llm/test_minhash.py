"""Near-duplicate groups and components against brute force over all pairs."""

import random
import re

import pytest

from lossaudit.llm import circulant_minhash as minhash
from lossaudit.llm.components import components


def groups(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def made_up_texts():
    """Unrelated texts, chains of growing edits, one large family of edited copies, exact copies, and odd ones."""
    r = random.Random(8)
    text = lambda n: [f"w{r.randrange(5000)}" for _ in range(n)]
    out = [" ".join(text(r.randint(3, 200))) for _ in range(60)]
    for edits in (1, 2, 4):
        words = text(120)
        for _ in range(12):
            for _ in range(edits):
                words[r.randrange(120)] = f"x{r.randrange(10**6)}"
            out.append(" ".join(words))
    source = text(150)
    for _ in range(150):
        words = list(source)
        for _ in range(r.randint(1, 8)):
            words[r.randrange(150)] = f"y{r.randrange(10**6)}"
        out.append(" ".join(words))
    return out + [out[0].upper(), out[0].replace(" ", "\n\t"), out[1]] * 20 + ["", None, " \n", "one", "ONE", "one two", "É a b", "é a b", "one\xa0two"]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    texts = made_up_texts()
    sets = [plain_set(t, size) for t in texts]
    links = [(i, j) for i, x in enumerate(sets) for j in range(i) for y in [sets[j]]
             if x and y and 100 * len(x & y) >= percent * len(x | y)]
    want = groups(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_shingles string").repartition(4)
    got = minhash.near_duplicates(docs, words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in range(len(texts))}


def test_repeated_null_and_no_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(minhash.keep_one_of_each(docs).collect(), key=str)
    assert kept == sorted([(1, "a b c d e f"), (None, "a b c d e f"), (None, None), (3, None)], key=str)
    assert minhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_all_stay(spark):
    rows = [(1, "a b c d e f"), (2, "g h i j k l"), (2, "m n o p q r"), (2, "m n o p q r"), (2, "A b c d e f"), (3, "s t u v w x")]
    kept = minhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[1], rows[2], rows[5]]


def test_components_equal_union_find(spark):
    r = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(300, 400)] + [(r.randrange(1000, 1200), r.randrange(1000, 1200)) for _ in range(90)]
    got = components(spark.createDataFrame([*links, (7, 7), (8, None)], "a long, b long")).collect()
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert {x.id: x.component_id for x in got} == groups(linked, [x for x in links if x[0] != x[1]]) and len(got) == len(linked)


def test_columns_of_any_name_come_through(spark):
    names = ["_id", "_key", "key", "row", "given", "shared", "kept", "component_id", "same"]
    rows = [(1, "one and the same text", *names), (2, "one and the same text", *names), (2, "another text", *names), (3, None, *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    kept = minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert {tuple(r)[2:] for r in kept.collect()} == {tuple(names)} and minhash.near_duplicates(docs).count() == 4
