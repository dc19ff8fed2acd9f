"""Document fingerprints from chains of content words that follow the most common words.

Wherever a common word stands in a text, it and the next content words form a signature. Running prose is
full of common words, menus and lists hardly hold any, so the set of signatures marks the prose and stays
nearly the same when the text around it changes. The common words are counted over all texts.

Two fingerprints are alike by the Jaccard similarity of their sets. Sets are dealt into parts by their
length, so wide that only sets of the same part or of neighbouring ones can be alike enough; all others
are passed over without a look at their signatures.

Everything here is made of Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
COMMON_WORDS, CHAIN_WORDS = 50, 2
LEAST_LIKENESS = 0.05


def words_of(text: Column) -> Column:
    """Words in order, in lower case; null counts as empty."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), SEPARATORS), "")


def common_words(docs: DataFrame, text: str = "text", most: int = COMMON_WORDS) -> list[str]:
    """The ``most`` words that occur most often in all texts; ties go to the first in order."""
    each = docs.select(F.explode(words_of(F.col(text))).alias("word"))
    return [r["word"] for r in each.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


def add_signatures(docs: DataFrame, common: Sequence[str], text: str = "text", name: str = "signatures", chain: int = CHAIN_WORDS) -> DataFrame:
    """Adds the set of 32-bit signatures of every whole text, sorted; only a text without words has none.

    The start of a text counts as a common word, and a chain may be cut short by the end of the text. A
    column already named as ``name`` says is replaced; all other columns and repeated rows stay.
    """
    longest = "_" * max(map(len, docs.columns))
    words, content = f"words{longest}", f"content{longest}"
    is_common = lambda w: w.isin(*common) if common else F.lit(False)
    # Columns of their own, so that Spark works them out once a row and not once a word.
    parts = docs.withColumn(words, words_of(F.col(text))).withColumn(content, F.filter(words, lambda w: ~is_common(w)))
    places = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: is_common(F.get(words, i)))
    # A common word at place i, the k-th one, both from 0, has i - k content words before it.
    spots = F.transform(places, lambda i, k: F.hash(F.get(words, i), F.slice(content, i - k + 1, F.lit(chain))))
    first = F.array(F.hash(F.lit(""), F.slice(content, 1, chain)))
    found = F.when(F.size(words) > 0, F.sort_array(F.array_distinct(F.concat(first, spots)))).otherwise(F.array().cast("array<int>"))
    return parts.withColumn(name, found).drop(words, content)


def fingerprint(found: Column) -> Column:
    """A set of signatures as one text: equal for equal sets, empty for a text without words."""
    return F.array_join(F.transform(found, lambda s: F.hex(s.bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def length_part(found: Column, least: float = LEAST_LIKENESS) -> Column:
    """The part of a set by its length: sets two parts apart differ in length by more than 1 / ``least``."""
    return F.floor(F.log(F.greatest(F.size(found), F.lit(1)).cast("double")) / F.lit(-math.log(least)))


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two sets of signatures, and 0 if their lengths alone keep it below ``least``.

    Two empty sets are alike, an empty one and another are not.
    """
    shared = F.size(F.array_intersect(a, b))
    near = (F.abs(length_part(a, least) - length_part(b, least)) <= 1) & (
        F.least(F.size(a), F.size(b)) >= F.lit(least) * F.greatest(F.size(a), F.size(b)))
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).when(near, shared / (both - shared)).otherwise(F.lit(0.0))
