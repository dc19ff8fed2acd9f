"""Quality rules as weak supervision.

Each rule votes for a document, against it, or abstains. No rule has to be passed: expectation
maximisation finds, without labels, how often each rule's votes are right, and a document is kept by the
probability that all its votes together give. Votes are first counted per pattern of votes, whose number
depends on the rules alone, so the estimate covers every document and takes no room on the driver.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import each_text, read_table, written

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
CAPITALS = bytes(range(65, 91))

# Rule -> (measure, vote against from here on, vote for up to here); between the two it abstains.
RULES = {
    "symbols": ("symbols_per_word", 0.1, 0.01),
    "repeated_lines": ("repeated_lines", 0.3, 0.05),
    "repeated_words": ("repeated_words", 0.15, 0.03),
    "capitals": ("capitals", 0.4, 0.12),
    "bare_marks": ("bare_marks", 0.2, 0.03),
    "exclamations": ("exclamations", 0.15, 0.03),
    "commonest_word": ("commonest_word", 0.3, 0.15),
    "odd_letters": ("odd_letters", 0.4, 0.25),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(text: str) -> tuple[tuple[int, ...], dict[str, float]]:
    """``COUNTS`` of a whole text and the measures that the rules judge."""
    words = WORD.findall(text)
    n = len(words)
    n_symbols = sum(map(text.count, SYMBOLS))
    seen: set[str] = set()
    full = repeated = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            full += 1
            repeated += line in seen
            seen.add(line)
    in_repeats = 0
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                in_repeats += i + WINDOW - max(i, covered)
                covered = i + WINDOW
    raw = text.encode("utf-8", "replace")
    letters = len(raw) - len(raw.translate(None, LETTERS))
    word_chars = len(text) - sum(map(text.count, SPACES))
    measures = {
        "symbols_per_word": n_symbols / max(n, 1), "repeated_lines": repeated / max(full, 1),
        "repeated_words": in_repeats / max(n, 1),
        "capitals": (len(raw) - len(raw.translate(None, CAPITALS))) / max(letters, 1),
        "bare_marks": sum(len(w) == 1 and not w.isalnum() for w in words) / max(n, 1),
        "exclamations": text.count("!") / max(n, 1),
        "commonest_word": max(Counter(words).values()) / n if n >= 2 * MIN_WORDS else 0.0,
        "odd_letters": 1 - letters / max(len(raw) - len(text) + word_chars, 1),
    }
    return (n, word_chars, n_symbols, repeated, in_repeats), measures


def add_votes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the column ``rules`` with ``COUNTS`` and ``votes`` (1 for, -1 against, 0 abstains, in ``RULES`` order).

    A null text counts as empty; an empty one gets zero counts. An own column ``rules`` is replaced.
    """
    kind = pa.list_(pa.int8())

    @F.arrow_udf("struct<" + ",".join(f"{c}:long" for c in COUNTS) + ",votes:array<tinyint>>")
    def judge(texts: pa.Array) -> pa.Array:
        numbers, votes = [], []
        for t in each_text(texts):
            found, measures = counts(t)
            numbers.append(found)
            votes.append([-1 if measures[m] >= against else int(measures[m] <= good) for m, against, good in RULES.values()])
        columns = [pa.array(c, pa.int64()) for c in zip(*numbers, strict=True)] or [pa.array([], pa.int64())] * len(COUNTS)
        return pa.StructArray.from_arrays([*columns, pa.array(votes, kind)], names=[*COUNTS, "votes"])

    return docs.withColumn("rules", judge(F.col(text).cast("string")))


# How often a rule votes against, abstains and votes for, before any document is seen.
EXPECTED_GOOD, EXPECTED_BAD, EXPECTED_SHARE, EXPECTED_WEIGHT = (0.005, 0.065, 0.93), (0.3, 0.05, 0.65), 0.8, 100


def estimate(patterns: np.ndarray, times: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Log odds of a good document, and per rule what a vote against, none and a vote for add to them.

    Good and bad documents each have their own frequency of the three votes per rule. The expected
    frequencies are where the search starts and count as ``EXPECTED_WEIGHT`` documents throughout, so
    that good and bad can't change places and a rule that never votes is harmless. A vote against never
    speaks for a document, and one for it never against.
    """
    cast = patterns[:, :, None] == np.array([-1, 0, 1])
    start = np.array([EXPECTED_GOOD, EXPECTED_BAD])[:, None, :] * np.ones((1, patterns.shape[1], 1))
    chance, share = start, EXPECTED_SHARE
    for _ in range(rounds):
        weights = np.log(chance[0] / chance[1])
        weights[:, 0], weights[:, 2] = np.minimum(weights[:, 0], 0), np.maximum(weights[:, 2], 0)
        prior = float(np.log(share / (1 - share)))
        odds = prior + (cast * weights).sum(axis=(1, 2))
        good = times / (1 + np.exp(-np.clip(odds, -500, 500)))
        both = np.stack([good, times - good])
        chance = (np.einsum("cp,prv->crv", both, cast) + EXPECTED_WEIGHT * start) / (both.sum(axis=1)[:, None, None] + EXPECTED_WEIGHT)
        share = (good.sum() + EXPECTED_WEIGHT * EXPECTED_SHARE) / (times.sum() + EXPECTED_WEIGHT)
    return prior, weights


def posterior(voted: DataFrame, votes: str = "rules.votes") -> Column:
    """The probability that a document is good, from the votes of all of ``voted`` (reads it once)."""
    rows = voted.groupBy(F.col(votes).alias("votes")).count().collect()
    patterns = np.array([r["votes"] for r in rows], int).reshape(len(rows), len(RULES))
    prior, weights = estimate(patterns, np.array([r["count"] for r in rows], float))
    odds = F.lit(prior)
    for i, (against, none, favour) in enumerate(weights.tolist()):
        vote = F.col(votes)[i]
        odds = odds + F.when(vote == 1, favour).when(vote == -1, against).otherwise(none)
    return 1 / (1 + F.exp(-odds))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    n, repeated = F.col("rules.n_words"), F.col("rules.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def keep_good(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that pass the two fixed limits and are good with probability ``least`` or more, with their own columns."""
    voted = written(add_votes(docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))).drop("text"), "rule-votes")
    return voted.where(~base_failed() & (posterior(voted) >= least)).select("row.*")


def run_rule_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fixed limits and the rules' joint verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    voted = written(add_votes(docs).drop("text"), "rule-votes")
    good = posterior(voted)
    return voted.select(
        "doc_id", *(F.col(f"rules.{c}") for c in COUNTS), base_failed().alias("base_failed"),
        (~base_failed() & (good >= 0.5)).alias("kept"), good.alias("p_good"), F.col("rules.votes"))
