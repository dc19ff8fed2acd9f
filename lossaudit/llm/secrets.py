"""Secrets in whole texts: three fixed patterns, and values whose guessing would cost too much.

The patterns find assigned credentials, access key ids and long hex strings. They miss short passwords
and unusual keywords. So every value in a credential context (``pwd: ...``, ``Bearer ...``, a login in
a web address) is also priced: dynamic programming cuts it into the segments that are cheapest to guess
- listed words, dates, repeats, keyboard walks, brute force - and a value that stays expensive is a
secret, while ``changeme`` or ``2024-01-01`` is not.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import each_text, read_table, tokenizer_file

ASSIGNED = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "guess")

# Words after which a value is taken for a credential, and the two other places where one stands.
CONTEXT_WORDS = ("password", "passwd", "passwort", "passphrase", "pwd", "secret", "token", "apikey", "api_key",
                 "api-key", "credential", "private_key", "access_key", "client_key", "bearer", "://")
CONTEXT = re.compile(
    r"""(?i:passwor[dt]|passwd|passphrase|pwd|secret|token|api[_-]?key|credentials?|(?:private|access|client)_key)"""
    r"""["']?[\x20\t]*(?:[:=]|=>)[\x20\t]*(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"'<>,;]+))"""
    r"""|\b(?i:bearer)\x20+([A-Za-z0-9._~+/=-]+)"""
    r"""|://[^\s/:@]+:([^\s/:@]+)@""", re.ASCII)

MIN_LOG10_GUESSES = 8.0
MIN_LENGTH, MAX_SEGMENT = 6, 24
# Rows of a keyboard and its digit columns; a walk is a run along one of them in either direction.
KEY_ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "qwertzuiop", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv")
# Often chosen passwords and placeholders, the most common first.
COMMON = ("password", "admin", "changeme", "secret", "letmein", "welcome", "example", "test", "token", "user", "root",
          "default", "placeholder", "dummy", "sample", "redacted", "null", "none", "undefined", "your", "here", "xxx")
DATE = re.compile(r"(?:(?:19|20)\d\d([-/.]?)(?:0?[1-9]|1[0-2])\1(?:3[01]|[12]\d|0?[1-9])|(?:3[01]|[12]\d|0?[1-9])([-/.]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d)")
LEET = str.maketrans("@4301$5!7", "aaeoissit")


@lru_cache(maxsize=2)
def word_ranks(tokenizer: str) -> dict[str, int]:
    """Ranks of whole words: common passwords, then the vocabulary's words, which stand by frequency."""
    with open(tokenizer, encoding="utf-8") as f:
        model = json.load(f)["model"]
    end = model.get("end_of_word_suffix") or ""
    whole = (t.removesuffix(end).lower() for t in sorted(model["vocab"], key=model["vocab"].get) if t.endswith(end))
    ranks: dict[str, int] = {}
    for word in (*COMMON, *(w for w in whole if len(w) > 2 and w.isalpha())):
        ranks.setdefault(word, len(ranks) + 1)
    return ranks


def brute_force(value: str) -> float:
    """log10 guesses of one character at a time: the size of the character classes that the value uses."""
    size = 26 * any(c.islower() for c in value) + 26 * any(c.isupper() for c in value)
    size += 10 * any(c.isdigit() for c in value) + 33 * any(not c.isalnum() for c in value)
    return math.log10(max(size, 10))


def log10_guesses(value: str, ranks: dict[str, int], enough: float = math.inf) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes.

    The cost of a segmentation is the product of its segments' guesses; each further segment also costs
    a factor of 10 for guessing where it starts. Runs of brute force count as one segment. A value that
    repeats one part throughout costs at most that part and the number of times. Once no way on can stay
    below ``enough``, some number from there up is returned.
    """
    n, lower, letter = len(value), value.lower(), brute_force(value)
    period = (value + value).find(value, 1)
    repeated = log10_guesses(value[:period], ranks, enough) + math.log10(n / period) if 0 < period < n else math.inf
    plain = lower.translate(LEET)
    best, brute = [0.0] + [math.inf] * n, [0.0] + [math.inf] * n
    for end in range(1, n + 1):
        # One more letter by brute force, either after a finished segment or within a brute-force run.
        brute[end] = letter + min(best[end - 1] + (end > 1), brute[end - 1])
        best[end] = brute[end]
        for start in range(max(0, end - MAX_SEGMENT), end - 1):
            cost = segment_cost(value[start:end], lower[start:end], plain[start:end], ranks)
            if cost is not None:
                best[end] = min(best[end], best[start] + cost + (start > 0))
        # Every way on starts from one of these.
        if (least := min(best[max(0, end - MAX_SEGMENT + 1) : end + 1])) >= enough:
            return min(least, repeated)
    return min(best[n], repeated)


def segment_cost(raw: str, lower: str, plain: str, ranks: dict[str, int]) -> float | None:
    """log10 guesses of one segment as a word, date, repeat or keyboard walk; None if it is none of them."""
    costs = []
    if rank := ranks.get(lower):
        costs.append(math.log10(rank) + 0.3 * (raw != lower))
    elif rank := ranks.get(plain):
        costs.append(math.log10(rank) + 1)
    if len(raw) >= 4 and raw[0].isdigit() and DATE.fullmatch(raw):
        costs.append(2.1 if len(raw) == 4 else 4.6)
    if len(raw) >= 3:
        period = (raw + raw).find(raw, 1)
        if period < len(raw):
            costs.append(period * brute_force(raw[:period]) + math.log10(len(raw) / period))
        if any(lower in row or lower[::-1] in row for row in KEY_ROWS):
            costs.append(math.log10(2 * 40 * len(raw)))
    return min(costs, default=None)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three fixed patterns, leftmost and non-overlapping within each kind."""
    found = []
    if "=" in text or ":" in text:
        lower = text.lower()
        if any(w in lower for w in ASSIGNED_WORDS):
            found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


def is_word(part: str, ranks: dict[str, int]) -> bool:
    """A word or two joined ones, or some letters too short to tell."""
    part = part.lower()
    return len(part) < 3 or part in ranks or any(part[:i] in ranks and part[i:] in ranks for i in range(3, len(part) - 2))


def is_code(value: str, ranks: dict[str, int]) -> bool:
    """Whether an unquoted value is a call, an item, an attribute or a path: plain words between dots, slashes and brackets."""
    name, *more = re.split(r"[\[({]", value, maxsplit=1)
    parts = [p for p in re.split(r"[./\\~$]+", name) if p]
    if not parts or (len(parts) < 2 and not more):
        return False
    return all(w.isalpha() and is_word(w, ranks) for p in parts for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+|[^A-Za-z_-]+", p))


def priced_spans(text: str, taken: list[tuple[int, int, int]], ranks: dict[str, int], least: float) -> list[tuple[int, int, int]]:
    """Values in a credential context that cost at least 10**least guesses, are no code and lie in no span found so far."""
    lower = text.lower()
    if not any(w in lower for w in CONTEXT_WORDS):
        return []
    busy, found = sorted(taken), []
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        while start < end and text[end - 1] in ".,;:!?)":
            end -= 1
        if end - start < MIN_LENGTH or any(a <= start and end <= b for a, _, b in busy):
            continue
        if m.lastindex == 3 and is_code(text[start:end], ranks):
            continue
        if log10_guesses(text[start:end], ranks, least) >= least:
            found.append((start, 3, end))
    return found


def find_secrets(docs: DataFrame, tokenizer: str, text: str = "text", spans: str = "secrets", least: float = MIN_LOG10_GUESSES) -> DataFrame:
    """Adds all spans of every whole text as array<struct<start, end, kind>>, by start, then kind.

    Positions count code points, the end is exclusive. A null or empty text gets an empty array. A
    column already named as ``spans`` says is replaced; all others and repeated rows stay.
    """
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    @F.arrow_udf("array<struct<start:int,end:int,kind:string>>")
    def find(texts: pa.Array) -> pa.Array:
        ranks, out = word_ranks(tokenizer), []
        for t in each_text(texts):
            base = base_spans(t)
            every = sorted(base + priced_spans(t, base, ranks, least))
            out.append([{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in every])
        return pa.array(out, pa.list_(kind))

    return docs.withColumn(spans, find(F.col(text).cast("string")))


def redact_secrets(docs: DataFrame, tokenizer: str, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replaces every secret in ``text`` by ``mark``; overlapping spans become one mark. Null stays null.

    Assigned values that are code, such as ``token = settings.api.token``, stay.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        ranks, out = word_ranks(tokenizer), []
        for t in each_text(texts):
            base = [(a, k, b) for a, k, b in base_spans(t) if k or not is_code(re.split("[:=]", t[a:b], maxsplit=1)[1].strip(), ranks)]
            merged: list[list[int]] = []
            for a, _, b in sorted(base + priced_spans(t, base, ranks, MIN_LOG10_GUESSES)):
                if merged and a < merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            if merged:
                cuts = [0, *(x for span in merged for x in span), len(t)]
                t = mark.join(t[a:b] for a, b in list(pairwise(cuts))[::2])
            out.append(t)
        return pa.array(out, pa.string())

    return docs.withColumn(text, F.when(F.col(text).isNotNull(), redact(F.col(text).cast("string"))))


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the fixed patterns, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file())

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))
