"""Secrets in texts: fixed patterns, and credential values that are hard to guess.

Three patterns find assignments to credential names, access keys and long hexadecimal runs.
Beyond them, every value in a credential context (``login: ...``, ``pwd=...``) is given
a guess cost: the cheapest way to split it into dictionary words, dates, repeats,
keyboard walks and characters tried one by one, found by dynamic programming.  Values
that cost at least ``min_cost`` (a power of ten) are secrets too; plain words and placeholders are not.

The dictionary holds the words that guessers try first and the ``MOST_WORDS`` words that stand in most documents of the
corpus, in any language.  Credential values don't count for it, nor do words of a single document.

A null text has no secrets.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lensmeter.llm.tables import table, written

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|login|credentials?|secret|token|api[_-]?key)["']?[\x20\t]*[:=][\x20\t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""",
    re.I | re.A,
)
#: What the patterns above cannot match without, in lower case.
NAMES = ("pass", "pwd", "login", "credential", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "guess")

#: Words that guessers try first, most common first.
WORDS = """password love admin welcome login monkey dragon master letmein sunshine princess football shadow
baseball superman michael jordan jennifer hunter trustno batman soccer hello charlie secret summer winter spring
autumn flower computer internet pepper ginger cookie cheese orange banana purple silver golden tiger lion eagle
killer freedom whatever changeme default example test user guest root system server access token value null none
true false your my the key pass word here insert enter name xxx redacted placeholder sample demo temp""".split()
#: Words of the corpus that go to every task, and characters of the longest.
MOST_WORDS = 200_000
LONGEST = 40
#: Keys that lie side by side.
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "qwertzuiop", "azertyuiop", "1qaz2wsx3edc4rfv5tgb6yhn")
BESIDE = {pair for row in ROWS for x, y in zip(row, row[1:]) for pair in (x + y, y + x)}
LEET = str.maketrans("013457@$", "oleastas")
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])([-/.])(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d")


class Dictionary:
    """The rank of each word: its place among those that guessers try first or in ``common``, whichever is less."""

    def __init__(self, common: list[str] = ()):
        self.rank = {word: i for i, word in enumerate(common, 1)}
        for i, word in enumerate(WORDS, 1):
            self.rank[word] = min(i, self.rank.get(word, i))
        self.longest = max(map(len, self.rank))


GUESSED = Dictionary()


def common_words(docs: DataFrame, most: int = MOST_WORDS) -> list[str]:
    """At most ``most`` words that stand in most documents, most common first.

    If there are more, the words as frequent as the first one left out stay out too.
    """
    text = F.regexp_replace(F.col("text").cast("string"), f"(?i){CONTEXT.pattern}", " ")
    # Letters beside digits or signs are no words but parts of keys, addresses and the like.
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}+/_=@#$%&*]+"))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    whole = counts.where((F.col("n") > 1) & F.col("word").rlike(rf"^[\p{{L}}\p{{M}}]{{2,{LONGEST}}}$"))
    whole = written(whole, "common-words")
    # One row for each frequency tells which words to send, so that no task sends more than the result holds.
    more = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = whole.groupBy("n").agg(F.count("*").alias("words")).withColumn("more", more).where(F.col("more") <= most).agg(F.min("n")).first()[0]
    found = [] if least is None else whole.where(F.col("n") >= least).collect()
    return [r.word for r in sorted(found, key=lambda r: (-r.n, r.word))]


def _sent_dictionary(docs: DataFrame) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(Dictionary(common_words(docs)))


@lru_cache(maxsize=100_000)
def guess_cost(value: str, words: Dictionary = GUESSED) -> float:
    """Guesses that the cheapest segmentation of ``value`` takes, as a power of ten."""
    n, low = len(value), value.lower()
    plain = low.translate(LEET) if len(low) == n else low
    low = low if len(low) == n else value
    spans = [(m.start(), m.end(), math.log10(365 * 150 if m.end() - m.start() > 4 else 150)) for m in DATE.finditer(value)]
    rank = words.rank
    for word_text, extra in ((low, 0.0), (plain, 0.5))[: 1 + (plain != low)]:
        for i in range(n):
            for j in range(i + 2, min(n, i + words.longest) + 1):
                if word_text[i:j] in rank:
                    capital = 0.0 if value[i:j] == low[i:j] else 0.5
                    spans.append((i, j, math.log10(rank[word_text[i:j]] + 1) + extra + capital))
    i = 0
    while i < n - 1:  # keyboard walks: long runs of neighbouring keys
        j = i + 1
        while j < n and low[j - 1 : j + 1] in BESIDE:
            j += 1
        if j - i >= 3:
            spans += [(a, b, math.log10(40 * (b - a))) for a in range(i, j - 2) for b in range(a + 3, j + 1)] if j - i <= 32 else [(i, j, math.log10(40 * (j - i)))]
        i = max(j - 1, i + 1)
    for m in re.finditer(r"(.{1,8}?)\1+", value, re.S):
        spans.append((m.start(), m.end(), (math.log10(95) * len(m[1]) if len(m[1]) > 1 else 1.0) + math.log10((m.end() - m.start()) / len(m[1]))))
    ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
    for a, b, cost in spans:
        ends[b].append((a, cost))
    best = [0.0] * (n + 1)
    for b in range(1, n + 1):
        ch = value[b - 1]
        single = 1.0 if ch.isdigit() else math.log10(26) if ch.islower() else math.log10(52) if ch.isalpha() else math.log10(95)
        # 0.3 stands for the choice of where a segment ends.
        best[b] = min([best[b - 1] + single, *(best[a] + cost + 0.3 for a, cost in ends[b])])
    return best[n]


def find_secrets(text: str | None, min_cost: float, words: Dictionary = GUESSED) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then in the order of ``KINDS``."""
    text = text or ""
    found = [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    low = text.lower()
    if any(name in low for name in NAMES):
        known = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        found += known
        starts = [a for a, _, _ in known]
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            end = start + len(text[start:end].rstrip(".,;:!?)]}>"))
            # Matches don't overlap, so only the last one that starts before can hold the value.
            before = bisect_right(starts, start)
            inside = before > 0 and end <= known[before - 1][1]
            if not inside and guess_cost(text[start:end], words) >= min_cost:
                found.append((start, end, 3))
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2], x[1]))]


def with_secrets(docs: DataFrame, min_cost: float = 9.0) -> DataFrame:
    """``docs`` with ``secrets``: start, end and kind of every secret in ``text``."""
    sent = _sent_dictionary(docs)

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t, min_cost, sent.value)] for t in texts])

    return docs.withColumn("secrets", scan(F.col("text").cast("string")))


def redact(text: str | None, min_cost: float, words: Dictionary = GUESSED) -> str | None:
    """``text`` with each secret replaced by ``[secret]``; overlapping secrets are replaced as one."""
    out, at = [], 0
    for start, end, _ in find_secrets(text, min_cost, words) if text else []:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def without_secrets(docs: DataFrame, min_cost: float = 9.0) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced."""
    sent = _sent_dictionary(docs)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, min_cost, sent.value))

    return docs.withColumn("text", clean(F.col("text").cast("string")))


def secret_spans(spark: SparkSession, tables: str, min_cost: float = 9.0) -> DataFrame:
    """Counts and spans of the secrets of every document."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    sent = _sent_dictionary(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                spans = find_secrets(text, min_cost, sent.value)
                join = lambda x: ",".join(f"{k}:{a}:{b}" for a, b, k in x)
                base = [x for x in spans if x[2] != "guess"]
                counts = [sum(k == kind for _, _, k in base) for kind in KINDS[:3]]
                rows.append((doc, *counts, hashlib.sha256(join(base).encode()).hexdigest(), join(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.mapInPandas(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
