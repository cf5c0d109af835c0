"""Phrases whose words occur together more often than chance, by prefix-free parsing.

Texts are cut into pieces at punctuation, and long pieces again at words picked
by a hash.  Where to cut depends on the words alone, so copied text gives equal
chunks wherever it stands.  The distinct chunks form a dictionary with the number
of times each occurs, and phrases are counted inside the dictionary, weighted by
that number.  A chunk ends with the first words of the next one, so that no
phrase is lost at a cut; a phrase counts for the chunk in which it starts.

A first pass over the dictionary counts words and pairs by hash.  The second pass
spells out only phrases whose words and pairs are all frequent, since no other
phrase can be, and these are counted exactly.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from workpulse.llm.bitmaps import bits_for, collect_bitmap, is_set, leading
from workpulse.llm.lookup import lookup
from workpulse.llm.storage import stored

LONGEST = 5
BREAKS = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
#: Pieces of more words are cut, at one word in 16 on average and after at least 8 words.
WHOLE_PIECE, LEAST_WORDS, ONE_IN = 24, 8, 16
#: Different chunks held before they are handed on; bytes of chunks hashed at a time.
HELD, TOGETHER = 200_000, 1 << 21
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def chunks(text: str | None) -> Iterator[tuple[bytes, int]]:
    """Chunks of a text, words joined by one space, with the number of words at the end that belong to the next chunk."""
    for piece in BREAKS.split((text or "").encode("utf-8", "surrogatepass").lower()):
        words, start = piece.split(), 0
        if len(words) > WHOLE_PIECE:
            for at, word in enumerate(words):
                if at - start >= LEAST_WORDS and zlib.crc32(word) % ONE_IN == 0:
                    ahead = words[at:at + LONGEST - 1]
                    yield b" ".join(words[start:at] + ahead), len(ahead)
                    start = at
        if words:
            yield b" ".join(words[start:]), 0


def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (lang, text) to distinct (lang, chunk, ahead) with the times each was seen."""
    def counted(seen: Counter) -> pd.DataFrame:
        langs, parts, ahead = zip(*seen) if seen else ((), (), ())
        return pd.DataFrame({"lang": langs, "chunk": parts, "ahead": ahead, "times": list(seen.values())})

    seen: Counter = Counter()
    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            seen.update((lang, *chunk) for chunk in chunks(text))
            if len(seen) > HELD:
                yield counted(seen)
                seen = Counter()
    yield counted(seen)


class Words:
    """The words of some chunks, and the hashes of phrases by the place of their first word."""

    def __init__(self, frame: pd.DataFrame):
        self.data = b"\n".join(frame["chunk"]) + b"\n"
        data = np.frombuffer(self.data, np.uint8)
        self.ends = np.flatnonzero((data == 32) | (data == 10))
        self.starts = np.append(0, self.ends[:-1] + 1)
        last = np.flatnonzero(data[self.ends] == 10)
        sizes = np.diff(last, prepend=-1)
        self.left = np.repeat(last, sizes) - np.arange(len(self.ends)) + 1  # words up to the end of the chunk
        self.own = self.left > np.repeat(frame["ahead"].to_numpy(), sizes)
        self.times = np.repeat(frame["times"].to_numpy(np.int64), sizes)
        langs, names = pd.factorize(frame["lang"])
        self.langs, self.lang = names, np.repeat(langs, sizes)
        self.salt = np.array([xxhash.xxh64_intdigest(name.encode()) for name in names], np.uint64)[self.lang]
        powers = np.full(len(data), MULTIPLIER, np.uint64)
        powers[0] = 1
        self.sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * np.multiply.accumulate(powers)))
        powers[1:] = INVERSE
        self.scale = np.multiply.accumulate(powers)[self.starts]

    def hashes(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on, its language included; meaningless near the end of a chunk."""
        ends = np.append(self.ends[length - 1:], np.full(length - 1, self.ends[-1]))
        found = (self.sums[ends] - self.sums[self.starts]) * self.scale + self.salt
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))

    def count(self, length: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct phrases that start at the words ``at``: hashes, times and the first place of each."""
        found, first, which = np.unique(self.hashes(length)[at], return_index=True, return_inverse=True)
        return found, np.bincount(which, self.times[at], len(found)).astype(np.int64), at[first]


def by_size(frames: Iterator[pd.DataFrame], work: Callable[[Words], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``work`` on chunks of about ``TOGETHER`` bytes at a time."""
    for frame in frames:
        part = frame["chunk"].map(len).cumsum() // TOGETHER
        for _, some in frame.groupby(part):
            yield work(Words(some))


def screen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of words and pairs with the times they occur."""
    def counted(words: Words) -> pd.DataFrame:
        found = [words.count(n, np.flatnonzero(words.own & (words.left >= n)))[:2] for n in (1, 2)]
        hashes, times = map(np.concatenate, zip(*found))
        return pd.DataFrame({"hash": hashes.view(np.int64), "times": times})

    return by_size(frames, counted)


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, words, f) for every phrase of up to ``LONGEST`` words that occurs ``min_count`` times in its language.

    The empty phrase of each language stands for all its words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    parsed = texts.mapInPandas(parse, "lang string, chunk binary, ahead int, times long")
    dictionary = stored(parsed.groupBy("lang", "chunk", "ahead").agg(F.sum("times").alias("times")), "chunks")
    frequent = stored(dictionary.mapInPandas(screen, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
                      .where(F.col("times") >= min_count).select("hash"), "frequent-pairs")
    bits = bits_for(frequent.count(), each=64)
    bitmap = docs.sparkSession.sparkContext.broadcast(collect_bitmap(frequent.select(leading("hash", bits).alias("place")), bits))

    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted(words: Words) -> pd.DataFrame:
            totals = np.bincount(words.lang[words.own], words.times[words.own], len(words.langs)).astype(np.int64)
            rows = [pd.DataFrame({"lang": words.langs, "phrase": b"", "words": 0, "times": totals})]
            common, pair = (is_set(bitmap.value, words.hashes(n)) for n in (1, 2))
            for n in range(1, LONGEST + 1):
                if n > 2:  # a phrase goes on while its next pair is frequent
                    common = common & np.append(pair[n - 2:], np.zeros(n - 2, bool))
                elif n == 2:
                    common = pair
                at = np.flatnonzero(common & words.own & (words.left >= n))
                if len(at):
                    _, times, first = words.count(n, at)
                    spelled = [words.data[a:b] for a, b in zip(words.starts[first], words.ends[first + n - 1])]
                    rows.append(pd.DataFrame({"lang": words.langs[words.lang[first]], "phrase": spelled, "words": n, "times": times}))
            return pd.concat(rows)

        return by_size(frames, counted)

    return (dictionary.mapInPandas(spell, "lang string, phrase binary, words int, times long")
            .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("times").alias("f"))
            .where((F.col("f") >= min_count) | (F.col("words") == 0)))


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, absorbed_at: int = 100) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language of ``docs`` (text, lang): lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts where it is cut, and
    ``n`` all words of the language.  The score is floor(1000 a n / (l r)) at the
    cut where that is lowest, the first of equal ones.  A phrase is left out when
    a longer one that contains it occurs at least ``absorbed_at`` percent as
    often.  Equal scores are ordered by ``a``, then by phrase.  Null languages
    count as ``und``, null texts as empty; repeated rows count again.  A table
    without frequent phrases gives no rows.
    """
    counts = stored(phrase_counts(docs, min_count), "phrase-counts")
    known = counts.where("words > 0").select("lang", "phrase", "f")
    words = F.split("phrase", " ")
    candidates = counts.where("words > 1").withColumn("w", words)
    cuts = stored(candidates.select("lang", F.col("phrase").alias("whole"), F.col("f").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
                  .select("lang", "whole", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("phrase"),
                          F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("rest")), "phrase-cuts")
    left = stored(lookup(cuts, known, ["lang", "phrase"]).select("lang", "whole", "a", "k", F.col("f").alias("l"), F.col("rest").alias("phrase")), "left-parts")
    right = stored(lookup(left, known, ["lang", "phrase"]).select("lang", "whole", "a", "k", "l", F.col("f").alias("r")), "both-parts")
    scored = lookup(right, counts.where("words = 0").select("lang", F.col("f").alias("n")), ["lang"])
    a, n, l, r = (F.col(c).cast("decimal(38,0)") for c in "anlr")
    exact = scored.withColumns({"up": F.lit(1000) * a * n, "down": l * r}).withColumn("score", F.expr("up div down"))
    lowest = exact.groupBy("lang", "whole", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice("w", at, size), " "))))
    longer = (candidates.where("words > 2").select("lang", "f", F.explode(inner).alias("whole"))
              .groupBy("lang", "whole").agg(F.max("f").alias("longer")))
    kept = lowest.join(longer, ["lang", "whole"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_at))
    best = [F.desc("cut.score"), F.desc("a"), F.asc("whole")]
    dealt = kept.withColumn("part", F.crc32("whole") % 64)  # the best of each part first, so that no task gets a whole language
    leading_ones = dealt.withColumn("rank", F.row_number().over(W.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    return (leading_ones.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), F.col("whole").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
