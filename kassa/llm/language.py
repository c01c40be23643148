"""Tell the language of documents.

A word that is known from labelled text is scored by its log frequency in
each language. An unknown word falls back to its character sequences: the
longest length of which any is known decides, down to single characters. A
document takes the language with the highest sum over its words.

Counts come from a bounded sample of labelled documents of each language.
Texts that are null or hold no letter are ``und``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.learning import labelled_sample
from kassa.llm.text import annotate

UNKNOWN = "und"
LONGEST = 4
SAMPLE_ROWS = 500
VOCABULARY = 20_000
REMEMBERED = 100_000

WORD = re.compile(r"[^\W\d_]+")


def sequences(word: str, length: int) -> list[str]:
    """The character sequences of a word with its ends marked."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


class Languages:
    """Log frequencies of words and character sequences by language."""

    def __init__(self, names: list[str], rows: list[tuple[int, str, int, int]]):
        """``rows``: length of the sequence (0 for a word), the sequence, the
        number of its language in ``names`` and its count there."""
        self.names = names
        self.known: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
        for length, term, _, _ in rows:
            self.known[length].setdefault(term, len(self.known[length]))
        self.scores = []
        for length, known in enumerate(self.known):
            counts = np.full((len(known), len(names)), 0.5)
            for n, term, language, count in rows:
                if n == length:
                    counts[known[term], language] += count
            self.scores.append(np.log(counts / np.maximum(counts.sum(0), 1)) if len(known) else counts)
        self.words = len(self.known[0])
        self.scores[0] = np.concatenate((self.scores[0], np.zeros((REMEMBERED, len(names)))))

    def backoff(self, words: list[str]) -> np.ndarray:
        """Scores of unknown words, a row for each."""
        scores, left = np.zeros((len(words), len(self.names))), range(len(words))
        for length in range(LONGEST, 0, -1):
            known = self.known[length]
            at = [[i for s in sequences(words[w], length) if (i := known.get(s)) is not None] for w in left]
            some = [w for w, i in zip(left, at, strict=True) if i]
            if some:
                sizes = np.array([len(i) for i in at if i])
                rows = self.scores[length].take(list(chain.from_iterable(at)), axis=0)
                scores[some] = np.add.reduceat(rows, np.cumsum(sizes) - sizes) / sizes[:, None]
            left = [w for w, i in zip(left, at, strict=True) if not i]
        return scores

    def remember(self, words: list[str]) -> None:
        """Keep the scores of unknown words, at most ``REMEMBERED`` at a time."""
        known = self.known[0]
        if len(known) + len(words) > len(self.scores[0]):
            for old in list(known)[self.words:]:
                del known[old]
        first = len(known)
        self.scores[0][first:first + len(words)] = self.backoff(words)
        known.update(zip(words, range(first, first + len(words)), strict=True))

    def tell(self, text: str | None) -> tuple[str, float]:
        """Language and its probability against the others."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found = WORD.findall(text.lower())
        if not found:
            return UNKNOWN, 0.0
        known = self.known[0]
        total = np.zeros(len(self.names))
        for start in range(0, len(found), REMEMBERED):
            part = found[start:start + REMEMBERED]
            new = list(dict.fromkeys(word for word in part if word not in known))
            if len(known) + len(new) > len(self.scores[0]):
                new = list(dict.fromkeys(word for word in part if known.get(word, self.words) >= self.words))
            if new:
                self.remember(new)
            total += self.scores[0].take([known[word] for word in part], axis=0).sum(0)
        odds = np.exp(total - total.max())
        return self.names[int(odds.argmax())], float(odds.max() / odds.sum())


def fit_languages(docs: DataFrame, labels: DataFrame, *, label: str = "lang", sample_rows: int = SAMPLE_ROWS,
                  vocabulary: int = VOCABULARY) -> Languages:
    """Count words and sequences in at most ``sample_rows`` labelled documents
    of each language; the ``vocabulary`` most frequent of each length and
    language that occur twice or more are kept."""
    sample = labelled_sample(docs, labels, label, sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for language, text in zip(*batch.to_pydict().values(), strict=True):
                found.setdefault(language, Counter()).update(WORD.findall(text.lower()))
            for language, counts in found.items():
                terms: Counter = Counter({(0, word): n for word, n in counts.items()})
                for word, n in counts.items():
                    for length in range(1, LONGEST + 1):
                        for s in sequences(word, length):
                            terms[length, s] += n
                lengths, texts = zip(*terms, strict=True) if terms else ((), ())
                yield pa.RecordBatch.from_arrays([
                    pa.array([language] * len(terms), pa.string()), pa.array(lengths, pa.int32()),
                    pa.array(texts, pa.string()), pa.array(terms.values(), pa.int64())], ["label", "length", "term", "n"])

    counts = (
        sample.select(F.col("label").cast("string"), "text").mapInArrow(count, "label string, length int, term string, n long")
        .groupBy("label", "length", "term").agg(F.sum("n").alias("n")).where("n > 1"))
    order = Window.partitionBy("label", "length").orderBy(F.desc("n"), "term")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= vocabulary)
    rows = best.select("length", "term", "label", "n").toArrow().to_pydict()
    names = sorted(set(rows["label"]))
    rows["label"] = [names.index(name) for name in rows["label"]]
    return Languages(names, sorted(zip(*rows.values(), strict=True)))


def tell_languages(docs: DataFrame, languages: Languages, *, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``document`` (its columns), ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def tell(texts: pa.Array) -> list[pa.Array]:
        found = [shared.value.tell(text.as_py()) for text in texts]
        return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

    return annotate(docs, tell, "lang_pred string, score double", keep)
