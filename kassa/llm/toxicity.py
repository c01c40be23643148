"""Score documents for toxicity by how well they compress.

Two zstandard dictionaries are trained on labelled text: an ordinary one, and
one on the wording that sets toxic documents apart. Each short window of a
document is compressed with the ordinary dictionary and with both; toxic
wording is what gets shorter only with both. How many bytes the windows save
is compared with thresholds that further labelled documents calibrate.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.learning import labelled_sample, odds_ratio
from kassa.llm.quality import Trees, fit_trees
from kassa.llm.text import annotate

SAMPLE_ROWS = 2_000
SAMPLE_CHARS = 50_000
WINDOW = 64
ORDINARY_BYTES, TOXIC_BYTES = 8192, 600
# The trainer of dictionaries takes short samples, so texts are cut into pieces of this size.
SAMPLE_BYTES = 4000
STEM = 5
SAVINGS = (1, 2, 3, 4, 5, 6, 8)

WORD = re.compile(r"[^\W\d_]+")
SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=14, hash_log=14, chain_log=14, search_log=7, min_match=5, target_length=64,
    strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False)


@dataclass
class Compressors:
    """Contents of the two dictionaries, and the calibrated thresholds."""

    ordinary: bytes
    toxic: bytes
    thresholds: Trees | None = None

    @cached_property
    def pair(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=SETTINGS)
            made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=SETTINGS))
        return made

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in ("ordinary", "toxic", "thresholds")}

    def savings(self, texts: list[str | None]) -> np.ndarray:
        """For each text the shares of its windows that save at least so many
        bytes, the most that one saves, and the number of windows."""
        plain, both = (c.compress for c in self.pair)
        rows = np.zeros((len(texts), len(SAVINGS) + 3))
        for row, text in zip(rows, texts, strict=True):
            saved = np.array([len(plain(w)) - len(both(w)) for w in windows((text or "").lower().encode())] or [0])
            over = saved[:, None] >= SAVINGS
            row[:] = [*over.mean(0), saved.max(), over[:, 3].sum(), np.log(len(saved))]
        return rows

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.thresholds.scores(self.savings(texts.to_pylist()))


def windows(data: bytes) -> list[bytes]:
    """A text in windows of whole words, each of ``WINDOW`` bytes or little more."""
    found, at = [], 0
    while at < len(data):
        end = data.find(b" ", at + WINDOW)
        end = end if end >= 0 else len(data)
        found.append(data[at:end])
        at = end
    return found


def fit_compressors(texts: list[str], toxic: list[bool], *, odds: float = 1.0) -> Compressors:
    """Dictionaries from the first half of the texts, thresholds from the rest;
    ``odds`` as for ``fit_trees``."""
    half = len(texts) // 2
    shown = list(zip(texts[:half], toxic[:half], strict=True))
    counts = {True: Counter(), False: Counter()}
    words: Counter = Counter()
    for text, is_toxic in dict(shown).items():
        found = set(WORD.findall(text.lower()))
        counts[is_toxic].update({word[:STEM] for word in found})
        if is_toxic:
            words.update(found)
    sizes = {kind: max(1, sum(is_toxic == kind for _, is_toxic in shown)) for kind in counts}
    telling = {
        stem for stem, n in counts[True].items()
        if n >= max(3, sizes[True] / 50) and n / sizes[True] > 8 * (counts[False][stem] + 0.5) / sizes[False]}
    wording = Counter({word: n for word, n in words.items() if word[:STEM] in telling})
    whole = [text.lower().encode() for text, is_toxic in shown if not is_toxic]
    ordinary = [text[i:i + SAMPLE_BYTES] for text in whole for i in range(0, len(text), SAMPLE_BYTES)]
    found = Compressors(_trained(ordinary, ORDINARY_BYTES), _wording(wording))
    found.thresholds = fit_trees(found.savings(texts[half:]), np.array(toxic[half:], dtype=float), odds=odds)
    return found


def _wording(telling: Counter) -> bytes:
    """The most frequent words, the most frequent last, where matches cost least."""
    words = [f" {word}".encode() for word in sorted(telling, key=lambda word: (-telling[word], word))]
    kept = np.cumsum([len(word) for word in words]) <= TOXIC_BYTES
    return b"".join(reversed([word for word, keep in zip(words, kept, strict=True) if keep])) + b" "


def _trained(samples: list[bytes], size: int) -> bytes:
    """Content of a dictionary; of too few samples, their own end."""
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b" ".join([b" " * 8, *samples])[-size:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Compressors:
    """Fit on at most ``sample_rows`` documents of each label, leaving out those
    of more than ``SAMPLE_CHARS`` characters."""
    short = docs.where(F.char_length("text") <= SAMPLE_CHARS)
    rows = labelled_sample(short, labels, label, sample_rows).select(
        "text", "weight", (F.col("label") == 1).alias("toxic"), F.xxhash64("text").alias("order")).toArrow().to_pylist()
    rows.sort(key=lambda row: (row["order"], row["text"]))
    toxic = [row["toxic"] for row in rows]
    odds = odds_ratio(np.array(toxic, dtype=bool), np.array([row["weight"] for row in rows]))
    return fit_compressors([row["text"] for row in rows], toxic, odds=odds)


def score_toxicity(docs: DataFrame, compressors: Compressors, *, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``document`` (its columns) and ``score``, the probability
    of being toxic. A null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(compressors)
    return annotate(docs, lambda texts: [pa.array(shared.value.scores(texts))], "score double", keep)
