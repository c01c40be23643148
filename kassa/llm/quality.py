"""Score documents for quality with gradient-boosted trees.

Each document becomes a few statistics of its characters, words and lines.
The trees are grown on histograms of a bounded sample of labelled documents
and stored as flat arrays, so that a batch of documents walks down each tree
in ``DEPTH`` numpy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.learning import labelled_sample, odds_ratio
from kassa.llm.text import BYTE_VALUES, LOWER, RunHashes, annotate, slices, words

DEPTH, TREES, BINS, RATE = 4, 60, 64, 0.2
SAMPLE_ROWS = 10_000

STATISTICS = (
    "log_bytes", "log_words", "word_length", "bytes_per_line", "distinct_words", "repeated_lines",
    "upper", "digits", "spaces", "newlines", "sentence_marks", "symbols", "not_ascii")

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "spaces": (_BYTES == 32) | (_BYTES == 9),
    "newlines": _BYTES == 10,
    "sentence_marks": np.isin(_BYTES, list(b".,;:?!'\"-")),
    "not_ascii": _BYTES >= 128,
}
_KINDS["symbols"] = (_BYTES > 32) & (_BYTES < 127) & ~np.isin(
    _BYTES, list(b".,;:?!'\"-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_WORD, _LINE = ~np.isin(_BYTES, list(b" \t\n\r")), _BYTES != 10


@dataclass
class Trees:
    """``feature`` and ``threshold`` of each inner node, ``value`` of each
    leaf; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, *, depth: int = DEPTH, trees: int = TREES, bins: int = BINS,
              rate: float = RATE, smoothing: float = 5.0, odds: float = 1.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss, each split chosen from the
    summed gradients of ``bins`` bins a feature. Without rows, or with one
    label only, every score is the share of label 1 (0.5 without rows). Where the
    rows are a sample with another share of label 1 than the documents to score,
    ``odds`` is the ratio of the odds there to those in the rows."""
    share = np.clip((y.sum() + 0.5) / (len(y) + 1), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner, width = 2 ** depth - 1, x.shape[1]
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(base, feature, threshold, value)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(width)], axis=1)
    cells = binned + np.arange(width) * bins
    score = np.full(len(y), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, here = 2 ** level - 1, 2 ** level
            at = (cells + (node - first)[:, None] * width * bins).ravel()
            sums = [np.bincount(at, np.repeat(w, width), here * width * bins).reshape(here, width, bins).cumsum(2)
                    for w in (slope, curve)]
            (left, left_c), (all_, all_c) = sums, [s[:, :, -1:] for s in sums]
            gain = left ** 2 / (left_c + smoothing) + (all_ - left) ** 2 / (all_c - left_c + smoothing) - all_ ** 2 / (all_c + smoothing)
            best = gain[:, :, :-1].reshape(here, -1).argmax(1)
            of, cut = best // (bins - 1), best % (bins - 1)
            feature[tree, first:first + here], threshold[tree, first:first + here] = of, edges[of, cut]
            mine = node - first
            node = 2 * node + 1 + (binned[np.arange(len(y)), of[mine]] > cut[mine])
        leaf = node - inner
        value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
        score += value[tree][leaf]
    return Trees(base + float(np.log(odds)), feature, threshold, value)


def statistics(texts: pa.Array) -> np.ndarray:
    """The ``STATISTICS`` of each text, one row a text; those of a null or
    empty text are 0."""
    found = [np.zeros((0, len(STATISTICS)))]
    for _, offsets, data in slices(texts):
        size, n = np.diff(offsets).astype(float), len(offsets) - 1
        some = np.maximum(size, 1)
        starts, ends, owner = words(data, offsets, _WORD)
        count = np.bincount(owner, minlength=n)
        hashes = RunHashes(BYTE_VALUES[LOWER[data]])
        distinct = _distinct(hashes(starts, ends), owner, n)
        line_starts, line_ends, line_owner = words(data, offsets, _LINE)
        lines = np.bincount(line_owner, minlength=n)
        repeated = lines - _distinct(hashes(line_starts, line_ends), line_owner, n)
        table = {
            "log_bytes": np.log1p(size), "log_words": np.log1p(count),
            "word_length": np.bincount(owner, ends - starts, n) / np.maximum(count, 1),
            "bytes_per_line": size / np.maximum(lines, 1),
            "distinct_words": distinct / np.maximum(count, 1), "repeated_lines": repeated / np.maximum(lines, 1)}
        for kind, of in _KINDS.items():
            sums = np.concatenate(([0], np.cumsum(of[data])))
            table[kind] = (sums[offsets[1:]] - sums[offsets[:-1]]) / some
        found.append(np.stack([table[name] for name in STATISTICS], axis=1))
    return np.concatenate(found)


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of different hashes of each owner."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n)


def fit_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees fitted on at most ``sample_rows`` labelled documents of each label."""
    sample = labelled_sample(docs, labels, label, sample_rows)
    columns = ", ".join(f"{name} double" for name in STATISTICS)
    rows = annotate(sample, lambda texts: list(map(pa.array, statistics(texts).T)), columns, ["label", "weight"]).toArrow()
    x = np.stack([rows[name].to_numpy() for name in STATISTICS], axis=1)
    y, weight = (rows["document"].combine_chunks().field(name).to_numpy(zero_copy_only=False) for name in ("label", "weight"))
    order = np.lexsort([*x.T, y])  # the same trees whatever order the rows arrive in
    return fit_trees(x[order], y[order].astype(float), odds=odds_ratio(y == 1, weight))


def score_quality(docs: DataFrame, trees: Trees, *, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``document`` (its columns) and ``score``, the probability
    of label 1. Null and empty texts are scored by their statistics, all 0."""
    return annotate(docs, lambda texts: [pa.array(trees.scores(statistics(texts)))], "score double", keep)
