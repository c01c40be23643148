"""Find credentials in documents.

Three patterns find credentials by their form: values assigned to a telling
name, cloud access keys and long hexadecimal runs. Further secrets have no
form but randomness: a byte-pair vocabulary learnt from ordinary text splits a
random string into many short tokens, so few characters per token expose it.
Only long unbroken runs that mix letters and digits are tried, and those known
to be digests or identifiers are left out. Ordinary words in a run, as in the
path of a URL, would hide a random part, so what stands between them is tried
by itself too.

Spans are ``kind:start:end`` in code points, end exclusive. A null text is
empty and has none.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.text import annotate
from kassa.llm.tokens import tokenizer

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests in hexadecimal.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
KNOWN = re.compile(UUID + r"|[0-9][0-9-]*|(sha(1|256|384|512)|md5)[-=].*")
PART = re.compile(UUID + r"(?![A-Za-z0-9+])|(?:sha(?:1|256|384|512)|md5)[-=][A-Za-z0-9+/]+|[A-Za-z0-9+]+")
LEAST_CHARS = 20

RANDOM_BELOW = 2.2
ORDER = ("assign", "access", "hex", "random")


def find_secrets(docs: DataFrame, vocabulary: str, *, keep: list[str] | None = None,
                 random_below: float = RANDOM_BELOW) -> DataFrame:
    """Per document: ``document`` (its columns) and ``secrets``, structs of
    ``kind``, ``start`` and ``end`` ordered by start and then kind.

    ``vocabulary`` is the path of a rank file of a byte-level vocabulary that
    every executor can read."""

    def scan(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([_spans(text or "", vocabulary, random_below) for text in texts.to_pylist()], SPANS)]

    return annotate(docs, scan, "secrets array<struct<kind: string, start: int, end: int>>", keep)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def redact_secrets(docs: DataFrame, vocabulary: str, *, mark: str = "[secret]",
                   random_below: float = RANDOM_BELOW) -> DataFrame:
    """All documents with their columns, each secret in their texts replaced by
    ``mark``; secrets that overlap share one."""

    def redact(texts: pa.Array) -> list[pa.Array]:
        clean = [text and _redacted(text, _spans(text, vocabulary, random_below), mark) for text in texts.to_pylist()]
        return [pa.array(clean, pa.string())]

    return annotate(docs, redact, "clean string").select(*[
        F.col("clean").alias("text") if name == "text" else F.col(f"document.`{name}`") for name in docs.columns])


def _redacted(text: str, spans: list[dict], mark: str) -> str:
    at, kept = 0, []
    for span in spans:
        if span["start"] >= at:
            kept += [text[at:span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*kept, text[at:]])


def _spans(text: str, vocabulary: str, random_below: float) -> list[dict]:
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    for m in RUN.finditer(text):
        found += [("random", m.start() + i, m.start() + j) for i, j in _random_parts(m[0], vocabulary, random_below)]
    found.sort(key=lambda x: (x[1], ORDER.index(x[0]), x[2]))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


def _random_parts(run: str, vocabulary: str, below: float) -> list[tuple[int, int]]:
    """Where a run looks random: as a whole, or else between its ordinary parts."""
    if not _is_mixed(run) or _is_known(run):
        return []
    if _is_split(run, vocabulary, below):
        return [(0, len(run))]
    between, joined = [], False
    for part in PART.finditer(run):
        odd = not _is_known(part[0]) and _is_split(part[0], vocabulary, below)
        if odd and joined:
            between[-1][1] = part.end()
        elif odd:
            between.append([part.start(), part.end()])
        joined = odd
    return [(i, j) for i, j in between
            if j - i >= LEAST_CHARS and _is_mixed(run[i:j]) and not _is_known(run[i:j]) and _is_split(run[i:j], vocabulary, below)]


def _is_mixed(run: str) -> bool:
    return any(c.isdigit() for c in run) and any(c.isalpha() for c in run)


def _is_known(run: str) -> bool:
    return bool(KNOWN.fullmatch(run) or len(run) in DIGEST_LENGTHS and re.fullmatch("[0-9a-fA-F]+", run))


def _is_split(run: str, vocabulary: str, below: float) -> bool:
    """Whether the vocabulary has only short tokens for a run."""
    return len(run) < below * len(tokenizer(vocabulary).encode_ordinary(run))
