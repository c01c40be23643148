"""Byte-level tokenizers, loaded once per process from a file of ranks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# The pattern by which the vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer whose ``token rank`` lines ``path`` holds; the end-of-text
    mark takes the first free id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
