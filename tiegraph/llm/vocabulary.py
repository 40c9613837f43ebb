"""Byte-level BPE vocabularies read from a tokenizers JSON file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE file, which every machine must find at ``path``.

    Ids must follow the merge order, as they do in published files of this kind.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    as_byte = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(as_byte[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"]["merges"]]
    ids = [spec["model"]["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError(f"the ids in {path} do not follow the merge order")
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def token_widths(path: str) -> np.ndarray:
    """The number of UTF-8 bytes each token id stands for."""
    vocabulary = load_vocabulary(path)
    widths = np.zeros(vocabulary.n_vocab, np.int64)
    for i in range(vocabulary.n_vocab):
        try:
            widths[i] = len(vocabulary.decode_single_token_bytes(i))
        except KeyError:
            continue                     # an id the file leaves unused
    return widths


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
