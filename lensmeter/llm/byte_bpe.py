"""Byte-level BPE vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
import tokenizers

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as a letter: printable ones as themselves, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes as the tokenizers library does, special strings in texts included, several times as fast."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        split = config["pre_tokenizer"]
        if config["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError(f"{path} is no plain byte-level vocabulary")
        letters = _byte_of_letter()
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, word)): i for word, i in config["model"]["vocab"].items() if word not in special}
        self._model = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._path = path
        self.end_of_text = max(special.values())
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for word, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.lengths[i] = len(word)

    def encode(self, text: str | None) -> np.ndarray:
        try:
            return self._model.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # its pattern search gives up on runs of about a million blanks
            return np.array(_library(self._path).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def _library(path: str) -> tokenizers.Tokenizer:
    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return model


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, loaded once for each worker."""
    return ByteBpe(path)
