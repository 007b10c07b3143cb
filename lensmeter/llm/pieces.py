"""SentencePiece vocabularies: encoding and decoding of runs of text.

Works with BPE models whose pieces hold the blank sign at their start only (checked
when a model is loaded), so merging never crosses the place where a blank follows
another character, and a text can be cut there.

Elsewhere a text is followed piece by piece.  Merging yields the one sequence in
which each pair of neighbours, merged on its own, stays as it is; a position therefore
has at most one fitting piece that ends there, given where the sequence began.
"""

from __future__ import annotations

import re
from functools import lru_cache

import sentencepiece

BLANK = "▁"
#: Just before a blank that follows another character: no piece crosses this place.
FREE_CUT = re.compile(r"(?<=[^ ])(?= )")


class Pieces:
    """One model: the library's encoder, and the pieces to follow a run of text from any point."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.rank, self.bytes = {}, []
        model = self.model
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes.append(b"")
            else:
                self.rank[piece.replace(BLANK, " ")] = (-model.get_score(i), i)
                self.bytes.append(piece.replace(BLANK, " ").encode())
        self.longest = max(map(len, self.rank))
        if any(" " in piece.lstrip(" ") for piece in self.rank):
            raise ValueError(f"{path} has pieces that go on after a blank")
        self.byte_ids = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if model.is_byte(i)}
        self.fits = lru_cache(maxsize=200_000)(self._fits)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of whole texts."""
        return self.model.encode([t or "" for t in texts], num_threads=1)

    def decode(self, ids) -> str:
        """The text of a sequence of ids, without the blank that encoding put first."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.rank.get(a + b, (float("inf"),))[0], i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == float("inf"):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, piece: str, after: str) -> bool:
        return self._merged(piece + after) == ([piece, after] if piece else [after])

    def covering(self, text: str, at: int) -> list[tuple[int, int]]:
        """Every place where a piece could stand that covers the character before ``at``."""
        return [
            (i, j)
            for i in range(max(0, at - self.longest), at)
            for j in range(at, min(len(text), i + self.longest) + 1)
            if text[i:j] in self.rank or (i, j) == (at - 1, at)
        ]

    def follow(self, text: str, entry: tuple[int, int], stop: int, like: dict[int, int] | None = None):
        """The pieces that can come after the one at ``entry``: start by end, and those that cover the character before ``stop``.

        With ``like``, the result for another entry, it gives None for the latter once both agree
        over the length of a piece: from there on they are the same.
        """
        start, exits, agreed = {entry[1]: entry[0]}, [], 0
        if entry[1] >= stop:
            return start, [entry]
        for i in range(entry[1], stop):
            if like is not None and i > entry[1]:
                agreed = agreed + 1 if start.get(i) == like.get(i) else 0
                if agreed > self.longest:
                    return start, None
            if i not in start:
                continue
            before = text[start[i] : i]
            for j in range(i + 1, min(len(text), i + self.longest) + 1):
                if (text[i:j] in self.rank or j == i + 1) and self.fits(before, text[i:j]):
                    if j >= stop:
                        exits.append((i, j))
                    start[j] = i
        return start, exits

    def ids(self, pieces: list[str]) -> list[int]:
        out = []
        for piece in pieces:
            known = self.rank.get(piece)
            out += [known[1]] if known else [self.byte_ids[f"<0x{b:02X}>"] for b in piece.encode("utf-8")]
        return out


@lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    """The vocabulary at ``path``, loaded once for each worker."""
    return Pieces(path)
