"""Token counts of texts without building the tokens.

The merges of a byte-level BPE vocabulary are compiled into a deterministic
transducer: each arc reads one byte and says by how much the number of tokens
changes. Pieces start in its first state; where pieces start is found by the
splitting automaton, whose state maps over stretches of text are combined by a
prefix scan.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.byte_pairs import Vocabulary, merge_pairs
from paysentry.llm.pieces import split

#: States that a Python worker keeps at most; beyond that it compiles them anew.
MOST_STATES = 250_000
#: Counted pieces that a Python worker remembers at most.
REMEMBERED = 600_000


def byte_symbols() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte: itself
    if printable, else the next free character from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class CountingTransducer:
    """Reads bytes and keeps the number of tokens of what it has read.

    A token can be the last one of a text only if the text before it ends in a
    token that it does not merge with, and exactly one token can. A state
    therefore holds, for each unfinished suffix that may still grow into a token,
    the token before it and how the count there compares with the count now.
    States are built when first reached.
    """

    def __init__(self, merges: dict[tuple[bytes, bytes], int]):
        self.merges = merges
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.beginnings = {t[:i] for t in self.tokens for i in range(len(t))}
        self.together: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.states = {((b"", b"", 0),): 0}
        self.suffixes: list[tuple] = list(self.states)
        self.arcs: list[dict[int, tuple[int, int]]] = [{}]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        if (known := self.together.get((left, right))) is None:
            if len(self.together) > REMEMBERED:
                self.together.clear()
            parts = merge_pairs(left + right, lambda a, b: self.merges.get((a, b)))
            known = self.together[left, right] = parts == ([left, right] if left else [right])
        return known

    def _arc(self, state: int, byte: int) -> tuple[int, int]:
        grown = [(suffix + bytes([byte]), before, behind) for suffix, before, behind in self.suffixes[state]]
        token, change = next((s, behind + 1) for s, before, behind in grown
                             if s in self.tokens and self._stay_apart(before, s))
        reached = (*((s, before, behind - change) for s, before, behind in grown if s in self.beginnings), (b"", token, 0))
        if (to := self.states.get(reached)) is None:
            to = self.states[reached] = len(self.arcs)
            self.suffixes.append(reached)
            self.arcs.append({})
        self.arcs[state][byte] = to, change
        return to, change

    def count(self, piece: bytes) -> int:
        """The number of tokens of ``piece``."""
        state = total = 0
        for byte in piece:
            if (arc := self.arcs[state].get(byte)) is None:
                arc = self._arc(self._after_renewal(state), byte)
            state, change = arc
            total += change
        return total

    def _after_renewal(self, state: int) -> int:
        """``state``, after all other states are given up if there are too many."""
        if len(self.arcs) <= MOST_STATES:
            return state
        suffixes = self.suffixes[state]
        self._reset()
        if suffixes not in self.states:
            self.states[suffixes] = len(self.arcs)
            self.suffixes.append(suffixes)
            self.arcs.append({})
        return self.states[suffixes]


class TokenCounter:
    """Counts tokens as a ``tokenizer.json`` file of a byte-level BPE gives them,
    with its added tokens found inside texts and none put around them."""

    def __init__(self, definition: bytes):
        described = json.loads(definition)
        symbols = byte_symbols()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"])
        self.transducer = CountingTransducer({
            tuple(bytes(symbols[c] for c in part) for part in pair): rank for rank, pair in enumerate(pairs)})
        self.added = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        self.remembered: dict[str, int] = {}

    def _parts(self, text: str) -> list[str]:
        parts = [text]
        for added in self.added:
            parts = [p for part in parts for p in part.split(added)]
        return parts

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        parts = [self._parts(text) for text in texts]
        owners = [number for number, own in enumerate(parts) for _ in own]
        totals = np.array([len(own) - 1 for own in parts], np.int64)
        known = self.remembered
        for number, pieces in split(part for own in parts for part in own):
            if len(known) > REMEMBERED:
                known.clear()
            for piece in set(pieces).difference(known):
                known[piece] = self.transducer.count(piece.encode("utf-8", "surrogatepass"))
            totals[owners[number]] += sum(map(known.__getitem__, pieces))
        return totals


def token_count(documents: DataFrame, tokenizer_path: str, text: str = "text") -> Column:
    """The number of tokens (``bigint``) of column ``text`` by the tokenizer file
    at ``tokenizer_path``. NULL and empty texts have 0."""
    vocabulary = Vocabulary(documents.sparkSession, tokenizer_path, TokenCounter)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(vocabulary.tables().count(texts.fillna("").tolist()))

    return count(documents[text])
