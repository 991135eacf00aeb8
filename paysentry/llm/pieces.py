"""Splits texts into the pieces that byte-level BPE vocabularies encode one by one.

The rule: a contraction such as 'll, or a run of letters, digits or other symbols,
each with one space before it if there is one, or white space. A small automaton
over classes of code points follows it. Its transition functions compose, so
stretches of text are followed side by side from every state, the stretches'
state maps are combined by a prefix scan, and a second pass marks where pieces
start.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

#: Code points handled at a time; bounds memory for any number and length of texts.
WINDOW = 1 << 20
#: Code points that one lane follows on its own before lanes are combined.
STRETCH = 256
#: Stands between texts; no code point has this number.
SEPARATOR = 0x110000
#: White space by the Unicode property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

LETTER, NUMBER, OTHER, SPACE, ATTACHED, ALONE, SHORT, LONG, BREAK = range(9)
FRESH, LETTERS, NUMBERS, OTHERS, AFTER_SPACE, BLANKS, ONE_LEFT, TWO_LEFT = range(8)


@cache
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    table = np.full(SEPARATOR + 1, OTHER, np.uint8)
    majors = np.array([unicodedata.category(chr(c))[0] for c in range(SEPARATOR)])
    table[:-1][majors == "L"], table[:-1][majors == "N"] = LETTER, NUMBER
    table[WHITE_SPACE], table[SEPARATOR] = SPACE, BREAK
    return table


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece starts, by ``16 * class + state``."""
    following, starts = np.zeros(16 * 9, np.uint8), np.zeros(16 * 9, bool)

    def arc(kind: int, state: int, to: int, start: bool) -> None:
        following[16 * kind + state], starts[16 * kind + state] = to, start

    for state in range(8):
        for kind, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS)):
            arc(kind, state, run, state not in (run, AFTER_SPACE))
        arc(SPACE, state, BLANKS, state != BLANKS)
        arc(ATTACHED, state, AFTER_SPACE, True)
        arc(ALONE, state, FRESH, True)
        for kind, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
            inside = state in (OTHERS, AFTER_SPACE)
            arc(kind, state, OTHERS if inside else left, not inside)
        arc(BREAK, state, FRESH, True)
    arc(LETTER, ONE_LEFT, FRESH, False)
    arc(LETTER, TWO_LEFT, ONE_LEFT, False)
    return following, starts


def _classified(codes: np.ndarray) -> np.ndarray:
    """Classes with what the rule looks ahead for: the last white space before
    other text, and apostrophes that begin a contraction of one or two letters."""
    kinds = _classes()[codes]
    after = np.append(kinds[1:], BREAK)
    last = (kinds == SPACE) & (after != SPACE) & (after != BREAK)
    kinds[last] = np.where(codes[last] == 0x20, ATTACHED, ALONE)
    quotes = np.flatnonzero(codes == ord("'"))
    if len(quotes):
        padded = np.append(codes, [SEPARATOR, SEPARATOR])
        first, second = padded[quotes + 1], padded[quotes + 2]
        kinds[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
        two = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (first == ord(a)) & (second == ord(b))
        kinds[quotes[two]] = LONG
    return kinds


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Where pieces start in an array of code points."""
    following, starts = _automaton()
    lanes = -(-len(codes) // STRETCH)
    kinds = np.full(lanes * STRETCH, BREAK, np.uint8)
    kinds[: len(codes)] = _classified(codes)
    steps = np.ascontiguousarray(kinds.reshape(lanes, STRETCH).T) * np.uint8(16)
    maps = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))
    for step in steps:
        maps = following[step[:, None] + maps]
    reach = 1
    while reach < lanes:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.append(np.uint8(FRESH), maps[:-1, FRESH])
    marks = np.empty((STRETCH, lanes), bool)
    for i, step in enumerate(steps):
        marks[i] = starts[step + state]
        state = following[step + state]
    return np.flatnonzero(marks.T.reshape(-1)[: len(codes)])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def split(texts: Iterable[str]) -> Iterator[tuple[int, list[str]]]:
    """``(number of the text, its pieces)``; a very long text comes in several
    parts, one after the other. A text without characters has no pieces."""
    group: list[tuple[int, str]] = []
    size = 0
    for number, text in enumerate(texts):
        if len(text) >= WINDOW:
            yield from ((number, part) for part in _split_long(text))
            continue
        if size + len(text) >= WINDOW:
            yield from _split_group(group)
            group, size = [], 0
        group.append((number, text))
        size += len(text) + 1
    yield from _split_group(group)


def _split_group(group: list[tuple[int, str]]) -> Iterator[tuple[int, list[str]]]:
    if not group:
        return
    joined = "\0" + "\0".join(text for _, text in group)
    codes = _codes(joined).copy()
    ends = np.cumsum([len(text) + 1 for _, text in group])
    codes[np.append(0, ends[:-1])] = SEPARATOR
    starts = piece_starts(codes)
    firsts = np.searchsorted(starts, np.append(0, ends)).tolist()
    bounds = [*starts.tolist(), len(joined)]
    for (number, _), first, last in zip(group, firsts, firsts[1:]):
        yield number, [joined[a:b] for a, b in zip(bounds[first + 1: last], bounds[first + 2: last + 1])]


def _split_long(text: str) -> Iterator[list[str]]:
    """Window by window, going on from a piece whose start no later text can change."""
    at, width = 0, WINDOW
    while at < len(text):
        part = text[at: at + width]
        bounds = piece_starts(_codes(part))
        if at + width < len(text):
            bounds = bounds[bounds <= len(part) - 3]
            if len(bounds) == 1:
                width *= 2
                continue
        else:
            bounds = np.append(bounds, len(part))
        bounds, width = bounds.tolist(), WINDOW
        yield [part[a:b] for a, b in zip(bounds, bounds[1:])]
        at += bounds[-1]
