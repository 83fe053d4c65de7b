"""Hashes of word sequences, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
#: A random odd number for each byte value and for each place within a word or a shingle.
BYTE_CODES = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64) * 2 + 1
PLACE_CODES = _RANDOM.integers(1 << 63, size=64, dtype=np.uint64) * 2 + 1
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(texts: list[str], width: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``width`` words, text after text, and their counts.

    Words are what white space (space, tab to carriage return) separates. A text of
    fewer words counts as one shingle; a text without words has none. ``lower`` folds
    A to Z. Texts are taken a few at a time to keep arrays small.
    """
    found, counts, group, held = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [], 0
    for at, text in enumerate(texts):
        group.append(text.encode())
        held += len(group[-1]) + 1
        if held >= 1 << 18 or at == len(texts) - 1:
            hashes, number = _group_hashes(group, width, lower)
            found.append(hashes)
            counts.append(number)
            group, held = [], 0
    return np.concatenate(found), np.concatenate(counts)


def _group_hashes(group: list[bytes], width: int, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(group) + b" ", np.uint8)
    data = LOWER[data] if lower else data
    blank = BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    text_starts = np.cumsum([1, *(len(g) + 1 for g in group)])
    first = np.searchsorted(starts, text_starts)
    words = np.diff(first)
    if not len(starts):
        return np.empty(0, np.uint64), words
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    codes = BYTE_CODES[data] * PLACE_CODES[place & 63]
    codes[place >= 64] = mixed(codes[place >= 64] + (place[place >= 64] >> 6).astype(np.uint64))
    codes[blank] = 0
    word = mixed(np.add.reduceat(codes, starts) + (ends - starts).astype(np.uint64))
    shingle = np.zeros(len(word), np.uint64)
    text_of = np.repeat(np.arange(len(words)), words)
    left = first[1:][text_of] - np.arange(len(word))  # words from here to the text's end
    for k in range(width):
        shingle[: len(word) - k] += np.where(left[: len(word) - k] > k, word[k:] * PLACE_CODES[k], 0)
    whole = (left >= width) | ((words[text_of] < width) & (left == words[text_of]))
    shingle, text_of = mixed(shingle[whole]), text_of[whole]
    order = np.lexsort((shingle, text_of))
    shingle, text_of = shingle[order], text_of[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text_of[1:] != text_of[:-1])
    return shingle[new], np.bincount(text_of[new], minlength=len(words))
