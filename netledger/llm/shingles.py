"""Word shingles of texts as 64-bit hashes, in numpy."""

from __future__ import annotations

import re

import numpy as np

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_ANY_SPACE = re.compile(rb"[\t-\r ]")
_BLOCK = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, np.uint8)
    inside = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False].view(np.int8)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    powers = np.cumprod(np.full(int(lengths.max()), _ODD[0]), dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    terms = _LOWER[raw[inside]] * powers[place]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64) * _ODD[1]), starts


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the byte offset of every word (runs without ASCII white space, A-Z lower-cased)."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = len(data)
        if end - at > _BLOCK:
            cut = _ANY_SPACE.search(data, at + _BLOCK)
            end = cut.start() if cut else end
        h, s = _block_words(data[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    return (np.concatenate(hashes), np.concatenate(starts)) if hashes else (np.empty(0, np.uint64), np.empty(0, np.int64))


def shingle_sets(texts: list[str], words: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, in order of text and hash, and their number for each text.

    A text with fewer than ``words`` words has its whole sequence as one shingle; one without
    words has none.
    """
    raw = [t.encode() for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    hashes, starts = word_hashes(b" ".join(raw))
    owner = np.searchsorted(ends, starts, side="right")
    n_words = np.bincount(owner, minlength=len(texts))
    found, of = [], []
    if len(hashes) >= words:
        last = len(hashes) - words + 1
        whole = owner[:last] == owner[words - 1:]
        total = sum(hashes[i:i + last] * _ODD[i % 8] * np.uint64(2 * (i // 8) + 1) for i in range(words))
        found.append(mix(total[whole]))
        of.append(owner[:last][whole])
    first = np.cumsum(n_words) - n_words
    for text in np.flatnonzero((n_words > 0) & (n_words < words)):
        own = hashes[first[text]:first[text] + n_words[text]]
        found.append(mix((own * _ODD[:len(own)]).sum(keepdims=True) + np.uint64(n_words[text])))
        of.append(np.array([text]))
    if not found:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    shingles, text_of = np.concatenate(found), np.concatenate(of)
    order = np.lexsort((shingles, text_of))
    shingles, text_of = shingles[order], text_of[order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])]
    return shingles[new], np.bincount(text_of[new], minlength=len(texts))
