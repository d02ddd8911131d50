"""Splitting text into pieces that tokenizers encode independently, and encoding each piece once.

Natural text repeats its words, so encoding the distinct pieces of a batch and looking up the
rest costs far less than encoding every text in full, and gives the same ids as long as no
token can reach across a boundary between pieces.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Splits text into the words, numbers, symbol runs and spaces that byte-level BPE encodes one by one.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text handled at once: the memory of a task does not grow with the rows of an Arrow batch.
SLICE_BYTES = 2 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def byte_bpe_pattern():
    import regex

    return regex.compile(BYTE_BPE_PATTERN)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a rank file (a line per token: base64 bytes and rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, loaded once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def slices_by_bytes(batches: Iterable[pa.RecordBatch], text_col: str,
                    limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into runs of rows holding about ``limit`` bytes of text (at least one row).

    Yields each run with its texts; a NULL text is ``''``.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            part = batch.slice(start, stop - start)
            yield part, [t or "" for t in part[text_col].to_pylist()]
            start = stop


class PieceCache:
    """What ``encode`` makes of each piece, computed once for all pieces that keep coming back.

    Two generations bound the memory: once the young one holds ``max_bytes`` it becomes the old one,
    whose pieces move back when they are met again. Rare pieces are so forgotten and common ones kept.
    """

    def __init__(self, encode: Callable[[list], list], max_bytes: int = 64 << 20):
        self.encode, self.max_bytes = encode, max_bytes
        self.young, self.old, self.bytes = {}, {}, 0

    def learn(self, pieces: set) -> dict:
        """A dictionary that holds the result of every one of ``pieces``."""
        if self.bytes > self.max_bytes:
            self.young, self.old, self.bytes = {}, self.young, 0
        missing = pieces.difference(self.young)
        known = missing.intersection(self.old)
        new = list(missing - known)
        self.young.update(zip(known, map(self.old.__getitem__, known), strict=True))
        self.young.update(zip(new, self.encode(new), strict=True))
        self.bytes += 200 * len(missing) + 4 * sum(map(len, missing))  # objects, and an id for each byte at most
        return self.young


def in_batches(items: list, limit: int = 1 << 18) -> Iterator[list]:
    """Lists of items of about ``limit`` characters each; a longer item stands alone."""
    start, size = 0, 0
    for i, item in enumerate(items):
        if size and size + len(item) > limit:
            yield items[start:i]
            start, size = i, 0
        size += len(item)
    if start < len(items):
        yield items[start:]


_LONG_SPACE_RUN = re.compile(r"\s\s(?:\s|\Z)")
_SPACE_RUN_AROUND_SPACE = re.compile(r"\s (?:\s|\Z)")


class SpacedEncoder:
    """Byte-level BPE ids of whole texts, from pieces that begin at a space or a line break.

    The split pattern joins white space with other white space only in runs of three or more, or of
    two at the end of a text. Texts with such runs are cut at spaces alone if no run holds a space
    inside, and otherwise by the pattern itself. ``encode`` maps a list of strings to their ids as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.spaced = PieceCache(lambda words: encode([w if w[:1] == "\n" else " " + w for w in words]))
        self.plain = PieceCache(encode)

    def __call__(self, texts: list[str]) -> list[bytes]:
        heads: list[list[str]] = []
        tails: list[list[str]] = []
        for text in texts:
            tail = []
            single = len(" ".join(text.split())) == len(text)  # no run of white space at all
            if single or not _LONG_SPACE_RUN.search(text):
                first, *tail = text.replace("\n", " \n").split(" ")
                head = [first]
            elif not _SPACE_RUN_AROUND_SPACE.search(text):
                first, *more = text.split(" ")
                head = [first, *[" " + w for w in more]]
            else:
                head = byte_bpe_pattern().findall(text)
            heads.append(head)
            tails.append(tail)
        plain = self.plain.learn(set().union(*heads)).__getitem__
        spaced = self.spaced.learn(set().union(*tails)).__getitem__
        return [b"".join(map(plain, h)) + b"".join(map(spaced, t)) for h, t in zip(heads, tails, strict=True)]
