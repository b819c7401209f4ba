"""Word-level helpers shared by the operators that run in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_bytes(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts hold about ``most_bytes`` together (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8 (``bytes.split`` splits on exactly those six characters)."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordIds:
    """Remembers a value for each distinct word.

    ``value_of`` turns a list of new words into one value each.  Words are held in two halves: when the newer one is
    full (by ``most`` words or by their bytes), it becomes the older one, whose own words are forgotten unless they
    were met again since.  This bounds the memory on any input, keeps frequent words, and changes no result.
    """

    def __init__(self, value_of, most: int = 1_000_000, most_bytes: int = 64_000_000):
        self.value_of, self.most, self.most_bytes = value_of, most, most_bytes
        self.known, self.older, self.held = {}, {}, 0

    def values(self, words: Iterable) -> list:
        words = words if isinstance(words, list) else list(words)
        known, older = self.known, self.older
        found = list(map(known.get, words))
        if None in found:
            missing = {w for w, v in zip(words, found) if v is None}
            new = [w for w in missing if w not in older]
            known.update((w, older[w]) for w in missing if w in older)
            known.update(zip(new, self.value_of(new)))
            found = list(map(known.__getitem__, words))
            self.held += sum(map(len, missing))
            if 2 * len(known) > self.most or 2 * self.held > self.most_bytes:
                self.known, self.older, self.held = {}, known, 0
        return found
