"""Cost-balanced packing of tokenised documents into fixed-length sequences.

The cost of a sequence is linear in its tokens plus quadratic in the length of
each document in it, as attention is.  Documents are placed in descending
length on the cheapest sequence that still has room, which evens out the cost
of sequences.  Packing works through each partition in windows of a bounded
number of tokens, so neither memory nor the work of a task grows with the
corpus, and nothing is shuffled.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from civicledger.llm.tokenizer_files import json_tokenizer
from civicledger.llm.words import WordIds, slices_by_bytes

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 2_000_000
QUADRATIC = 1 / 2048  # a document as long as a sequence costs as much by attention as by its tokens
ID_BYTES = 4
BATCH_BYTES = 2_000_000


PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
RARE = "\U00010000"  # letters from here on are left to the tokenizer's own tables
# Byte-level tokenizers write every byte as a visible character: those without one follow from 256 on, in order.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in VISIBLE)}


@functools.lru_cache(maxsize=2)
def word_token_ids(tokenizer_name: str) -> WordIds:
    """Little-endian 32-bit token ids of a word; this kind of tokenizer drops white space, so words encode alone.

    It lower-cases a text and cuts it into runs of letters, digits and other characters before its merges apply.
    For printable ASCII words and lower-case words of any letters that is done here, which takes a fraction of the time
    of its general rules.  All other words, and those with one of its special tokens in them, are encoded whole.
    """
    tokenizer = json_tokenizer(tokenizer_name)
    merged = tokenizer.model.tokenize
    special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "(?!)", re.I)

    def ids(words: list[bytes]) -> list[bytes]:
        found: list[bytes | None] = []
        others = []
        for word in words:
            text = word.decode("utf-8", "surrogatepass")
            low = text.lower()
            if text.isascii() and text.isprintable() and not special.search(text):
                pieces = [low] if low.isalpha() else PLAIN_PIECES.findall(low)
            elif low == text and text.isalpha() and text.isprintable() and is_normalized("NFC", text) and max(text) < RARE:
                pieces = [word.decode("latin-1").translate(BYTE_LETTERS)]
            else:
                found.append(None)
                others.append(text)
                continue
            found.append(array("I", [token.id for piece in pieces for token in merged(piece)]).tobytes())
        encoded = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [array("I", next(encoded).ids).tobytes() if x is None else x for x in found]

    return WordIds(ids, most=200_000)


def token_ids(texts: pa.StringArray, word_ids: WordIds) -> list[bytes]:
    """The token ids of each text; every distinct word of the batch is looked up once."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    of_word = word_ids.values(coded.dictionary.cast(pa.binary()).to_pylist())
    sizes = np.fromiter(map(len, of_word), np.int64, len(of_word)) // ID_BYTES
    word = coded.indices.to_numpy()
    n = sizes[word]
    ends = np.cumsum(n)
    at = np.repeat((np.cumsum(sizes) - sizes)[word] - (ends - n), n) + np.arange(n.sum())
    ids = np.frombuffer(b"".join(of_word), "<u4")[at]
    cuts = np.append(0, ends)[words.offsets.to_numpy() - words.offsets[0].as_py()]
    return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def place(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of one window.

    Whole sequences are cut off long documents first.  The rest goes, longest
    first, to the cheapest sequence with room for all of it; where none has,
    it is cut over the cheapest ones with any room.  The sequences hold less
    than ``capacity`` free tokens in total.
    """
    pieces, n_full = [], 0
    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[doc]) // capacity * capacity, capacity):
            pieces.append((int(doc), start, capacity, n_full, 0))
            n_full += 1
    rest = lengths % capacity
    n_open = -(-int(rest.sum()) // capacity)
    free, cost = np.full(n_open, capacity), np.zeros(n_open)
    for doc in np.argsort(-rest, kind="stable"):
        left, start = int(rest[doc]), int(lengths[doc] - rest[doc])
        while left:
            fits = free >= left
            best = int(np.where(fits if fits.any() else free > 0, cost, np.inf).argmin())
            n = min(left, int(free[best]))
            pieces.append((int(doc), start, n, n_full + best, capacity - int(free[best])))
            free[best] -= n
            cost[best] += n + QUADRATIC * n * n
            left, start = left - n, start + n
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most 2048 tokens.

    ``docs`` has ``doc_id`` and ``text``.  A document is its text's token ids
    and then ``end_id``; a null or empty text is ``end_id`` alone.  Every id is
    in exactly one piece.  Repeated rows are packed each.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, token_ids``;
    ``token_ids`` holds the piece's ids as little-endian 32-bit numbers.  Pass a
    written table: sequences follow the order of rows in each partition, and a
    task that runs again must meet the same rows.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = word_token_ids(tokenizer)
        next_sequence = TaskContext.get().partitionId() << 36
        doc_ids, blobs, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = np.array([len(b) // ID_BYTES for b in blobs], np.int64)
            pieces = place(lengths)
            doc, start, length, sequence, offset = np.array(pieces, np.int64).T
            ids = [blobs[d][s * ID_BYTES : (s + n) * ID_BYTES] for d, s, n, _, _ in pieces]
            columns = [
                pa.array([doc_ids[d] for d in doc], id_arrow_type),
                pa.array(start),
                pa.array(length),
                pa.array(lengths[doc]),
                pa.array(sequence + next_sequence),
                pa.array(offset),
                pa.array(ids, pa.binary()),
            ]
            next_sequence += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(columns, names)

        id_arrow_type = None
        for batch in batches:
            id_arrow_type = batch.schema.field("doc_id").type
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), token_ids(part.column("text"), word_ids)):
                    doc_ids.append(doc_id)
                    blobs.append(ids + end)
                    held += len(blobs[-1]) // ID_BYTES
                    if held >= WINDOW_TOKENS:
                        yield packed()
                        doc_ids, blobs, held = [], [], 0
        if blobs:
            yield packed()

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack,
        f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )
