"""Quality rules on how a public tokenizer takes a text.

Natural text of a script gives a typical number of characters per token, few
byte-fallback tokens and a varied choice of tokens.  Texts outside the bands of
their script are rejected: random letters and encoded data break into tiny
tokens, mangled encodings fall back to bytes, boilerplate repeats few tokens.

Latin-script languages differ most in their accents, which cost tokens of their
own, so Latin texts have three bands by the share of characters beyond ASCII.
Their letters are also measured apart from digits and punctuation: numbers take
a token for each digit in clean texts too.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicledger.llm.tokenizer_files import sentence_pieces
from civicledger.llm.words import WordIds, slices_by_bytes, split_words

BATCH_BYTES = 4_000_000
WINDOW = 5
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """What texts of a script may show: characters per token, share of byte tokens, bits of entropy per token.

    ``least_letters`` is the least number of letters per token with letters.
    """

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float
    least_letters: float = 0.0


# Bands for a 32,000-piece vocabulary made mostly from Latin-script text.  The
# entropy is relative: bits per token over the most that so many tokens allow.
# The bands leave room for short notes that are half numbers and for long, plain prose.
BANDS = {
    "Latin": Band(1.0, 9.0, 0.10, 0.40, 1.75),
    "accented Latin": Band(1.0, 9.0, 0.10, 0.40, 1.50),
    "mostly accented Latin": Band(0.9, 9.0, 0.20, 0.40),
    "Cyrillic": Band(1.1, 6.0, 0.15, 0.40),
    "Greek": Band(0.8, 4.0, 0.40, 0.40),
    "Han": Band(0.3, 2.5, 0.80, 0.40),
    "other": Band(0.2, 9.0, 0.95, 0.35),
}
MOSTLY_ACCENTED = 0.2  # share of characters beyond ASCII, above that of French, below that of Vietnamese
# First code point of each block of letters, and its script (None: no letters).
BLOCKS = (
    (0x0000, None),
    (0x0041, "Latin"),
    (0x005B, None),
    (0x0061, "Latin"),
    (0x007B, None),
    (0x00C0, "Latin"),
    (0x0250, "other"),
    (0x0300, None),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "other"),
    (0x2000, None),
    (0x2C00, "other"),
    (0x3400, "Han"),
    (0xA000, "other"),
    (0xE000, None),
    (0xF900, "Han"),
    (0xFB00, "other"),
    (0x1F000, None),
    (0x20000, "Han"),
    (0xE0000, None),
)
BLOCK_STARTS = np.array([start for start, _ in BLOCKS])


@functools.lru_cache(maxsize=2)
def piece_ids(tokenizer_name: str) -> WordIds:
    """Piece ids of a word, as little-endian 32-bit numbers (pieces never reach over white space)."""
    model = sentence_pieces(tokenizer_name)

    def ids(words: list[bytes]) -> list[bytes]:
        texts = [w.decode("utf-8", "surrogatepass") for w in words]
        return [np.array(i, "<u4").tobytes() for i in model.encode(texts, num_threads=1)]

    return WordIds(ids, most=500_000)


@functools.lru_cache(maxsize=2)
def byte_piece(tokenizer_name: str) -> np.ndarray:
    model = sentence_pieces(tokenizer_name)
    return np.array([model.is_byte(i) for i in range(model.get_piece_size())])


@functools.lru_cache(maxsize=2)
def piece_letters(tokenizer_name: str) -> np.ndarray:
    """The number of letters in each piece; byte pieces have none."""
    model = sentence_pieces(tokenizer_name)
    pieces = range(model.get_piece_size())
    return np.array([0 if model.is_byte(i) else sum(map(str.isalpha, model.id_to_piece(i))) for i in pieces])


def main_script(text: str) -> str:
    """The script with more than half of the letters, by code-point blocks."""
    if text.isascii():
        return "Latin" if not text.isspace() and text else "other"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.bincount(np.searchsorted(BLOCK_STARTS, codes, side="right") - 1, minlength=len(BLOCKS))
    by_script: dict[str | None, int] = {}
    for (_, script), n in zip(BLOCKS, counts.tolist()):
        by_script[script] = by_script.get(script, 0) + n
    by_script.pop(None)
    most = max(by_script, key=by_script.get)
    return most if 2 * by_script[most] > sum(by_script.values()) else "other"


def band_of(script: str, word_bytes: bytes, n_chars: int) -> Band:
    """The band of a text, for Latin script by its share of characters beyond ASCII."""
    if script != "Latin" or word_bytes.isascii():
        return BANDS[script]
    beyond = n_chars - np.count_nonzero(np.frombuffer(word_bytes, np.uint8) < 0x80)
    return BANDS["mostly accented Latin" if beyond > MOSTLY_ACCENTED * n_chars else "accented Latin"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text, the first time included."""
    if len(words) <= window:
        return 0
    numbers = dict(zip(words, range(len(words))))
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    # Rank pairs, then pairs of pairs and so on: equal ranks are equal runs, without relying on hashes.
    runs, size = ids, 1
    while size < window:
        step = min(size, window - size)
        runs = np.unique(runs[:-step] * len(words) + runs[step:], return_inverse=True)[1]
        size += step
    again = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(runs)] += again
    edges[window:] -= again
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.encode("utf-8", "surrogatepass").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(text: str | None, pieces: WordIds, is_byte: np.ndarray, letters: np.ndarray) -> dict:
    text = text or ""
    words = split_words(text)
    word_bytes = b"".join(words)
    # Code points are the bytes that do not continue a character.
    n_chars = len(word_bytes) if text.isascii() else len(word_bytes.decode("utf-8", "surrogatepass"))
    n_repeat = repeated_words(words)
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    ids = np.frombuffer(b"".join(pieces.values(words)), "<u4")
    row = {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "script": main_script(text),
        "chars_per_token": 0.0,
        "byte_share": 0.0,
        "token_entropy": 0.0,
    }
    letters_per_token = 0.0
    if len(ids):
        counts = np.unique(ids, return_counts=True)[1] / len(ids)
        entropy = float(-(counts * np.log2(counts)).sum())
        row["chars_per_token"] = n_chars / len(ids)
        row["byte_share"] = float(is_byte[ids].mean())
        row["token_entropy"] = entropy / np.log2(len(ids)) if len(ids) > 1 else 0.0
        in_tokens = letters[ids]
        letters_per_token = float(in_tokens.sum() / max(1, np.count_nonzero(in_tokens)))
    band = band_of(row["script"], word_bytes, n_chars)
    row["kept"] = bool(
        not failed
        and band.least_chars <= row["chars_per_token"] <= band.most_chars
        and row["byte_share"] <= band.most_bytes
        and row["token_entropy"] >= band.least_entropy
        and letters_per_token >= band.least_letters
    )
    return row


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "script string, chars_per_token double, byte_share double, token_entropy double, kept boolean"
)


def tokenizer_fertility(docs: DataFrame, tokenizer: str = "piece_bpe_32k.model") -> DataFrame:
    """Measures of each text, and whether it is kept.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated
    rows measured each.  A text fails the basic rules with fewer than ten words
    or more than a fifth of its words in repeated runs; a null or empty text has
    no words and fails.  All others are kept if their figures lie in the bands
    of their main script.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, is_byte, letters = piece_ids(tokenizer), byte_piece(tokenizer), piece_letters(tokenizer)
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                rows = [measure(text, pieces, is_byte, letters) for text in part.column("text").to_pylist()]
                table = pa.RecordBatch.from_pylist(rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *table.columns], ["doc_id", *table.schema.names])

    return docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {id_type}, {COLUMNS}")
