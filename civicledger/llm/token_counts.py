"""Token counts of whole texts, encoded in batches that return lengths only.

A byte-level tokenizer never joins characters across a single space between
two other characters, so a text may be cut there without changing its tokens.
Each batch holds texts of about the same number of bytes, cut into such pieces;
every distinct piece is encoded once, whichever texts hold it.  Batches and
pieces keep a very long text from filling a worker's memory.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicledger.llm.tokenizer_files import json_tokenizer
from civicledger.llm.words import WordIds, slices_by_bytes

SAFE_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
BATCH_BYTES = 4_000_000


@functools.lru_cache(maxsize=2)
def piece_lengths(tokenizer_name: str) -> WordIds:
    tokenizer = json_tokenizer(tokenizer_name)
    encode = tokenizer.encode_batch_fast
    return WordIds(lambda pieces: [len(e) for e in encode(pieces, add_special_tokens=False)])


def count_tokens(text: str, lengths: WordIds) -> int:
    first, *rest = SAFE_BOUNDARY.split(text)
    return sum(lengths.values([first, *[" " + piece for piece in rest]]))


def token_counts(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty: no bytes, no tokens.  Special strings inside a
    text count as the library treats them by default; none are added.
    Repeated rows are counted each; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = piece_lengths(tokenizer)
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                n_tokens = [count_tokens(text, lengths) if text else 0 for text in part.column("text").to_pylist()]
                n_bytes = pc.fill_null(pc.binary_length(part.column("text")), 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        n_bytes.cast(pa.int64()),
                        pa.array(n_tokens, pa.int64()),
                        pa.array([n > limit for n in n_tokens], pa.bool_()),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    )
