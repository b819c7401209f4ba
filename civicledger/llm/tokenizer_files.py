"""Public tokenizer files, opened once per Python process.

A file is named by path, or by name inside the folder of the environment
variable ``TOKENIZER_DIR``, which every executor has.
"""

from __future__ import annotations

import functools
import os


def tokenizer_path(name: str) -> str:
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def json_tokenizer(name: str):
    """A ``tokenizers`` file; each Spark task encodes on its own core only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=4)
def sentence_pieces(name: str):
    """A ``sentencepiece`` model file."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name))
