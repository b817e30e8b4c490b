"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapdiff.llm.staging import in_small_batches

VOCABULARY = "byte_bpe_50k.json"
#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_loaded: dict[int, ByteLevelEncoder] = {}


def tokenizer_dir() -> str:
    """The folder of vocabulary files that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]


class ByteLevelEncoder:
    """The ids that a byte-level BPE tokenizer file gives, without added special tokens.

    The file's ids are its merge ranks, so ``tiktoken`` gives the same ids in a
    quarter of the time. Runs of about a million white-space characters are too
    long for it; the few texts with such runs go to ``tokenizers``.
    """

    def __init__(self, file: bytes):
        import tiktoken

        described = json.loads(file)
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte.__getitem__, entry)): i for entry, i in described["model"]["vocab"].items() if entry not in special}
        self.file, self.special, self.slow = file, special, None
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        #: The bytes of every id.
        self.entries = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for entry, i in [*ranks.items(), *((text.encode(), i) for text, i in special.items())]:
            self.entries[i] = entry

    def encode(self, text: str, special: bool) -> list[int]:
        """``special``: strings of special tokens inside the text become those tokens."""
        try:
            return self.fast.encode(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_str(self.file.decode())
            self.slow.encode_special_tokens = not special
            return self.slow.encode(text, add_special_tokens=False).ids


def encoder(file: bytes) -> ByteLevelEncoder:
    """The tokenizer of a file's content, kept per process."""
    key = hash(file)
    if key not in _loaded:
        _loaded[key] = ByteLevelEncoder(file)
    return _loaded[key]


def with_token_ids(rows: DataFrame, text: str, vocabulary_file: str, end_id: int = 0) -> DataFrame:
    """Replace the column ``text`` by ``ids`` and ``n_tokens``.

    ``ids`` holds little-endian unsigned 16-bit ids (null text: none), then the
    end id. The string of a special token becomes that token, as in the
    tokenizer's own ``encode``.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = rows.sparkSession.sparkContext.broadcast(file.read())
    others = [name for name in rows.columns if name != text]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary.value)
        end = np.array([end_id], "<u2").tobytes()
        for batch in batches:
            column = batch.column(text)
            for first in range(0, len(column), 500):
                part = batch.slice(first, 500)
                ids = [np.array(tokens.encode(value.as_py() or "", special=True), "<u2").tobytes() + end
                       for value in part.column(text)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in others), pa.array(ids, pa.binary()),
                     pa.array([len(value) // 2 for value in ids], pa.int64())],
                    names=[*others, "ids", "n_tokens"])

    kept = rows.select(*others)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema)
    return in_small_batches(rows).mapInArrow(encode, f"{schema}, ids binary, n_tokens long")
