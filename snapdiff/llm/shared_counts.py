"""Corpus-wide counts of 64-bit keys, brought back to the texts that hold them.

Texts are dealt into blocks of a few megabytes. A block sends each of its
distinct keys once, packed in sorted order; tasks that own a part of the key
space add them up and answer with counts alone, in the order of the request.
The block, read again, makes the same keys and finds their counts beside them.
So no table of all keys is ever broadcast, and a key costs about six bytes for
each block that holds it, however often it occurs there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
Keys = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def squeeze(values: np.ndarray) -> bytes:
    """Bytes of an integer array, compressed plane by plane behind their length."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], n * 8, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def block_count(rows: DataFrame, text: str) -> int:
    """How many blocks the texts of a table need."""
    size = rows.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 16)).first()[0] or 0
    return 1 + size // BLOCK_BYTES


def total_counts(blocks: DataFrame, parts: int, keys: Keys, answer: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Total counts of the keys of every block.

    ``keys`` gives a block's distinct keys in order and their counts. Returns
    ``block``, ``part`` and ``totals``, squeezed; all parts in order match the
    block's keys. Odd keys are also summed up: ``odd_keys`` and ``odd_total``
    hold, once for each part, how many have a count and their sum. ``answer``
    can turn the distinct keys of a part and their totals into other numbers to
    send back; keys with equal upper 32 bits are always in one part.
    """

    def send(table: pa.Table) -> pa.Table:
        found, counts = keys(table)
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "part": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), table["block"][0].as_py()), pa.int32()),
            "keys": pa.array([squeeze(np.diff(found[cuts[i] : cuts[i + 1]], prepend=np.uint64(0))) for i in full], pa.binary()),
            "counts": pa.array([squeeze(counts[cuts[i] : cuts[i + 1]]) for i in full], pa.binary()),
        })

    def add(table: pa.Table) -> pa.Table:
        found = [np.cumsum(unsqueeze(x.as_py()), dtype=np.uint64) for x in table["keys"]]
        counts = np.concatenate([unsqueeze(x.as_py()) for x in table["counts"]])
        distinct, which = np.unique(np.concatenate(found), return_inverse=True)
        totals = np.bincount(which, counts, len(distinct)).astype(np.uint64)
        odd = (distinct & np.uint64(1)).astype(bool)
        sent_back = (totals if answer is None else answer(distinct, totals))[which]
        cuts = np.cumsum([len(x) for x in found])[:-1]
        once = np.zeros(len(found), np.int64)
        once[0] = 1
        return pa.table({
            "block": table["block"], "part": table["part"],
            "totals": pa.array([squeeze(x) for x in np.split(sent_back, cuts)], pa.binary()),
            "odd_keys": once * int((totals[odd] > 0).sum()), "odd_total": once * int(totals[odd].sum()),
        })

    sent = blocks.groupBy("block").applyInArrow(send, "part int, block int, keys binary, counts binary")
    return sent.groupBy("part").applyInArrow(
        add, "block int, part int, totals binary, odd_keys long, odd_total long")


def in_key_order(answers: pa.Table) -> np.ndarray:
    """The totals of one block, in the order of its keys."""
    order = np.argsort(answers["part"].to_numpy())
    values = answers["totals"]
    return np.concatenate([unsqueeze(values[int(i)].as_py()) for i in order]) if len(order) else np.zeros(0, np.uint64)
