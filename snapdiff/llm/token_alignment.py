"""Which tokens of two tokenizers stand for the same piece of a text.

Both token sequences are described by the byte positions where tokens end. As
long as the tokenizers agree, the ends of one sequence equal those of the other
at a fixed shift of the index, so whole runs are compared at once and skipped in
growing steps. Where they differ, single tokens are followed until both end
together again; that gives the next shift.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.shared_counts import block_count, in_key_order, total_counts
from snapdiff.llm.staging import in_small_batches, stored
from snapdiff.llm.tokens import VOCABULARY, encoder, tokenizer_dir
from snapdiff.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
#: Texts are aligned in slices of about this many bytes.
SLICE_BYTES = 1 << 18
_SPREAD = np.uint64(0x9E3779B1)  # odd, so it permutes 32-bit numbers
_LOW = np.uint64((1 << 32) - 1)
_pieces: dict[int, tuple[object, list[bytes]]] = {}


def piece_encoder(model: bytes) -> tuple[object, list[bytes]]:
    """A sentence piece model and the bytes of each of its ids, kept per process."""
    key = hash(model)
    if key not in _pieces:
        import sentencepiece

        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        entries = [bytes([int(loaded.id_to_piece(i)[3:5], 16)]) if loaded.is_byte(i) else loaded.id_to_piece(i).replace("▁", " ").encode()
                   for i in range(loaded.get_piece_size())]
        _pieces[key] = loaded, entries
    return _pieces[key]


def pack(values: np.ndarray) -> bytes:
    """Bytes of non-negative integers, in the smallest width that holds them."""
    raw = values.astype(np.min_scalar_type(values.max(initial=0)).newbyteorder("<")).tobytes()
    return bytes([len(raw) // max(1, len(values))]) + len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    raw = pa.decompress(data[9:], int.from_bytes(data[1:9], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(raw, f"<u{data[0] or 1}").astype(np.int64)


def mark(places: np.ndarray, size: int) -> np.ndarray:
    """A bit for each of ``size`` tokens: whether it ends a group."""
    bits = np.zeros(size, bool)
    bits[places] = True
    return np.packbits(bits)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes into ``a`` and ``b`` of all ends that both sequences have.

    Both are strictly increasing and close with the same end.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends_a, ends_b = a.tolist(), b.tolist()
    # equal stretches are compared as bytes
    raw_a, raw_b = a.astype("<u4").tobytes(), b.astype("<u4").tobytes()
    size_a, size_b = len(raw_a), len(raw_b)
    i = j = 0
    firsts, shifts, lengths = [], [], []
    while i < len(ends_a):
        x, y = ends_a[i], ends_b[j]
        while x != y:  # a group that is not one to one
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
        first, at, to, step = i, 4 * i + 4, 4 * j + 4, 4
        while at + step <= size_a and to + step <= size_b and raw_a[at : at + step] == raw_b[to : to + step]:
            at, to, step = at + step, to + step, 2 * step
        while step > 4:
            step >>= 1
            if at + step <= size_a and to + step <= size_b and raw_a[at : at + step] == raw_b[to : to + step]:
                at, to = at + step, to + step
        firsts.append(first)
        shifts.append(j - i)
        i, j = at >> 2, to >> 2
        lengths.append(i - first)
    lengths = np.array(lengths)
    run = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.repeat(firsts, lengths) + run
    return found, found + np.repeat(shifts, lengths)


def align_texts(texts: list[str], a_file: bytes, b_file: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """For each text the ids of both tokenizers and the last token of every group in each."""
    tokens, (pieces, entries) = encoder(a_file), piece_encoder(b_file)
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and size < SLICE_BYTES:
            size += len(texts[last])
            last += 1
        ids_a = [tokens.encode(" " + text, special=False) if text else [] for text in texts[first:last]]
        ids_b = pieces.encode(texts[first:last], num_threads=1)
        for k, text in enumerate(texts[first:last]):
            # a byte-level vocabulary keeps every byte of any text; pieces may not
            if not text or b"".join(map(entries.__getitem__, ids_b[k])) != b" " + text.encode():
                ids_a[k] = ids_b[k] = []
        flat_a, flat_b = (np.array(array("q", list(chain.from_iterable(side)))) for side in (ids_a, ids_b))
        width_a, width_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (tokens.entries, entries))
        group_a, group_b = common_ends(np.cumsum(width_a[flat_a]), np.cumsum(width_b[flat_b]))
        at_a, at_b = ([0, *accumulate(map(len, side))] for side in (ids_a, ids_b))
        cuts = np.searchsorted(group_a, at_a)  # a text's end is an end of both, so no group spans two texts
        for k in range(last - first):
            groups = slice(cuts[k], cuts[k + 1])
            yield (flat_a[at_a[k] : at_a[k + 1]], flat_b[at_b[k] : at_b[k + 1]], group_a[groups] - at_a[k], group_b[groups] - at_b[k])
        first = last


def group_text(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``: the ids of both sides in order."""
    if not len(a):
        return b""
    owner_a = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
    owner_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
    place_a = np.arange(len(a)) + np.r_[0, last_b + 1][owner_a]
    place_b = np.arange(len(b)) + last_a[owner_b] + 1
    shown = np.empty(len(a) + len(b), np.uint64)
    shown[place_a], shown[place_b] = decimals(1 + a.max() // 1000)[a], decimals(1 + b.max() // 1000)[b]
    sign = np.full(len(shown), ord(","), np.uint64)
    sign[place_a[last_a]], sign[place_b[last_b]] = ord("|"), ord(";")
    return (shown | (sign << np.uint64(56))).tobytes().translate(None, b"\0")[:-1]


@cache
def decimals(thousands: int) -> np.ndarray:
    """Every number below ``thousands`` * 1000 as the eight bytes of its digits, zeros around them."""
    return np.frombuffer(b"".join(str(i).encode().rjust(7, b"\0") + b"\0" for i in range(1000 * thousands)), "<u8")


def best_links(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Twice the total of each pair, plus one where no pair with the same upper half has more."""
    side = keys >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, side[1:] != side[:-1]])
    most = np.repeat(np.maximum.reduceat(totals, starts), np.diff(np.r_[starts, len(keys)])) if len(keys) else totals
    return totals * np.uint64(2) + (totals == most)


def align(rows: DataFrame, text: str, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and of a sentence piece model (B) on every text.

    A reads a space and the text; B adds that space itself. The byte positions
    where tokens of both end cut them into groups, and the two tokens that end a
    group are linked. How often two ids are linked is counted over all rows.

    Adds ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    whose B id has no more frequent partner in the corpus), ``count_sum`` (the
    corpus-wide counts of its links summed up) and ``groups``, the ids as text,
    ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, and those of which a
    tokenizer does not keep every byte, have no tokens: zeros and an empty
    string. Repeated rows count each; texts are read whole; input columns with
    the new names are replaced; an empty table stays empty.
    """
    made = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    others = [name for name in rows.columns if name not in made]
    files = []
    for path in (a_file, b_file):
        with open(path, "rb") as file:
            files.append(rows.sparkSession.sparkContext.broadcast(file.read()))
    parts = block_count(rows, text)
    plain = in_small_batches(rows).select(F.struct(*(F.col(f"`{name}`") for name in others if name != text)).alias("kept") if set(others) != {text}
                                          else F.struct(F.lit(0)).alias("kept"), F.col(f"`{text}`").cast("string").alias("text"))
    kept_type = plain.schema["kept"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = align_texts(batch.column("text").fill_null("").to_pylist(), *(file.value for file in files))
            rows = [tuple(map(pack, (a, b, mark(last_a, len(a)), mark(last_b, len(b))))) for a, b, last_a, last_b in found]
            yield pa.RecordBatch.from_arrays([batch.column("kept"), *(pa.array(column, pa.binary()) for column in zip(*rows))],
                                             names=["kept", "a", "b", "group_a", "group_b"])

    aligned = stored(plain.mapInArrow(encode, f"kept {kept_type}, a binary, b binary, group_a binary, group_b binary")
                     .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    blocks = aligned.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))

    def read(row: dict) -> tuple[np.ndarray, ...]:
        a, b, ends_a, ends_b = (unpack(row[name]) for name in ("a", "b", "group_a", "group_b"))
        last = lambda bits, size: np.flatnonzero(np.unpackbits(bits.astype(np.uint8), count=size))
        return a, b, last(ends_a, len(a)), last(ends_b, len(b))

    def links(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
        return (((b[last_b].astype(np.uint64) * _SPREAD) & _LOW) << np.uint64(32)) | a[last_a].astype(np.uint64)

    def count(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([links(*read(row)) for row in table.to_pylist()]), return_counts=True)

    def finish(table: pa.Table, answers: pa.Table) -> Iterator[pa.Table]:
        content = [read(row) for row in table.select(["a", "b", "group_a", "group_b"]).to_pylist()]
        found = [links(*each) for each in content]
        keys, totals = np.unique(np.concatenate(found)), in_key_order(answers)
        out = []
        for each, own in zip(content, found):
            seen = totals[np.searchsorted(keys, own)]
            out.append((len(each[0]), len(each[1]), len(own), len(own), int((seen & np.uint64(1)).sum()), int((seen >> np.uint64(1)).sum()),
                        group_text(*each)))
        columns = [pa.array(column, pa.int64()) for column in list(zip(*out))[:-1]]
        return pa.table([table["kept"], *columns, pa.array([row[-1] for row in out], pa.binary()).cast(pa.string())], names=["kept", *made])

    answers = total_counts(blocks, parts, count, best_links).select("block", "part", "totals")
    done = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, f"kept {kept_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    return done.select(*(F.col(f"kept.`{name}`") for name in others if name != text), *made)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies meet in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    folder = tokenizer_dir()
    found = align(docs, "text", os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
