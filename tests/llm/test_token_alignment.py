"""Token alignment against sets of byte positions, with the tokenizers' own libraries."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapdiff.llm import token_alignment
from snapdiff.llm.tokens import VOCABULARY, encoder, tokenizer_dir

# Made-up texts: scripts, white space, strings of special tokens, and marks that pieces do not keep.
TEXTS = [None, "", " ", "tea", "Tea and milk,\n\n  then more tea", "ñandú über naïve Größe", "日本語のテキスト 🙂🙂", "a▁b", "a <|endoftext|> </s> <unk> b",
         "x" * 3000, "tab\tand\r\nbreaks\x00end", "tea tea tea tea", "tea", "ﬁne ½ é", " leading", "trailing  ", "<0x41>"]
TEXTS += [" ".join(f"part{i * k % 97}ing" for k in range(i)) for i in range(1, 60)]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(tokenizer_dir(), name) for name in (VOCABULARY, token_alignment.PIECES)]


def reference(texts, files):
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    one = Tokenizer.from_file(files[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=files[1])
    width = lambda piece: 1 if len(piece) == 6 and piece.startswith("<0x") else len(piece.replace("▁", " ").encode())
    rows, count = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        a = one.encode(" " + text, add_special_tokens=False) if text else None
        b = two.encode(text, out_type=str) if text else []
        kept = b"".join(bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in b)
        if not text or kept != whole:
            rows.append(None)
            continue
        assert decoders.ByteLevel().decode(a.tokens).encode() == whole or "�" in decoders.ByteLevel().decode(a.tokens)
        ends_a, ends_b = np.cumsum([len(t) for t in a.tokens]).tolist(), np.cumsum([width(p) for p in b]).tolist()  # a byte is one character there
        ids_b = two.encode(text)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a.ids[i:x], ids_b[j:y]))
            i, j = x, y
        rows.append((a.ids, ids_b, groups))
        count.update((g[-1], h[-1]) for g, h in groups)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    join = lambda ids: ",".join(map(str, ids))
    return [(0, 0, 0, 0, 0, 0, "") if row is None else (
        len(row[0]), len(row[1]), len(row[2]), len(row[2]), sum(count[g[-1], h[-1]] == best[h[-1]] for g, h in row[2]),
        sum(count[g[-1], h[-1]] for g, h in row[2]), ";".join(f"{join(g)}|{join(h)}" for g, h in row[2])) for row in rows]


def test_groups_and_links(spark, files):
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(4)
    found = {row[0]: tuple(row)[1:] for row in token_alignment.align(rows, "text", *files).collect()}
    assert found == dict(enumerate(reference(TEXTS, files)))
    assert token_alignment.align(rows.where("false"), "text", *files).count() == 0


def test_common_ends_of_random_sequences():
    draw = np.random.default_rng(0)
    for n in [1, 2, 3, 10, 500] * 40:
        share = draw.random()
        a, b = (np.r_[np.flatnonzero(draw.random(n) < share), n] for _ in range(2))
        i, j = token_alignment.common_ends(a, b)
        both = np.intersect1d(a, b)
        assert (a[i] == both).all() and (b[j] == both).all() and len(i) == len(j) == len(both)


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_tokenizer_file(files, special):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = not special
    with open(files[0], "rb") as file:
        own = encoder(file.read())
    for text in [*filter(None, TEXTS), "a" + "\n" * 1_200_000 + "b <|endoftext|>", "<|endoftext|><|endoftext|>"]:
        assert own.encode(text, special) == tokenizer.encode(text, add_special_tokens=False).ids
