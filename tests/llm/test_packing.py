"""Packed sequences against the tokenizer and against the capacities."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablefeed.llm import packing
from tablefeed.llm.vocabularies import vocabulary_path

TEXTS = [
    "One two. Three, one!",
    None,
    "",
    " \n\t ",
    "É é.É ×. a—. don't 'S x.'s I\0J 12,5",
    "<|endoftext|>. <|ENDOFTEXT|> a|b",
    "x≠. a.́b é e 漢字。かな",
    "word " * 9000,
    "q" * 20_000,
]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(1)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 9))) for _ in range(500)]
    made = [" ".join(r.choices(words, k=int(r.lognormvariate(5, 1)) + 1)) for _ in range(150)]
    out = [(k, t, "extra", -1) for k, t in enumerate(TEXTS + made)]
    return out + [out[0], (None, "no id", None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def pieces(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, offset int").repartition(3)
    return packing.token_pieces(docs, vocabulary_path(packing.VOCABULARY))


def test_sequences_hold_every_document(pieces, rows):
    tokenizer = Tokenizer.from_file(vocabulary_path(packing.VOCABULARY))
    want = sorted(str([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows)
    packed = packing.packed(pieces)
    held = packed.collect()
    ids = {s.sequence_id: (np.frombuffer(s.ids, "<u4"), s.lengths) for s in packing.sequences(packed).collect()}
    docs, taken = defaultdict(list), defaultdict(int)
    for p in held:
        run = ids[p.sequence_id][0][p.offset : p.offset + p.length]
        assert run.tobytes() == p.ids and 0 < p.length <= 4096
        taken[p.sequence_id] += p.length
        docs[p.doc_id].append((p.start, p.piece, run.tolist()))
    assert all(taken[s] == len(run) == sum(lengths) <= 4096 for s, (run, lengths) in ids.items())
    assert len(ids) == math.ceil(sum(taken.values()) / 4096)
    found = []
    for parts in docs.values():
        for start, piece, run in sorted(parts, key=lambda p: p[0]):
            assert start == 4096 * piece
            if piece:
                found[-1] += run
            else:
                found.append(list(run))
    assert sorted(map(str, found)) == want


def test_checksums_of_ids(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string, piece string, offset int").write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.packed_documents(spark, str(tmp_path)).collect()}
    tokenizer = Tokenizer.from_file(vocabulary_path(packing.VOCABULARY))
    for doc_id in (0, 1, 7):
        ids = [*tokenizer.encode(rows[doc_id][1] or "", add_special_tokens=False).ids, 1]
        for piece in range(0, len(ids), 4096):
            assert found[doc_id, piece // 4096] == zlib.crc32(np.array(ids[piece : piece + 4096], "<u4").tobytes())


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    r = np.random.default_rng(2)
    lengths = np.minimum(1000, r.lognormal(4, 1.5, 3000).astype(np.int64) + 1)
    for capacity in ((1000, 1000, 1_000_000), (1000, 7, 1_000_000), (1000, 50, 1_200_000), (2000, 5, 1_000_000)):
        sequence, offset = packing.fill(lengths, capacity, (1.0, 1.0, 1.0), rule)
        for most, needs in zip(capacity, (lengths, np.ones_like(lengths), lengths**2)):
            assert np.bincount(sequence, needs).max() <= most
        order = np.lexsort((offset, sequence))
        places = defaultdict(int)
        for k in order:
            assert offset[k] == places[sequence[k]]
            places[sequence[k]] += lengths[k]
    with pytest.raises(ValueError):
        packing.fill(lengths, (1000, 10, 10_000), (1.0, 1.0, 1.0), rule)


def test_no_documents(spark, pieces):
    assert packing.packed(pieces.limit(0)).collect() == []
