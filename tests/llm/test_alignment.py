"""The alignment of two tokenizers against a plain version, token by token."""

import hashlib
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablefeed.llm import alignment
from tablefeed.llm.perfect_hash import PerfectHash, build
from tablefeed.llm.repeats import text_blocks, text_key
from tablefeed.llm.vocabularies import vocabulary_path

TEXTS = [
    None, "", " ", "\n", "a ", "  \n", "a  b\n\nc\td\r\n e", "<|endoftext|> <s> <0x0A>", "x▁y", "é\0ﬁ 漢字　かな é  c  d",
    "😀 👍🏽 y", "'s 's  don't", "one two one two", "one two", "q" * 3000, "The same text. " * 3, "The same text. " * 3,
]


def symbols():
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


def plain_alignment(texts):
    a, b = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    byte = symbols()
    every = []
    for text in texts:
        ids = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        parts = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]], [
            bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]
        ]
        groups = []
        if text and b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
            start = 0
            for cut in sorted(set(ends[0]) & set(ends[1])):
                groups.append(tuple([i for i, e in zip(ids[k], ends[k]) if start < e <= cut] for k in (0, 1)))
                start = cut
        every.append(groups)
    links = [Counter((x, y) for one, two in groups for x in one for y in two) for groups in every]
    counts = Counter(link for found in links for link in found)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    for groups, found in zip(every, links):
        text = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in groups)
        yield (
            sum(len(one) for one, _ in groups), sum(len(two) for _, two in groups), len(groups), sum(found.values()),
            sum(n for link, n in found.items() if counts[link] == best[link[0]]), sum(n * counts[link] for link, n in found.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


def test_counts_over_the_whole_corpus(spark, tmp_path, monkeypatch):
    # Small blocks and trees, so that a small corpus takes every turn of the sums.
    monkeypatch.setattr("tablefeed.llm.repeats.BLOCK_BYTES", 400)
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    r = random.Random(4)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 7))) for _ in range(60)]
    texts = TEXTS + [" ".join(r.choices(words, k=r.randint(1, 60))) for _ in range(40)]
    rows = [(k, t, k, "extra") for k, t in enumerate(texts)] + [(12, texts[12], None, None), (None, "one", None, None), (None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, key long, copies string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.aligned_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", *alignment.COUNTS, "groups_sha256"]
    assert Counter(map(tuple, found.collect())) == Counter((row[0], *told) for row, told in zip(rows, plain_alignment([row[1] for row in rows])))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.aligned_documents(spark, str(tmp_path)).collect() == []


def test_slots_are_minimal_and_perfect():
    for n in (0, 1, 7, 8, 9, 5000):
        keys = np.random.default_rng(n).choice(1 << 31, n, replace=False).astype(np.uint32)
        assert sorted(PerfectHash(build(keys)).slots(keys)) == list(range(n))


def test_blocks_of_texts_are_laid_out_by_block(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, "one text"), (3, None), (4, "another")], "doc_id long, text string")
    blocks = text_blocks(docs, docs.select(text_key().alias("key")).distinct())
    assert "Exchange" not in blocks.groupBy("block").count()._jdf.queryExecution().executedPlan().toString()
    assert sorted(t["text"] for r in blocks.collect() for t in r["texts"]) == ["", "another", "one text"]
    assert text_blocks(docs.limit(0), docs.limit(0).select(text_key().alias("key"))).count() == 0
