"""Packing tokenized documents into training sequences of fixed capacity.

Documents are cut into pieces only where they are longer than a sequence. Pieces
then fill sequences by vector best fit. A sequence has three capacities: tokens,
pieces and attention cost (the sum of the squared lengths, since a token attends
to the tokens of its own piece). A piece of ``n`` tokens takes ``(n, 1, n * n)``
of them. Pieces come longest first; each one goes to a sequence that has room in
every respect and suits it best by the weighted ``rule``:

* ``"norm"``: what stays free has the least norm, as shares of the capacities;
* ``"dot"``: the dot product of the piece's needs and of what stays free is
  least, so that room is kept for pieces of other shapes.

Pieces of one length are alike, and so are sequences with the same room, so both
are handled as classes with a count. The pieces are dealt evenly into groups of
about :data:`GROUP_PIECES`, which are packed apart; each may leave one sequence
part empty.

Texts that are null or empty are a single end mark. Repeated rows are packed as often
as they occur, and rows without an id like any others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.llm import tables
from tablefeed.llm.texts import slices
from tablefeed.llm.vocabularies import vocabulary_path, word_vocabulary

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
GROUP_PIECES = 1 << 16


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids``, little-endian 32-bit numbers.

    ``vocabulary`` is the path of a tokenizer's definition. Every document ends with ``end_id``."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_vocabulary(definition)
        for batch in batches:
            for part, texts in slices(batch, "text"):
                ids, rows = words.encode(texts)
                ids = np.insert(ids, rows[1:], end_id).astype("<u4")
                rows = rows + np.arange(len(rows))
                n = np.diff(rows)
                pieces = -(-n // size)
                row = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(n[row] - piece * size, size)
                edges = np.concatenate([[0], np.cumsum(length * 4)])
                held = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(ids.tobytes())])
                columns = [part.column("doc_id").take(pa.array(row)), piece.astype(np.int32), piece * size, length, held.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=["doc_id", "piece", "start", "length", "ids"])

    given = docs.select("doc_id", "text")
    return given.mapInArrow(encode, T.StructType([given.schema["doc_id"], *T.StructType.fromDDL("piece int, start long, length long, ids binary")]))


def fill(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float], rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its offset there.

    Raises ``ValueError`` if a piece alone exceeds a capacity."""
    size = np.array(capacity, float)
    scale = np.asarray(weights, float)
    order = np.argsort(-lengths, kind="stable")
    values, counts = np.unique(-lengths, return_counts=True)
    if len(values) and (np.array([-values[0], 1, values[0] ** 2]) > size).any():
        raise ValueError(f"a piece of {-values[0]} tokens doesn't fit {capacity}")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    # Classes of sequences with the same room: the room, and the sequences themselves.
    room, members = np.zeros((64, 3)), []
    made = at = 0
    for length, waiting in zip((-values).tolist(), counts.tolist()):
        need = np.array([length, 1, length * length], float)
        while waiting:
            free = room[: len(members)]
            fits = np.flatnonzero((free >= need).all(1))
            if len(fits):
                left = (free[fits] - need) / size * scale
                worth = (left * (need / size)).sum(1) if rule == "dot" else (left * left).sum(1)
                chosen = int(fits[np.argmin(worth)])
                mine, before = members[chosen], room[chosen].copy()
            else:
                chosen, before = -1, size
                each = int((size // need).min())
                mine = np.arange(made, made + -(-waiting // each))
                made += len(mine)
            # A chosen sequence stays the best one for its length until it has no more room.
            each = int((before // need).min())
            whole = min(waiting // each, len(mine))
            rest = waiting - whole * each if whole < len(mine) else 0
            put = whole * each + rest
            rows = order[at : at + put]
            nth = np.concatenate([np.tile(np.arange(each), whole), np.arange(rest)])
            sequence[rows] = np.concatenate([np.repeat(mine[:whole], each), np.repeat(mine[whole : whole + 1], rest)])
            offset[rows] = size[0] - before[0] + nth * length
            at, waiting = at + put, waiting - put
            after = [(mine[:whole], before - each * need), (mine[whole : whole + 1] if rest else mine[:0], before - rest * need), (mine[whole + (rest > 0) :], before)]
            after = [(ids, free) for ids, free in after if len(ids)]
            if chosen >= 0:
                ids, free = after.pop()
                members[chosen], room[chosen] = ids, free
            for ids, free in after:
                if len(members) == len(room):
                    room = np.concatenate([room, np.zeros_like(room)])
                room[len(members)] = free
                members.append(ids)
        # Full sequences need not be looked at again.
        keep = np.flatnonzero((room[: len(members)] >= 1).all(1))
        if len(keep) < len(members) // 2:
            room[: len(keep)], members = room[keep], [members[i] for i in keep]
    return sequence, offset


def packed(
    pieces: DataFrame,
    tokens: int = SEQUENCE_TOKENS,
    most_pieces: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
    rule: str = "norm",
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.

    ``pieces`` needs the column ``length``; columns of the two new names are replaced.
    Without ``most_pieces`` or ``attention`` only the tokens limit a sequence."""
    capacity = (tokens, most_pieces or tokens, attention or tokens * tokens)
    kept = [f for f in pieces.schema if f.name.lower() not in ("sequence_id", "offset")]
    # Written first: a task that is run again must find the same rows in the same groups.
    held = tables.saved(pieces.select(*[F.col(f"`{f.name}`") for f in kept]), "pieces")
    groups = max(1, math.ceil(held.count() / GROUP_PIECES))

    def pack(rows: pa.Table) -> pa.Table:
        group = rows.column("__group")[0].as_py()
        sequence, offset = fill(rows.column("length").to_numpy(), capacity, weights, rule)
        return rows.drop_columns("__group").append_column("sequence_id", pa.array((group << 32) + sequence)).append_column("offset", pa.array(offset))

    schema = T.StructType([*kept, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return held.withColumn("__group", F.pmod(F.monotonically_increasing_id(), F.lit(groups))).groupBy("__group").applyInArrow(pack, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """The training sequences of packed pieces: ``sequence_id``, ``ids`` and ``lengths`` of the pieces in them."""
    held = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias("held"))
    ids = F.aggregate("held", F.lit(b""), lambda out, piece: F.concat(out, piece["ids"]))
    return held.select("sequence_id", ids.alias("ids"), F.col("held.length").alias("lengths"))


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = token_pieces(tables.read(spark, root, "documents"), vocabulary or vocabulary_path(VOCABULARY))
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
