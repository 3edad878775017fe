"""Keyset pagination of a whole table in one distributed pass.

A keyset reader takes the first ``m`` rows with key greater than the cursor,
plus every further row sharing the last row's key, then moves the cursor to
that key. Which page a key lands on depends on all keys before it, so the
pages form a sequential segmentation. It is computed without a page loop:

1. rows are counted per key (map-side combined, so a hot key is one row);
2. the per-key counts are range-partitioned and sorted by key;
3. each partition summarises, for every possible number of rows already
   in the open page when the partition starts (0..m-1), how many pages it
   opens and how full the last page is when it ends (vectorised with numpy);
4. the driver composes these small summaries, one per partition, in key
   order, giving each partition its starting state;
5. each partition assigns pages to its keys, and rows are joined back to
   their key's page.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from tablefeed.session import checkpoint_dir

# Ship this module's functions by value, so Python workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _segment(counts: np.ndarray, m: int, state: int, base: int) -> tuple[np.ndarray, int, int]:
    """Pages of consecutive key groups given the open page's fill ``state``.

    Returns (page per group, final state, pages opened).
    """
    cum = np.cumsum(counts)
    n = len(counts)
    pages = np.empty(n, dtype=np.int64)
    cur = base - 1
    g = 0
    opened = 0
    while g < n:
        if state == 0:
            cur += 1
            opened += 1
            need = m
        else:
            need = m - state
        start_rows = cum[g - 1] if g > 0 else 0
        j = int(np.searchsorted(cum, start_rows + need, side="left"))
        if j >= n:
            pages[g:] = cur
            state = int(state + cum[-1] - start_rows)
            g = n
        else:
            pages[g : j + 1] = cur
            state = 0
            g = j + 1
    return pages, state, opened


def _summarise(counts: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """(final state, pages opened) for every starting state 0..m-1 at once."""
    states = np.arange(m, dtype=np.int64)
    opened = np.zeros(m, dtype=np.int64)
    n = len(counts)
    if n == 0:
        return states, opened
    cum = np.cumsum(counts)
    g = np.zeros(m, dtype=np.int64)
    active = np.ones(m, dtype=bool)
    while active.any():
        idx = np.nonzero(active)[0]
        st = states[idx]
        gi = g[idx]
        start_rows = np.where(gi > 0, cum[np.maximum(gi - 1, 0)], 0)
        new_page = st == 0
        opened[idx] += new_page
        need = np.where(new_page, m, m - st)
        j = np.searchsorted(cum, start_rows + need, side="left")
        closes = j < n
        states[idx] = np.where(closes, 0, st + cum[-1] - start_rows)
        g[idx] = np.where(closes, j + 1, n)
        active[idx] = g[idx] < n
    return states, opened


def keyset_pages(rows: DataFrame, key: str, size: int, partitions: int | None = None) -> DataFrame:
    """Add the 0-based keyset ``page`` (pages of at most ``size`` rows, ties kept
    together) to every row, in one pass with no per-page job."""
    if size <= 0:
        raise ValueError("page size must be positive")
    spark = rows.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (
        groups.repartitionByRange(n_parts, key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values(key, kind="stable")
        out_state, opened = _summarise(pdf["_n"].to_numpy(np.int64), size)
        yield pd.DataFrame(
            {"_part": [int(pdf["_part"].iloc[0])], "_out": [out_state.tolist()], "_opened": [opened.tolist()]}
        )

    summaries = ranged.select(key, "_n", "_part").mapInPandas(
        summarise, "_part int, _out array<bigint>, _opened array<bigint>"
    ).collect()
    start: dict[int, tuple[int, int]] = {}
    state, base = 0, 0
    for s in sorted(summaries, key=lambda r: r["_part"]):
        start[s["_part"]] = (state, base)
        base += int(s["_opened"][state])
        state = int(s["_out"][state])

    key_type = rows.schema[key].dataType.simpleString()

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values(key, kind="stable")
        st, b = start[int(pdf["_part"].iloc[0])]
        pages, _, _ = _segment(pdf["_n"].to_numpy(np.int64), size, st, b)
        yield pd.DataFrame({key: pdf[key].to_numpy(), "page": pages.astype(np.int32)})

    key_pages = ranged.select(key, "_n", "_part").mapInPandas(assign, f"{key} {key_type}, page int")
    return rows.join(key_pages, key, "inner")
