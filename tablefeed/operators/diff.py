"""Snapshot comparison: the add / update / delete feed between two passes.

Rows of both snapshots are tagged old or new and grouped by docid once:
the aggregation takes each side's greatest sum and which sides hold the
docid, and the action follows. Repeated docids are combined map-side, so
there is one shuffle in total, of narrow (docid, sum) pairs, and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.docid_values import match_values

ADD = "ADD"
UPDATE = "UPDATE"
DELETE = "DELETE"


SIDE = "_new"


def feed_from_sides(tagged: DataFrame, key: Sequence[str] = ("docid",), extra: Sequence[str] = (), side: str = SIDE) -> DataFrame:
    """Changes from rows tagged old (``side`` false) and new (``side`` true).

    One aggregation per key does all the work: it takes each side's greatest
    sum (and greatest ``extra`` values, as ``old_x``/``new_x``), notes which
    sides hold the key, and derives the action. Only in new: ADD (old_sum
    null); only in old: DELETE (new_sum null); in both with different sums
    (null-safe): UPDATE; equal: no row. Repeated keys are combined map-side
    before the single shuffle, so there is no join and a hot key is one row
    per task by the time it is shuffled.
    """
    is_new = F.col(side)
    is_old = ~F.col(side)
    aggs = [
        F.max(F.when(is_old, F.lit(True))).alias("_in_old"),
        F.max(F.when(is_new, F.lit(True))).alias("_in_new"),
        F.max(F.when(is_old, F.col("sum"))).alias("old_sum"),
        F.max(F.when(is_new, F.col("sum"))).alias("new_sum"),
    ]
    for c in extra:
        aggs += [F.max(F.when(is_old, F.col(c))).alias(f"old_{c}"), F.max(F.when(is_new, F.col(c))).alias(f"new_{c}")]
    return _with_action(tagged.groupBy(*key).agg(*aggs))


def _with_action(per_key: DataFrame) -> DataFrame:
    action = (
        F.when(F.col("_in_old").isNull(), F.lit(ADD))
        .when(F.col("_in_new").isNull(), F.lit(DELETE))
        .when(~F.col("old_sum").eqNullSafe(F.col("new_sum")), F.lit(UPDATE))
    )
    return per_key.withColumn("action", action).where(F.col("action").isNotNull()).drop("_in_old", "_in_new")


def change_feed(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str] = ("docid",),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Changes from snapshot ``old`` to snapshot ``new`` (rows of key and
    ``sum``; a key may repeat, its greatest sum counts)."""
    cols = [*key, "sum", *extra]
    tagged = old.select(*cols, F.lit(False).alias(SIDE)).unionByName(new.select(*cols, F.lit(True).alias(SIDE)))
    return feed_from_sides(tagged, key, extra)


def stored_change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """:func:`change_feed` of two snapshots that are bucketed by docid in the same way:
    each is reduced where it lies and the two are merged, so that no row is shuffled."""
    sides = [
        snap.groupBy("docid").agg(F.max("sum").alias(f"{side}_sum")).withColumn(f"_in_{side}", F.lit(True))
        for snap, side in ((old, "old"), (new, "new"))
    ]
    return _with_action(sides[0].join(sides[1], "docid", "full_outer"))


def feed_columns(feed: DataFrame) -> DataFrame:
    """The standard feed shape: docid, action, old_sum, new_sum."""
    return feed.select("docid", "action", "old_sum", "new_sum")


def summary(feed: DataFrame) -> DataFrame:
    """Number of changes per action."""
    return feed.groupBy("action").agg(F.count(F.lit(1)).alias("changes"))


def changed_rows(rows: DataFrame, feed: DataFrame, actions: Sequence[str] = (ADD, UPDATE)) -> DataFrame:
    """Rows (with a ``docid`` column) whose docid has one of ``actions``,
    with the action added: content is built only for these."""
    wanted = feed.where(F.col("action").isin(list(actions))).select("docid", "action")
    return rows.join(wanted, "docid", "inner")


def matched_by_value(old: DataFrame, new: DataFrame) -> DataFrame:
    """Records of two snapshots matched by the values in their docids, one row for
    each: ``old_docid``, ``old_sum``, ``new_docid`` and ``new_sum``, null where a
    snapshot lacks the record. Of several rows of a record the greatest sum counts.

    One aggregation, as in :func:`feed_from_sides`; docids that can't be taken apart
    match by their text."""
    sides = old.select("docid", "sum", F.lit(False).alias(SIDE)).unionByName(new.select("docid", "sum", F.lit(True).alias(SIDE)))
    row, is_new = F.struct("sum", "docid"), F.col(SIDE)
    record = F.coalesce(match_values(F.col("docid")), F.array(F.col("docid"), F.lit("text")))
    found = sides.groupBy(record.alias("record")).agg(F.max(F.when(~is_new, row)).alias("o"), F.max(F.when(is_new, row)).alias("n"))
    return found.select(*[F.col(f"{side[0]}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in ("docid", "sum")])


def matched_feed(matched: DataFrame) -> DataFrame:
    """The change feed of :func:`matched_by_value`, with the docids by which the index
    knows its documents: a record whose docid alone changed has no row."""
    action = (
        F.when(F.col("old_docid").isNull(), F.lit(ADD))
        .when(F.col("new_docid").isNull(), F.lit(DELETE))
        .when(~F.col("old_sum").eqNullSafe(F.col("new_sum")), F.lit(UPDATE))
    )
    feed = matched.select(F.coalesce("old_docid", "new_docid").alias("docid"), action.alias("action"), "old_sum", "new_sum")
    return feed.where(F.col("action").isNotNull())
