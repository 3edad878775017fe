"""A Merkle tree over a dataset, with a proof for every row.

Each row's columns are hashed to a leaf. The leaves of a group (such as a source)
ascend by id, and every :data:`FANOUT` consecutive nodes are hashed to their parent
until one is left. The groups' roots, in the order of the groups, are the leaves of a
second tree, whose root stands for the whole dataset: it changes with any row.

A parent's children are spread over :data:`FANOUT` slot columns by conditional
aggregates. The columns one after another give the parent's hash; those before and after
a child's own slot are its siblings there. A row's siblings up to the root are its
proof: together with the row's leaf they give the root again.

A null and an empty value have different leaves. Rows with equal ids are ordered by
their leaves; equal rows each have their own place and proof. Rows of a null group come
first. Columns other than the hashed ones, the id and the group have no influence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import tables
from tablefeed.operators.positions import with_position

FANOUT = 16
HASHED = ("doc_id", "source", "lang", "n_chars", "text")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SLOTS = [f"slot{i}" for i in range(FANOUT)]


def field(value: Column) -> Column:
    """A value as its UTF-8 length, a colon and itself; a null as a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: Sequence[Column]) -> Column:
    """The hash of a row's values."""
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """The parents of ``nodes`` (``tree``, ``pos`` from 0, ``n`` nodes in the tree, ``digest``),
    with their children's digests in the slot columns. A tree of one node stays as it is."""
    children = [F.max(F.when(F.col("pos") % FANOUT == i, F.col("digest"))).alias(slot) for i, slot in enumerate(_SLOTS)]
    runs = nodes.groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos"), F.col("n").alias("children")).agg(*children)
    digest = F.when(F.col("children") == 1, F.col("slot0")).otherwise(F.sha2(F.concat_ws("", *_SLOTS), 256))
    above = runs.withColumn("digest", digest).withColumn("n", F.ceil(F.col("children") / FANOUT))
    return tables.saved(above, "manifest-level")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The levels above ``nodes``, up to one node for each tree."""
    most = nodes.agg(F.max("n")).first()[0] or 1
    out = []
    while most > 1:
        nodes = _parents(nodes)
        out.append(nodes)
        most = -(-most // FANOUT)
    return out


def _with_path(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """``nodes`` with what their ``parents`` hand down, ``roots``, and with ``path``:
    the siblings before and after on each level, lowest first."""
    own = F.col("pos") % FANOUT
    before = F.concat_ws("", *[F.when(own > i, F.col(slot)) for i, slot in enumerate(_SLOTS)])
    after = F.concat_ws("", *[F.when(own < i, F.col(slot)) for i, slot in enumerate(_SLOTS)])
    step = F.when(F.col("children") > 1, F.array(F.struct(before.alias("before"), after.alias("after")))).otherwise(F.array())
    below = nodes.select("tree", "pos", F.floor(F.col("pos") / FANOUT).alias("parent"), F.struct(*nodes.columns).alias("own"))
    above = parents.select("tree", F.col("pos").alias("parent"), "children", *_SLOTS, "roots", F.col("path").alias("above"))
    return below.join(above, ["tree", "parent"]).select("own.*", "roots", F.concat(step, "above").alias("path"))


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with ``roots`` and ``path``, which ``tops`` holds for the top node of each ``tree``."""
    *lower, top = [leaves, *levels]
    found = top.join(tops, "tree")
    for nodes in reversed(lower):
        found = _with_path(nodes, found)
    return found


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their position ``pos`` in their ``tree``, from 0, and its size
    ``n``. ``order`` keeps the rows of a tree together."""
    placed = with_position(rows, order, "__at")
    spans = tables.saved(placed.groupBy("tree").agg(F.min("__at").alias("__first"), F.count("*").alias("n")), "manifest-trees")
    return placed.join(spans, "tree").withColumn("pos", F.col("__at") - F.col("__first")).drop("__at", "__first")


def with_proofs(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` (``group``, ``leaf`` and further columns) with ``subroot``, the root of
    their group, ``root``, that of all rows, and ``path``, their siblings.

    Within a group, rows are ordered by the columns ``order``, then by leaf."""
    named = rows.withColumn("tree", field(F.col("group"))).withColumn("digest", F.col("leaf"))
    leaves = tables.saved(_numbered(named, ["group", *order, "leaf"]), "manifest-leaves")
    levels = _levels(leaves)
    tops = (levels or [leaves])[-1].select(F.col("tree").alias("name"), "digest")
    groups = tops.join(leaves.where("pos = 0").select(F.col("tree").alias("name"), "group"), "name")
    nodes = tables.saved(_numbered(groups.withColumn("tree", F.lit("")), ["group"]), "manifest-groups")
    upper = _levels(nodes)
    none = F.array().cast("array<struct<before:string,after:string>>")
    whole = (upper or [nodes])[-1].select("tree", F.col("digest").alias("roots"), none.alias("path"))
    roots = F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots")
    tops = _descend(nodes, upper, whole).select(F.col("name").alias("tree"), roots, "path")
    return _descend(leaves, levels, tops).select(*rows.columns, "roots.subroot", "roots.root", "path")


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proven_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the manifest, and whether its proof still gives the root
    when a fifth of the texts have been put into lower case."""
    docs = tables.read(spark, root, "documents")
    changed = [F.translate(c, _UPPER, _UPPER.lower()) if c == "text" else F.col(c) for c in HASHED]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    given = docs.select("doc_id", F.col("source").alias("group"), leaf([F.col(c) for c in HASHED]).alias("leaf"), F.when(tampered, leaf(changed)).alias("changed"))
    proven = with_proofs(tables.saved(given, "manifest-rows"), ["doc_id"])
    siblings = F.array_join(F.flatten(F.transform("path", lambda step: F.array(step["before"], step["after"]))), "")
    found = proven.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
