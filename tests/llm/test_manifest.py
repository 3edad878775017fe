"""The manifest against a plain tree built in Python."""

import hashlib
import random
import zlib
from collections import Counter

from tablefeed.llm import manifest

SCHEMA = "doc_id long, Leaf string, text string, lang string, source string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """The root, and for each leaf its siblings as (before, after), lowest level first."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for k, pos in enumerate(at):
            first = pos // 16 * 16
            paths[k].append(("".join(nodes[first:pos]), "".join(nodes[pos + 1 : first + 16])))
            at[k] = pos // 16
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    def leaf(row, text):
        return sha("".join(map(field, (row[0], row[4], row[3], row[5], text))))

    groups = {}
    for row in rows:
        groups.setdefault(row[4], []).append((row[0] is not None, row[0] or 0, leaf(row, row[2]), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, _, leaf, _ in sorted(groups[g], key=lambda x: x[:3])]) for g in names]
    root, upper = tree([subroot for subroot, _ in trees])
    out = Counter()
    for name, (subroot, paths), above in zip(names, trees, upper):
        for (_, _, own, row), path in zip(sorted(groups[name], key=lambda x: x[:3]), paths):
            path = path + above
            node = own
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = row[2] and "".join(c.lower() if "A" <= c <= "Z" else c for c in row[2])
                node = leaf(row, text)
            for before, after in path:
                node = sha(before + node + after)
            out[row[0], own, subroot, root, sha("".join(a + b for a, b in path)), node, node == root] += 1
    return out


def proven(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return Counter(map(tuple, manifest.proven_documents(spark, str(folder)).collect()))


def test_proofs_of_all_rows(spark, tmp_path):
    r = random.Random(3)
    texts = [None, "", "Word", "word", "É Z\n", "x" * 100_000]
    # One large group, a group of exactly one run, lone rows, a null and an empty group.
    sources = ["hot"] * 700 + ["run"] * 16 + [None] * 17 + [""] * 3 + [f"site{k}" for k in range(40)]
    rows = [(k, "extra", r.choice(texts), r.choice(["en", None]), s, r.choice([None, 3])) for k, s in enumerate(sources)]
    rows += [rows[5], rows[5], (None, None, None, None, None, None), (None, None, "A", None, "hot", 1), (7, "extra", "other", None, "hot", 1)]
    want = expected(rows)
    assert proven(spark, rows, tmp_path) == want
    assert {k[-1] for k in want} == {True, False}


def test_one_row_and_no_row(spark, tmp_path):
    one = [(1, None, "A", "en", "s", 1)]
    assert proven(spark, one, tmp_path / "one") == expected(one)
    assert not proven(spark, [], tmp_path / "none")
