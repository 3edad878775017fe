"""The corpus operators against plain Python on small made-up texts, with nulls,
empty and repeated rows among them."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablefeed.llm import decontaminate, language, lines, maxent, minhash, mixing, passages, simhash, suffixes, toxicity
from tablefeed.llm.components import components
from tablefeed.llm.texts import Texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(seed: int, n: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: a shared passage, a copy, a text that repeats itself, and odd rows."""
    shared = words_of(1, 90)
    made = [words_of(k, 120) for k in range(2, 8)]
    texts = [
        made[0] + " " + shared + " " + made[1],
        shared + "\n" + made[2],
        made[3],
        made[3],
        made[4] + " " + made[5] + "  \t" + made[5] + " end",
        shared[50:],
        None,
        "",
        " \n ",
        "one",
        "Été déjà vu 漢字 " * 30,
        words_of(30, 3000),
    ]
    out = [(10 * k, t, "en", f"site{k % 3}", None) for k, t in enumerate(texts)]
    return out + [out[1], (None, made[3], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def repeated(sequences: list, size: int) -> list[np.ndarray]:
    seen = Counter(s[i : i + size] for s in sequences for i in range(len(s) - size + 1))
    out = []
    for s in sequences:
        mask = np.zeros(len(s), bool)
        for i in range(len(s) - size + 1):
            if seen[s[i : i + size]] > 1:
                mask[i : i + size] = True
        out.append(mask)
    return out


def table(root, spark, **frames):
    for name, df in frames.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_repeated_bytes_go(spark, docs, rows, tmp_path):
    found = Counter(map(tuple, suffixes.cut_documents(spark, table(tmp_path, spark, documents=docs)).collect()))
    texts = [(r[1] or "").encode() for r in rows]
    want = Counter()
    for r, text, mask in zip(rows, texts, repeated(texts, 400)):
        spans = int((mask & ~np.concatenate([[False], mask[:-1]])[: len(mask)]).sum())
        kept = bytes(b for b, gone in zip(text, mask) if not gone)
        want[r[0], len(text), int(mask.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert found == want
    assert sum(k[2] * n for k, n in want.items()) > 1000


def test_repeated_passages_go(spark, docs, rows, tmp_path):
    found = passages.cut_documents(spark, table(tmp_path, spark, documents=docs))
    found = Counter(map(tuple, found.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()))
    texts = [tuple(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    want = Counter()
    for r, words, mask in zip(rows, texts, repeated(texts, 35)):
        kept = " ".join(w for w, gone in zip(words, mask) if not gone)
        want[r[0], len(words), int(mask.sum()), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert found == want


def test_simhash_groups(spark, docs, rows):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.groups(docs).collect()
    assert len(found) == len(rows)
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in found) == Counter((r[0], fingerprint(r[1])) for r in rows)
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert groups[30] == 20 and groups[70] == groups[80] == 60 and groups[110] == 110


def test_close_pairs_are_all_pairs_within_two_bits(spark):
    r = random.Random(5)
    base = [r.getrandbits(64) for _ in range(20)]
    prints = sorted({x ^ sum(1 << b for b in r.sample(range(64), k)) for x in base for k in (0, 1, 1, 2, 3, 4)})
    signed = [x - 2**64 if x >> 63 else x for x in prints]
    found = {tuple(p) for p in simhash.close_pairs(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}


def test_no_fingerprints_are_gathered_on_the_driver(spark, docs, capsys):
    found = simhash.groups(docs)
    for plan in (simhash.close_pairs(found.select("fingerprint")), found, simhash.drop_near_copies(spark, docs, "")):
        plan.explain()
        shown = capsys.readouterr().out
        assert "SortMergeJoin" in shown and "Broadcast" not in shown


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 100 + k) for k in range(1, 20)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(2, 41)} | {100 + k: 100 for k in range(1, 20)}


def test_one_document_of_each_group_stays(spark, docs):
    kept = simhash.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 10, 20, 40, 50, 60, 90, 100, 110]


def test_near_copies_link_through_rows_without_an_id(spark):
    words = words_of(80, 400).split()
    edits = [" ".join(words[:k] + ["edited"] + words[k + 1 :]) for k in range(0, 400, 4)]
    prints = simhash.simhashes(Texts.from_list([t.encode() for t in edits]))
    apart = np.bitwise_count(prints[:, None] ^ prints)
    a, b, c = next((a, b, c) for a, b in np.argwhere((apart > 0) & (apart <= 2)) for c in np.flatnonzero((apart[b] > 0) & (apart[b] <= 2)) if apart[a, c] > 2)
    chain = [(1, edits[a]), (None, edits[b]), (3, edits[c])]
    docs = spark.createDataFrame([*chain, (5, words_of(81, 50)), (5, words_of(82, 50)), (None, words_of(83, 50))], "doc_id long, text string")
    assert [r.component_id for r in simhash.groups(docs).collect() if r.doc_id == 3] == [1]
    kept = Counter((r.doc_id, r.text) for r in simhash.drop_near_copies(spark, docs, "").collect())
    assert kept == Counter([(1, edits[a]), (5, words_of(81, 50)), (5, words_of(82, 50)), (None, words_of(83, 50))])


def test_fingerprints_estimate_likeness(spark, rows, tmp_path):
    unique = {r[0]: r for r in rows if r[0] is not None}
    docs = spark.createDataFrame(list(unique.values()), SCHEMA)
    found = {r.doc_id: r for r in minhash.fingerprinted_documents(spark, table(tmp_path, spark, documents=docs)).collect()}
    ids = sorted(unique)

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    def jaccard(a, b):
        a, b = shingles(a), shingles(b)
        return len(a & b) / len(a | b) if a | b else 1.0

    for own, following in zip(ids, ids[1:] + ids[:1]):
        text, other = unique[own][1] or "", unique[following][1] or ""
        edited = text[: len(text) - len(text) // 4] + other[: len(text) // 4]
        assert found[own].n_chars == len(text)
        assert found[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(found[own].near_edited - jaccard(text, edited)) < 0.15
        assert abs(found[own].near_next - jaccard(text, other)) < 0.15
    assert found[20].fingerprint == found[30].fingerprint


def test_edit_distance_to_the_best_substring():
    def plain(pattern, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            row, before = [i], row
            for j, b in enumerate(text, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
        return min(row)

    r = random.Random(3)
    for _ in range(200):
        pattern, text = bytes(r.choices(b"abc", k=r.randint(1, 70))), bytes(r.choices(b"abc", k=r.randint(0, 90)))
        assert decontaminate.edit_distance(pattern, text)[0] == plain(pattern, text)


def test_benchmark_items_are_found_despite_edits(spark):
    item = words_of(50, 40)
    edited = item.replace(" ", "\n", 3).upper()[:100] + "xy" + item[103:]
    texts = [item, words_of(51, 30) + " " + edited + " tail", item[: len(item) // 2], words_of(52, 200), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontaminate.contaminated(docs, items).collect()}
    assert set(found) == {(0, 7), (1, 7)} and found[0, 7] == 0 and 1 <= found[1, 7] <= 3
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0


def test_clean_documents_stay_beside_leaks_with_their_id(spark, tmp_path):
    item, clean = words_of(60, 40), [words_of(k, 60) for k in range(61, 65)]
    rows = [(None, item), (None, clean[0]), (None, None), (5, clean[1] + " " + item), (5, clean[2]), (6, clean[3]), (7, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    root = table(tmp_path, spark, benchmark=spark.createDataFrame([(1, item)], "item_id long, text string"))
    kept = Counter(map(tuple, decontaminate.drop_contaminated(spark, docs, root).collect()))
    assert kept == Counter([(None, clean[0]), (None, None), (5, clean[2]), (6, clean[3])])


def test_lines_of_many_sites_stay_in_one_document(spark):
    made = [(k, f"own line {k}\nall rights reserved \n\nfew", None, f"s{k if k < 12 else 0}", 1) for k in range(20)]
    made = [(i, t if i < 3 else t.replace("few", f"other {i}"), a, s, n) for i, t, a, s, n in made] + [(50, None, None, None, None)]
    found = {r.doc_id: r for r in lines.without_boilerplate(spark.createDataFrame(made, SCHEMA).withColumn("n_lines", F.lit("x"))).collect()}
    assert found[0].text == made[0][1] and found[50].text is None
    for k in range(1, 20):
        assert found[k].text == made[k][1].replace("all rights reserved \n", "") and found[k].n_removed == 1


def test_near_threshold_lines_are_counted_exactly(spark):
    made = [(100 * n + k, f"on {n} sites", None, f"s{k}", 1) for n in range(4, 13) for k in range(n)]
    docs = spark.createDataFrame(made, SCHEMA)
    assert {r.home // 100 for r in lines.boilerplate(docs, 8).collect()} == set(range(8, 13))


def test_mixture_has_target_weights_and_repeats_itself(spark):
    made = [(k, "x" * 50, None, "big" if k % 10 else None, 50) for k in range(20000)]
    docs = spark.createDataFrame(made, SCHEMA).withColumn("rate", F.lit("kept"))
    first = mixing.mix(docs)
    n = Counter(r.source for r in first.select("source").collect())
    assert abs(n[None] - 10000) < 600 and abs(n["big"] - 10000) < 600
    copies = Counter(r.doc_id for r in first.where("source is null").select("doc_id").collect())
    counts = Counter(copies.values())
    assert all(abs(counts[k] / 2000 - math.exp(-5) * 5**k / math.factorial(k)) < 0.04 for k in range(1, 10))
    assert first.exceptAll(mixing.mix(docs.repartition(5))).count() == 0 and first.columns == docs.columns
    assert mixing.mix(docs, {"big": 1.0}).where("source is null").count() == 0


def test_tiny_sources_reach_their_weight(spark):
    made = [(k, "x" * 50, None, "tiny" if k < 40 else "big", 50) for k in range(40000)]
    copies = Counter(r.doc_id for r in mixing.mix(spark.createDataFrame(made, SCHEMA)).where("source = 'tiny'").select("doc_id").collect())
    drawn = np.array([copies[k] for k in range(40)])
    assert abs(drawn.sum() - 20000) < 600  # 500 copies each, with the spread of a Poisson variable
    assert 250 < drawn.var() < 1000


def test_language_of_held_out_texts(spark):
    def text(k):
        return words_of(k, 40, ("abcde", "vwxyz", "éàèio")[k % 3])

    made = [(k, text(k), ("aa", "vv", "éé")[k % 3], "s", 1) for k in range(300)]
    model = language.fit(spark.createDataFrame(made, SCHEMA))
    odd = [(900, None, None, None, 1), (901, "", None, None, 1), (902, "12 + 3 !", None, None, 1)]
    asked = spark.createDataFrame([(k, text(k), None, None, 1) for k in range(300, 390)] + odd, SCHEMA).withColumn("score", F.lit("x"))
    found = {r.doc_id: r for r in language.identify(asked, model).collect()}
    assert all(found[k].lang_pred == ("aa", "vv", "éé")[k % 3] and not found[k].rejected for k in range(300, 390))
    assert all((found[k].lang_pred, found[k].score, found[k].rejected) == ("und", 0.0, True) for k in (900, 901, 902))


def test_foreign_texts_go_and_short_clean_ones_stay(spark):
    # Made-up languages of 150 words each that share their letters.
    words = {lang: words_of(seed, 150).split() for lang, seed in (("aa", 70), ("bb", 71), ("cc", 72))}

    def text(lang, seed, n):
        return " ".join(random.Random(seed).choices(words[lang], k=n))

    made = [(k, text(lang, k, 20 + k % 200), lang, "s", 1) for k in range(900) if (lang := ("aa", "bb")[k % 2])]
    model = language.fit(spark.createDataFrame(made, SCHEMA))
    asked = [(f"short {k}", text(("aa", "bb")[k % 2], 1000 + k, 5)) for k in range(100)]
    asked += [(f"foreign {k}", text("cc", 2000 + k, 300)) for k in range(50)]
    asked += [(f"random {k}", "".join(random.Random(k).choices("abcdefgh0123 ", k=3000))) for k in range(50)]
    found = language.identify(spark.createDataFrame(asked, "name string, text string"), model).collect()
    rejected = Counter(r.name.split()[0] for r in found if r.rejected)
    assert rejected["foreign"] == rejected["random"] == 50 and rejected["short"] <= 3


def test_all_labelled_texts_shape_the_language_model(spark, monkeypatch):
    made = spark.createDataFrame([(k, words_of(k, 40, ("abcde", "vwxyz")[k % 2]), ("aa", "vv")[k % 2], "s", 1) for k in range(600)], SCHEMA)
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 20)
    seen, means, floors = {}, language._means, language._floors
    monkeypatch.setattr(language, "_means", lambda docs, model: (seen.update(means=docs.count()), means(docs, model))[1])
    monkeypatch.setattr(language, "_floors", lambda docs, model: (seen.update(floors=docs.count()), floors(docs, model))[1])
    model = language.fit(made)
    assert seen["means"] + seen["floors"] == 600 and seen["floors"] > 80
    assert np.allclose(np.linalg.norm(model.centroids, axis=1), 1, atol=1e-3)


def test_toxic_words_are_learned(spark):
    # "zonk" and "blarg" stand in for insults.
    def text(k):
        return words_of(k, 60) + (" Zonk! blarg" if k % 2 else "") + " " + words_of(k + 5000, 20)

    made = [(k, text(k), "en", "s", 1) for k in range(400)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id long, toxic long")
    model = toxicity.fit(spark.createDataFrame(made, SCHEMA), labels)
    asked = spark.createDataFrame([(k, text(k), None, None, 1) for k in range(400, 500)] + [(900, None, None, None, 1)], SCHEMA)
    found = {r.doc_id: r for r in toxicity.rate(asked, model).collect()}
    assert sum(found[k].predicted == k % 2 for k in range(400, 500)) >= 95 and 0 <= found[900].score < 0.5


def test_labelled_texts_move_once(spark, monkeypatch, capsys):
    # Made-up rows: 0 and 10 are copies with other labels, 1 and 11 with the same; 2 is stored twice, 5 has no label.
    made = [(k, words_of(k % 10, 30), "en", "s", 1) for k in [*range(12), 2]] + [(20, None, "en", "s", 1)]
    docs = spark.createDataFrame(made, SCHEMA)
    labels = spark.createDataFrame([(k, int(k in (1, 10, 11))) for k in [*range(12), 3, 20] if k != 5], "doc_id long, toxic long")
    languages = language.fit(docs)
    monkeypatch.setattr(toxicity.tables, "saved", lambda df, name: df)
    found = toxicity.labelled(docs, labels, languages)
    keys = {r.doc_id: r.key for r in docs.select("doc_id", F.xxhash64("text").alias("key")).collect()}
    want = [(keys[k], int(k in (1, 10))) for k in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10)]
    assert sorted((r.key, r.toxic) for r in found.collect()) == sorted(want)
    capsys.readouterr()
    toxicity.labelled(docs, labels, languages).explain()
    after, join, _ = capsys.readouterr().out.partition("SortMergeJoin")
    assert join and "MapInArrow" in after and "Exchange" not in after


def test_all_labelled_texts_teach_toxicity(spark, monkeypatch):
    # "zonk" stands in for an insult.
    def text(k):
        return words_of(k, 12) + (" zonk" if k % 2 else "")

    made = spark.createDataFrame([(k, text(k), "en", "s", 1) for k in range(5000)], SCHEMA)
    labels = spark.createDataFrame([(k, k % 2) for k in range(5000)], "doc_id long, toxic long")
    seen, train, thresholds = [], toxicity.train, toxicity._thresholds
    monkeypatch.setattr(toxicity, "TEXTS_PER_FILE", 1000)
    monkeypatch.setattr(toxicity, "train", lambda texts, sizes: (seen.append(texts.count()), train(texts, sizes))[1])
    monkeypatch.setattr(toxicity, "_thresholds", lambda held, *rest: (seen.append(held.count()), thresholds(held, *rest))[1])
    model = toxicity.fit(made, labels)
    assert sum(seen) == made.select("text").distinct().count() and seen[1] > 800
    found = toxicity.rate(made, model).where("predicted = doc_id % 2").count()
    assert found >= 4900


def test_model_scores_use_context(spark, tmp_path):
    def text(k):
        return words_of(k, 80, "abc" if k % 2 else "xyz")

    made = [(k, text(k), None, None, 1) for k in range(300)] + [(800, None, None, None, 1), (801, "New words", None, None, 1), (5, text(5), None, None, 1)]
    found = maxent.scored_documents(spark, table(tmp_path, spark, documents=spark.createDataFrame(made, SCHEMA))).collect()
    tokens = [(r[0], (r[1] or "").lower().split() + [None]) for r in made]
    held = {r.doc_id: r.held_out for r in found}
    seen = Counter(w for i, words in tokens if not held[i] for w in words)
    total = sum(seen.values())
    by_id = {r.doc_id: r for r in found}
    for i, words in tokens:
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert math.isclose(by_id[i].base_score, base, rel_tol=1e-9) and by_id[i].n_known == sum(w in seen for w in words)
    asked = [r for r in found if r.held_out and r.n_tokens > 10]
    assert len(found) == len(made) and sum(r.score for r in asked) > sum(r.base_score for r in asked)


def test_words_after_a_word_share_its_probability(spark):
    made = [(k, words_of(k, 60, "ab"), None, None, 1) for k in range(40)] + [(90, None, None, None, 1), (91, "", None, None, 1)]
    docs = spark.createDataFrame(made, SCHEMA)
    model, _ = maxent.fit(docs)
    texts = [(r[1] or "").lower().split() for r in made]
    words = sorted({w for t in texts for w in t})
    counts, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:]))

    def parts(before):
        """Class of each known word after ``before``, its plain and its model probability within the class."""
        hashes, endings, rows = maxent.tokens(Texts.from_list([f"{before} {w}".encode() for w in words]))
        classes = model.classes[model.units(hashes, endings)]
        gain = model.word_after_word(hashes, classes, rows, model.common.find(hashes))
        classes, gain = classes[1::3], gain[1::3]
        plain = [(counts[w] + maxent.ALPHA) / model.class_sizes[c] for w, c in zip(words, classes)]
        return classes.tolist(), plain, [p * 10**g for p, g in zip(plain, gain)]

    end = int(model.classes[model.units(np.array([maxent.END_TOKEN]), np.zeros(1, np.int64))][0])
    for before in words[:30]:
        classes, plain, found = parts(before)
        for k in set(classes) - {end}:
            own = [i for i, c in enumerate(classes) if c == k]
            total = sum(pairs[before, words[i]] for i in own)
            kept = {i: (pairs[before, words[i]] - maxent.DISCOUNT) / total for i in own if pairs[before, words[i]] >= 2}
            left = 1 - sum(kept.values())
            assert all(math.isclose(found[i], kept.get(i, 0) + left * plain[i], rel_tol=1e-9) for i in own if kept)
            # Smoothing leaves a little for one word that was never seen.
            unseen = maxent.ALPHA / model.class_sizes[k]
            assert math.isclose(sum(found[i] for i in own) + left * unseen, 1, rel_tol=1e-9)


def test_more_text_teaches_the_model_more(spark):
    order = words_of(3, 400).split()

    def text(k):
        """Runs of words that follow each other in a fixed order."""
        r = random.Random(k)
        return " ".join(w for _ in range(6) for at in [r.randrange(390)] for w in order[at : at + 10])

    asked = spark.createDataFrame([(k, text(k), None, None, 1) for k in range(5000, 5050)], SCHEMA)
    scores = []
    for size in (50, 800):
        model, counts = maxent.fit(spark.createDataFrame([(k, text(k), None, None, 1) for k in range(size)], SCHEMA))
        scores.append(maxent.scored(asked, model, counts).agg({"score": "sum", "base_score": "sum"}).first().asDict())
    few, many = scores
    assert many["sum(score)"] - many["sum(base_score)"] > few["sum(score)"] - few["sum(base_score)"] > 0


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic long")
    root = table(tmp_path, spark, documents=none, labels=labels, benchmark=spark.createDataFrame([], "item_id long, text string"))
    for job in (
        maxent.scored_documents, language.document_languages, suffixes.cut_documents, mixing.mixed_documents, decontaminate.leaked_items,
        simhash.grouped_documents, minhash.fingerprinted_documents, passages.cut_documents, toxicity.rated_documents, lines.deduplicated_lines,
    ):
        assert job(spark, root).count() == 0


def test_words_of_odd_texts():
    texts = Texts.from_list([b"", b" a  bc\t", b"d", b"\n", b"ef g"])
    words = texts.words()
    assert [texts.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)] == [b"a", b"bc", b"d", b"ef", b"g"]
    assert words.rows.tolist() == [0, 0, 2, 3, 3, 5]
