"""The corpus pipeline and its stages on made-up documents with odd rows and extra columns."""

import random
import re
import tracemalloc
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from tablefeed.llm import decontaminate, language, lines
from tablefeed.llm.texts import Texts, with_text_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, score string"
WORDS = {
    "en": "the house and with river of that from where they walk slowly under green trees toward shore".split(),
    "fr": "la maison avec une rivi\u00e8re dans les arbres o\u00f9 nous marchons lentement vers le rivage \u00e9troit".split(),
}
NOTICE = "All rights reserved by the publisher of this page"
ITEM = "which planet of the solar system has the largest number of known moons"


def text(seed, lang, n=80):
    r = random.Random(seed)
    return " ".join(r.choices(WORDS[lang], k=n))


def corpus(spark):
    rows = [(k, text(k, lang) + "\n" + NOTICE, lang, f"site{k % 12}", 1, "kept", "own") for k in range(120) for lang in [("en", "fr")[k % 2]]]
    rows += [(200, rows[4][1], "en", "site4", 1, "kept", "own"), (201, text(201, "en") + " " + ITEM, "en", "site1", 1, "kept", "own")]
    rows += [(202, "4711 0815 !!", None, "site1", 1, "kept", "own"), (None, None, None, None, None, None, None), (203, "", "en", "site2", 0, "kept", "own")]
    return spark.createDataFrame(rows, SCHEMA)


def test_all_stages(spark, tmp_path):
    corpus(spark).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, "moon")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language_id", "line_dedup", "near_dedup", "decontamination", "source_mixing"]
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = Counter(r.doc_id for r in found)
    assert not {200, 201, 202, None, 203} & set(ids) and len(ids) > 60
    assert sum(NOTICE in r.text for r in found) <= ids.most_common(1)[0][1]


def test_lines_leave_other_columns_alone(spark):
    docs = corpus(spark)
    found = lines.drop_boilerplate(spark, docs, "")
    assert found.columns == docs.columns and found.count() == docs.count()
    assert found.where("doc_id < 120").select("n_lines", "score").distinct().collect() == [("kept", "own")]
    assert found.where(F.contains("text", F.lit(NOTICE))).count() == 1
    assert found.where("n_chars <> length(text)").count() == 0


def test_language_sample_with_many_copies(spark):
    docs = corpus(spark).where("doc_id < 120")
    many = docs.union(docs.where("doc_id = 3").crossJoin(spark.range(500)).drop("id"))
    found = language.keep_identified(spark, many, "")
    assert found.columns == docs.columns and found.count() == many.count()


def test_texts_go_to_python_once(spark, capsys):
    docs = corpus(spark)
    sized = with_text_columns(docs, "n_bytes long", lambda texts: [texts.offsets[1:] - texts.offsets[:-1]])
    for found in (sized, language.keep_identified(spark, docs, "")):
        capsys.readouterr()
        found.explain()
        sent = re.search(r"MapInArrow \w+\((.*?)\)#", capsys.readouterr().out)[1]
        assert len(sent.split(", ")) == len(docs.columns) and "struct" not in sent
    assert {r.n_bytes == len((r.text or "").encode()) for r in sized.collect()} == {True}


def test_counting_trigrams_takes_little_more_than_the_counts():
    texts = Texts.from_list([text(k, "en", 6).encode() for k in range(2048)])
    tracemalloc.start()
    counts = language.trigram_counts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * counts.nbytes
    alone = [language.trigram_counts(Texts.from_list([text(k, "en", 6).encode()]))[0] for k in (0, 127, 128, 2047)]
    assert (counts[[0, 127, 128, 2047]] == alone).all() and counts.any(1).all()


def test_short_items_are_whole_words(spark):
    docs = spark.createDataFrame([(1, "My eyes are blue"), (2, "oh yes, indeed"), (3, "YES"), (4, "\u00e9yes"), (5, "A-team"), (6, "banana")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "A"), (3, ", in")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()}
    assert found == {(2, 1), (3, 1), (5, 2)}
