"""The corpus pipeline over the smallest tables and over made-up odd ones."""

import random

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, small_dir)
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= before.count(), name
    done = corpus_pipeline.run(spark, small_dir)
    assert done.columns == [*docs.columns, "ids"]
    assert {r.doc_id for r in done.select("doc_id").collect()} == {
        r.doc_id for r in left.select("doc_id").collect()}


SCHEMA = ("doc_id long, text string, lang string, n_chars long, id string, label string, "
          "kept string, copy string, class_id string, n_lines string, ids string")


def prose(seed, words):
    rnd = random.Random(seed)
    return " ".join(f"word{rnd.randrange(3000)}" for _ in range(words))


def folder(spark, path, documents):
    """Made-up tables: ``documents`` as (id, text), labels that call them all good, one question."""
    rows = [(i, t, None, None if t is None else len(t), *"abcdefg") for i, t in documents]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    known = {i for i, _ in documents if i is not None}
    spark.createDataFrame([(i, 1, 0) for i in known], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None), (2, "")] if documents else [],
                          "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


QUESTION = prose(77, 25)
SHARED = "This made-up line of more than forty characters stands in many texts"
LONG = "\n".join(prose(500 + k, 3000) for k in range(160))
DOCUMENTS = [
    *[(k, f"{prose(k, 120)}\n{SHARED}") for k in range(8)],
    (20, prose(3, 120) + " more"), (21, prose(20, 120)), (21, prose(20, 120)), (22, prose(20, 120)),
    (30, f"{prose(30, 80)} {QUESTION} {prose(31, 80)}"), (40, LONG),
    (50, None), (51, ""), (52, " \n "), (53, "one"), (None, prose(60, 120)), (None, None)]


@pytest.mark.parametrize(("name", "gone"), [
    ("line dedup", []), ("near-duplicates", [20, 22]), ("benchmark decontamination", [30]),
    ("SentencePiece encoding", [])])
def test_stages_on_odd_rows(spark, tmp_path, name, gone):
    """NULL and very long texts, NULL and repeated ids, and columns named like the stages' own."""
    tables = folder(spark, tmp_path, DOCUMENTS)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert left.columns == docs.columns or name == "SentencePiece encoding"
    rows = left.collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(
        str(i) for i, _ in DOCUMENTS if i not in gone)
    for r in rows:
        assert (r.id, r.label, r.kept, r["copy"], r.class_id, r.n_lines) == tuple("abcdef")
        assert r.n_chars == (None if r.text is None else len(r.text))
    texts = {r.doc_id: r.text for r in rows if r.doc_id is not None}
    shared = sorted(i for i, t in texts.items() if SHARED in (t or ""))
    assert shared == ([7] if name == "line dedup" else list(range(8)))
    assert texts[40] == LONG and texts[50] is None and texts[52] == " \n "


def test_good_documents_stay_and_repeats_share_a_verdict(spark, tmp_path):
    tables = folder(spark, tmp_path, DOCUMENTS)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = corpus_pipeline.good_documents(spark, docs, tables)
    assert left.columns == docs.columns
    ids = sorted(str(r.doc_id) for r in left.select("doc_id").collect())
    assert {*map(str, range(8)), "20", "22", "30", "40"} <= set(ids) and ids.count("21") == 2


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    done = corpus_pipeline.run(spark, folder(spark, tmp_path, []))
    assert done.count() == 0 and {"doc_id", "text", "ids"} <= set(done.columns)
