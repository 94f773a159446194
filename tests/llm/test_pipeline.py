"""The corpus pipeline on a small corpus with odd rows; all texts are made up for the test."""

import random
import tempfile

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

LETTERS = "abcdefghijklmnopqrstuvwxyz"
INSULTS = ["blorgface", "zwankling", "krumpwit"]


def prose(rng, vocabulary, count):
    return " ".join(rng.choice(vocabulary) for _ in range(count)) + "."


def test_each_stage_does_its_work(spark):
    rng = random.Random(21)
    vocabulary = ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(2, 9))) for _ in range(4000)]
    texts = {i: prose(rng, vocabulary, 120) for i in range(200)}
    toxic = set(range(0, 200, 5))
    for i in toxic:
        texts[i] = " ".join(f"{part} {rng.choice(INSULTS)}" for part in texts[i].split(". ", 1)[0].rsplit(" ", 3))
    benchmark = [(i, prose(rng, vocabulary, 40)) for i in range(3)]
    passage = prose(rng, vocabulary, 90)
    texts[201], texts[202] = (f"{prose(rng, vocabulary, 60)} {passage} {prose(rng, vocabulary, 60)}" for _ in range(2))
    texts[203] = texts[1]
    texts[204] = f"{prose(rng, vocabulary, 80)} {benchmark[1][1]} {prose(rng, vocabulary, 80)}"
    texts |= {205: None, 206: "", 207: "x" * 200_000}
    rows = [(i, t, "en", None if i % 7 == 0 else "web", None if t is None else len(t)) for i, t in texts.items()]
    rows += [rows[2], (None, texts[3] + " more", "en", "web", None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert not toxic & kept["toxicity"].keys() and len(kept["toxicity"]) > 165
    lines = kept["line_dedup"]
    assert lines.keys() == kept["toxicity"].keys()
    assert passage[200:400] in lines[201].text and passage[200:400] not in lines[202].text
    assert all(r.n_chars == len(r.text) for r in lines.values() if r.text is not None)
    assert {205, 206, 207, None} <= kept["decontamination"].keys() and 204 not in kept["decontamination"]
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in encoded} == kept["decontamination"].keys() and all(r.exact for r in encoded)


def test_an_empty_corpus_stays_empty(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
