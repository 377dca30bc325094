"""Every stage of the corpus pipeline on small made-up documents with null, repeated and missing ids and texts."""

from __future__ import annotations

import pytest

import corpus_pipeline
from test_documents import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = prose(900, 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(k, prose(k, 80 + k)) for k in range(60)]
    texts += [(None, prose(100, 90)), (None, prose(101, 90)), (7, prose(102, 90)), (7, prose(102, 90))]  # no id, an id used twice
    texts += [(200, prose(3, 83) + " more"), (201, prose(4, 84)), (202, prose(300, 60) + " " + BENCHMARK + " " + prose(301, 60))]
    texts += [(300, None), (301, ""), (302, " \n"), (303, "spam " * 500)]
    rows = [(k, t, "en", "web" if n % 2 else "books", None) for n, (k, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(df) -> list:
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_each_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.good_documents(spark, docs, folder)
    everything = kept(docs)
    assert good.columns == docs.columns
    assert kept(good) == [r for r in everything if r[0] not in (300, 301, 302, 303)]
    single = corpus_pipeline.distinct_documents(spark, docs.where("doc_id is null or doc_id != 303"), folder)
    found = kept(single)
    assert len([r for r in found if r[0] is None]) == 2 and len([r for r in found if r[0] == 7]) == 2
    assert len([r for r in found if r[0] in (3, 200)]) == len([r for r in found if r[0] in (4, 201)]) == 1
    assert len(found) == 60 + 2 + 1 + 1 + 3
    clean = corpus_pipeline.clean_documents(spark, docs, folder)
    assert kept(clean) == [r for r in everything if r[0] != 202]
    mix = corpus_pipeline.mixed_documents(spark, docs, folder)
    assert mix.columns == docs.columns and set(kept(mix)) <= set(everything) and mix.count() > 0


def test_whole_run_and_empty_tables(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns[:3] == ["doc_id", "start", "n_tokens"] and tokens.count() > 40
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
