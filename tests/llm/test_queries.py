"""Corpus jobs over a folder of tables that the test writes."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import queries

from .rows import corpus, prose, table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    at = str(tmp_path_factory.mktemp("corpus"))
    rows = corpus() + [(3000 + i, f"{prose(3000 + i, 60)} vile scum filth {prose(4000 + i, 9)}") for i in range(60)]
    table(spark, rows).write.parquet(f"{at}/documents.parquet")
    # Labels made up for the test: the last sixty texts are the toxic ones.
    spark.createDataFrame([(i, int(i >= 3000)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{at}/labels.parquet")
    return at


def test_the_held_out_fifth_is_fixed_by_the_doc_id(spark, folder):
    for r in queries.toxicity_scores(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_documents_fall_into_24_shards(spark, folder):
    rows = queries.shard_assignment(spark, folder)
    assert rows.filter("shard between 0 and 23 and (grown_shard = shard or grown_shard = 24)").count() == rows.count()


def test_passages_of_400_bytes_are_removed(spark, folder):
    rows = queries.repeated_passage_digests(spark, folder)
    spans = rows.select(F.explode("removed").alias("r")).select((F.col("r.end") - F.col("r.start")).alias("n"))
    assert spans.agg(F.min("n")).first()[0] >= 400


def test_the_pipeline_packs_whole_clean_texts(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    left = {r.doc_id: r for r in packed}
    assert len(left) == len(packed) and all(r.n_tokens == len((r.text or "").encode()) + 1 for r in packed)
    assert not any(i >= 3000 for i in left)
    texts = dict(corpus())
    # Copies go, near copies go, and texts that nothing resembles stay whole.
    assert sum(i in left for i in (1, 100)) == 1 and sum(i in left for i in range(160, 172)) <= 1
    assert all(left[i].text == texts[i] for i in range(40, 60))
    places = {(r.bucket, r.batch, r.place) for r in packed}
    assert len(places) == len(packed)
