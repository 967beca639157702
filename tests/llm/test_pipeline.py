"""The stages of the corpus pipeline on a small folder made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_stages_keep_clean_documents_once(spark, tmp_path, odd_docs):
    rng = random.Random(11)
    item = words(rng, 30)
    clean = [words(rng, 120) for _ in range(200)]
    rows = [(1000 + i, t, "en", "a", 1, "x") for i, t in enumerate(clean)]
    rows += [(2000 + i, t + " more", "en", "b", 1, "x") for i, t in enumerate(clean[:50])]
    rows += [(3000 + i, f"{words(rng, 50)} {item}", "en", "b", 1, "x") for i in range(20)]
    noise = [(4000 + i, " ".join(f"{w}***" for w in words(rng, 60).split()), "en", "b", 1, "x") for i in range(100)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
    docs = spark.createDataFrame(rows + noise, schema).unionByName(odd_docs, allowMissingColumns=True)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], 1, 0) for r in rows] + [(r[0], 0, 0) for r in noise] + [(None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, left = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, kept, str(tmp_path))
        if name != "packing":
            assert out.columns == docs.columns
        kept = out.cache()
        left[name] = {r[0] for r in kept.select("doc_id").collect()}
    assert not left["quality classifier"] & set(range(4000, 4100))
    assert set(range(1000, 1200)) <= left["near duplicates"] and not left["near duplicates"] & set(range(2000, 2050))
    assert set(range(1000, 1200)) <= left["packing"] and not left["packing"] & set(range(3000, 3020))


def test_empty_tables(spark, tmp_path, no_docs):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
