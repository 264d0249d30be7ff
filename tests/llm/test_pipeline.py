"""The corpus pipeline over made-up documents with odd rows."""

import random

import corpus_pipeline


def test_clean_documents_pass_and_copies_and_benchmark_passages_go(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioubdglmnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    clean, item = [text(rng.randint(80, 200)) for _ in range(60)], text(25)
    texts = [*clean, clean[0], clean[1] + " more", f"{text(90)} {item} {text(90)}", "too short", "", None]
    docs = [(i, t, "en") for i, t in enumerate(texts)] + [(None, text(100), None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, table, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        table = spark.read.parquet(f"{tmp_path}/{number}")
        kept[name] = {r["doc_id"]: r for r in table.collect()}
        if number < 4:
            assert table.columns == ["doc_id", "text", "lang"]
    assert not {63, 64, 65} & set(kept["quality rules"]) and len(set(range(60)) & set(kept["quality rules"])) >= 55
    assert not {60, 61} & set(kept["n-gram join"]) and set(kept["n-gram join"]) == set(kept["quality rules"]) - {60, 61}
    assert item in kept["suffix-array dedup"][62]["text"] and item not in kept["benchmark decontamination"][62]["text"]
    assert set(kept["packing"]) == set(kept["benchmark decontamination"])
    assert table.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
