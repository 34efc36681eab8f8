import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, corpus):
    # Insults and an address made up for the test.
    chance = random.Random(2)
    plain = [" ".join(f"w{chance.randrange(10 ** 6)}" for _ in range(60)) for _ in range(120)]
    toxic = [" ".join([*text.split()[:40], *["idiot", "moron", "scum"]]) for text in plain[60:90]]
    near = plain[0] + " end"
    texts = [*plain[:60], *toxic, plain[1], near, "mail joe@mail.example.com " + plain[2]]
    base = corpus(texts)
    spark.createDataFrame([(n, int(60 <= n < 90)) for n in range(85)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    docs = read = spark.read.parquet(f"{base}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == read.columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["toxicity"]) == {*range(60), 90, 91, 92}
    assert set(left["exact copies"]) == {*range(60), 90, 91, 92} - {1}
    assert set(left["near copies"]) == {*range(60), 90} - {1}
    assert set(corpus_pipeline.run(spark, base).select("doc_id").distinct().toPandas()["doc_id"]) == set(left["near copies"])
