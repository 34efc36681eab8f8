import random

from hydroclim.llm import toxicity


def made_up(count, seed):
    """Texts of random syllables; in a third of them some words begin with made-up insults."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice(["ba", "ri", "to", "ne", "lu", "sa", "mi", "ko"]) for _ in range(chance.randrange(2, 5)))
    rows = []
    for number in range(count):
        words = [word() for _ in range(chance.randrange(20, 200))]
        if number % 3 == 0:
            for _ in range(1 + len(words) // 30):
                words[chance.randrange(len(words))] = chance.choice(["grumpf", "zwock", "blarg"]) + word()
        rows.append((" ".join(words), int(number % 3 == 0)))
    return rows


def test_held_out_accuracy(spark, corpus, odd_texts):
    rows = made_up(400, 1)
    base = corpus([text for text, _ in rows] + odd_texts)
    spark.createDataFrame([(n, label) for n, (_, label) in enumerate(rows)] + [(None, 1), (5, None)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    result = toxicity.toxicity_scores(spark, base).collect()
    assert len(result) == 400 + len(odd_texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in result)
    held = [r.predicted == rows[r.doc_id][1] for r in result if r.held_out and r.doc_id < 400]
    assert len(held) > 50 and sum(held) / len(held) > 0.95
    assert not any(r.predicted for r in result if r.doc_id >= 400)


def test_without_labels_or_documents(spark, corpus):
    base = corpus(["some text", None])
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    assert [r.predicted for r in toxicity.toxicity_scores(spark, base).collect()] == [0, 0]
    base = corpus([])
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    assert toxicity.toxicity_scores(spark, base).count() == 0
