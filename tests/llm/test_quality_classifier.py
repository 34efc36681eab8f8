import random

import numpy as np

from hydroclim.llm import quality_classifier
from hydroclim.llm.quality_classifier import FactorisationMachine, inputs_of


def made_up(count, seed):
    """Sentences of made-up words; a third are shouted or scattered with signs instead."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice(["ba", "ri", "to", "ne", "lu", "sa", "mi", "ko"]) for _ in range(chance.randrange(1, 5)))
    rows = []
    for number in range(count):
        words = [word() for _ in range(chance.randrange(5, 200))]
        good = number % 3 != 0
        text = ". ".join(words) if good else " | ".join(words) if number % 2 else "!! ".join(words).upper()
        rows.append((text, int(good)))
    return rows


def test_held_out_accuracy(spark, corpus, odd_texts):
    rows = made_up(400, 1)
    base = corpus([text for text, _ in rows] + odd_texts)
    labels = [(n, label) for n, (_, label) in enumerate(rows)] + [(None, 1), (5, None), (1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    result = quality_classifier.quality_scores(spark, base).collect()
    assert len(result) == 400 + len(odd_texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in result)
    held = [r.predicted == rows[r.doc_id][1] for r in result if r.held_out and r.doc_id < 400]
    assert len(held) > 50 and sum(held) / len(held) > 0.95


def test_scores_equal_the_sum_over_all_pairs():
    texts = ["one two two three", "", "Loud! Loud! 12"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    text, number, value = inputs_of(data, bounds, np.array([17, 0, 14]))
    model = FactorisationMachine()
    model.bias, model.table[:, 0] = 0.3, np.linspace(-1, 1, len(model.table))
    scores = model.scores(text, number, value)
    for row in range(3):
        own = [(n, float(v)) for t, n, v in zip(text, number, value) if t == row]
        total = model.bias + sum(model.table[n, 0] * v for n, v in own)
        total += sum(model.table[n, 1:] @ model.table[m, 1:] * v * w for i, (n, v) in enumerate(own) for m, w in own[:i])
        assert abs(scores[row] - 1 / (1 + np.exp(-total))) < 1e-5


def test_without_labels_or_documents(spark, corpus):
    base = corpus(["some text", None])
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    assert [r.score for r in quality_classifier.quality_scores(spark, base).collect()] == [0.5, 0.5]
    base = corpus([])
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    assert quality_classifier.quality_scores(spark, base).count() == 0
