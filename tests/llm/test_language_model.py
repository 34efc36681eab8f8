import math
import random
import re
import zlib
from collections import Counter

import pytest

from hydroclim.llm import language_model


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("shared", [200_000, 5])
def test_base_scores_match_brute_force(spark, corpus, odd_texts, monkeypatch, shared):
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared)
    texts = odd_texts + ["The cat sat", "the dog sat on THE cat"] * 8
    held = [zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(texts))]
    counts = Counter()
    for text, out in zip(texts, held):
        counts.update([] if out else [*words(text), None])
    total = sum(counts.values())
    rows = language_model.text_log_probabilities(spark, corpus(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens = [*words(texts[row.doc_id]), None]
        assert (row.held_out, row.train_tokens) == (held[row.doc_id], total)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens), rel_tol=1e-9)
        assert row.score < 0


def test_model_beats_word_counts_on_held_out_texts(spark, corpus):
    chance = random.Random(4)
    texts = [" ".join(f"{a} {b}" for a, b in (chance.choice([("red", "fox"), ("blue", "sea"), ("old", "oak")]) for _ in range(40))) for _ in range(300)]
    rows = [r for r in language_model.text_log_probabilities(spark, corpus(texts)).collect() if r.held_out]
    assert len(rows) > 20 and sum(r.score for r in rows) > 0.8 * sum(r.base_score for r in rows)


def test_probabilities_add_up_to_one(spark):
    np, size = language_model.np, 40
    chance = np.random.default_rng(1)
    texts = spark.createDataFrame([(bytearray(np.append(chance.integers(1, size, 50), 0).astype(np.int32).tobytes()),) for _ in range(200)], "tokens binary")
    vectors = language_model.train(texts, np.arange(size, 0, -1.0))
    for earlier in [(0, 0, 0, 0), (3, 7, 39, 1), (0, 0, 5, 5)]:
        chances = [vectors.log_chance(np.array([*earlier, token], np.int32), np.array([9])) for token in range(size)]
        assert np.isclose((10 ** np.concatenate(chances)).sum(), 1, atol=1e-4)


def test_tokens_before_the_start_of_a_text_do_not_count():
    np = language_model.np
    vectors = language_model.Vectors(np.arange(30, 0, -1.0))
    one, other = (vectors.log_chance(np.array([*before, 0, 5, 6], np.int32), np.array([0, 1])) for before in [(1, 2, 3), (7, 8, 9)])
    assert np.array_equal(one, other)


def test_model_beats_counts_of_word_pairs(spark, corpus):
    chance = random.Random(6)
    texts = []
    for _ in range(500):
        topic, line = chance.randrange(4), []
        for _ in range(30):
            line += [f"start{topic}", "of", f"end{topic}"]
        texts.append(" ".join(line if chance.random() < 0.5 else line[::-1]))
    held = [zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(texts))]
    pairs, single = Counter(), Counter()
    for text, out in zip(texts, held):
        tokens = [None, *words(text), None]
        if not out:
            pairs.update(zip(tokens, tokens[1:]))
            single.update(tokens[:-1])
    rows = [r for r in language_model.text_log_probabilities(spark, corpus(texts)).collect() if r.held_out]
    by_pairs = 0.0
    for row in rows:
        tokens = [None, *words(texts[row.doc_id]), None]
        by_pairs += sum(math.log10((pairs[pair] + 1) / (single[pair[0]] + len(single))) for pair in zip(tokens, tokens[1:]))
    assert rows and sum(r.score for r in rows) > by_pairs


def test_word_order_counts_for_words_that_are_not_the_most_frequent(spark, corpus):
    chance = random.Random(5)
    texts = [" ".join(f"a{n} b{n}" for n in (chance.randrange(100) for _ in range(60))) for _ in range(400)]
    swapped = [(10 ** 6 + n, " ".join(f"a{k} b{(k + 37) % 100}" for k in range(100))) for n in range(40)]
    kept = [(10 ** 6 + 100 + n, " ".join(f"a{k} b{k}" for k in range(100))) for n in range(40)]
    only_held = [row for row in swapped + kept if zlib.crc32(str(row[0]).encode()) % 7 == 2]
    scores = {r.doc_id: r.score for r in language_model.text_log_probabilities(spark, corpus([*enumerate(texts), *only_held])).collect()}
    right, wrong = ([scores[n] for n, _ in rows if n in scores] for rows in (kept, swapped))
    assert right and wrong and min(right) > max(wrong) + 50


def test_no_documents(spark, corpus):
    assert language_model.text_log_probabilities(spark, corpus([])).count() == 0
