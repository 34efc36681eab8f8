import hashlib
import random

import numpy as np

from hydroclim.llm import repeats


def brute_force(texts):
    seen, result = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            part = data[start:start + 100]
            gone[start:start + 100] |= part in seen
            seen.add(part)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        result[doc_id] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return result


def made_up_texts():
    """Random texts that share passages just under, at and over the length, at varied places."""
    chance = random.Random(3)
    word = lambda: "".join(chance.choice("abcdeé") for _ in range(chance.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(60))[:size] for size in (60, 99, 100, 101, 130, 250)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(chance.randrange(1, 5)):
            passage = chance.choice(passages)
            cut = chance.randrange(0, 30) if chance.random() < 0.4 else 0
            parts += [" ".join(word() for _ in range(chance.randrange(1, 40))), passage[cut:]]
        texts.append(" ".join(parts))
    return texts + texts[:5] + ["ab" * 300, "b" * 150, "ab" * 80, "a" * 99]


def test_removed_bytes_match_brute_force(spark, corpus, odd_texts):
    texts = odd_texts + made_up_texts()
    rows = repeats.repeated_bytes(spark, corpus(texts)).collect()
    assert len(rows) == len(texts)
    expected = brute_force(texts)
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id], (r.doc_id, texts[r.doc_id][:80])


def test_small_batches_give_the_same_result(spark, corpus):
    texts = made_up_texts()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = repeats.repeated_bytes(spark, corpus(texts)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == brute_force(texts)


def test_repeated_and_missing_ids(spark, corpus):
    text, other = "x y z " * 3 + "q" * 90, "".join(random.Random(1).choices("abcdefgh", k=130))
    rows = repeats.repeated_bytes(spark, corpus([(None, other), (1, other), (1, text), (1, text), (2, None)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 0), (1, 130), (2, 0)]
    assert repeats.repeated_bytes(spark, corpus([])).count() == 0
