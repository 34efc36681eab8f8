import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hydroclim.llm import exact_dedup


def test_groups_match_brute_force(spark, corpus, odd_texts):
    texts = odd_texts + odd_texts[::2] + ["copy"] * 50
    result = {r.doc_id: r for r in exact_dedup.equal_text_groups(spark, corpus(texts)).collect()}
    assert len(result) == len(texts)
    for doc_id, text in enumerate(texts):
        same = [i for i, other in enumerate(texts) if (other or "") == (text or "")]
        row = result[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_fingerprint_of_chunks_equals_direct_hash():
    texts = ["", "a", "b" * exact_dedup.HASH_CHUNK, "xyz" * 700_000]
    expected = []
    for text in texts:
        hashes = [0, 0]
        for byte in text.encode():
            hashes = [(h * base + byte + 1) % exact_dedup.PRIME for h, base in zip(hashes, exact_dedup.BASES)]
        expected.append(hashes[0] << 31 | hashes[1])
    assert exact_dedup.fingerprints(pa.array(texts)).tolist() == expected
    assert np.array_equal(exact_dedup.fingerprints(pa.array(["pad", *texts]).slice(1)), expected)


def test_repeated_rows_and_missing_ids_leave_one_row(spark, corpus):
    rows = [(7, "same"), (7, "same"), (None, "same"), (None, "only"), (None, "only"), (3, None), (2, "")]
    docs = spark.read.parquet(corpus(rows) + "/documents.parquet").withColumn("_row", F.lit("clash"))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in left.collect()) == [(-1, "only"), (3, ""), (7, "same")]


def test_equal_fingerprints_of_different_texts_are_told_apart(spark):
    texts = ["left", "left", "right"]
    rows = spark.createDataFrame([(n, (n, text), hashlib.sha256(text.encode()).hexdigest(), 5, len("right"))
                                  for n, text in enumerate(texts)],
                                 "_row long, doc struct<doc_id: long, text: string>, text_sha256 string, _print long, _bytes int")
    sizes = {r.doc_id: (r.group_size, r.keep_id) for r in exact_dedup.exact_groups(rows).collect()}
    assert sizes == {0: (2, 1), 1: (2, 1), 2: (1, 2)}


def test_no_documents(spark, corpus):
    assert exact_dedup.equal_text_groups(spark, corpus([])).count() == 0
