import zlib
from collections import defaultdict

from hydroclim.llm import sharding


def test_slots_sizes_and_growth(spark, corpus, odd_texts):
    texts = odd_texts + [f"text {n}" for n in range(3000)]
    rows = sharding.shard_documents(spark, corpus(texts)).collect()
    slots = defaultdict(list)
    for row in rows:
        body = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(body) + 1, zlib.crc32(body))
        assert row.grown_shard in (row.shard, 16)
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())
    assert 100 < sum(row.grown_shard == 16 for row in rows) < 260


def test_weight_change_moves_keys_to_that_shard_only(spark):
    keys = spark.range(20000)
    heavier = {**sharding.SHARD_TREE, "region-1": {**sharding.SHARD_TREE["region-1"], "rack-1": {12: 1, 13: 1, 14: 1, 15: 3}}}
    both = sharding.assign_shards(sharding.assign_shards(keys, "id", sharding.SHARD_TREE, "old"), "id", heavier, "new").collect()
    counts = defaultdict(int)
    for row in both:
        counts[row.new] += 1
        if row.old != row.new:  # movement stays on the path to the changed shard
            assert row.new >= 8 and (row.old < 12 or row.new == 15)
    assert abs(counts[15] / 20000 - 3 / 18) < 0.02


def test_missing_and_repeated_ids_share_a_shard(spark, corpus):
    rows = sharding.shard_documents(spark, corpus([(None, "a"), (None, "b"), (5, "c"), (5, None)])).collect()
    assert len({r.shard for r in rows if r.doc_id is None}) == 1 and len({r.shard for r in rows if r.doc_id == 5}) == 1
    assert sharding.shard_documents(spark, corpus([])).count() == 0
