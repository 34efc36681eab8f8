import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hydroclim.llm import phrases
from hydroclim.llm.phrases import QuotientFilter, permuted, restored


def by_counting(rows, least, top):
    """The expected phrases, counted word by word."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda found: found[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        often = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        ranked = []
        for phrase, a in often.items():
            longer = [b for other, b in often.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:])]
            if not any(100 * b >= 50 * a for b in longer):
                score, cut = min((1000000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("least, top", [(2, 2000), (5, 20)])
def test_phrases_equal_plain_counts(spark, odd_texts, least, top):
    chance = random.Random(7)
    words = ["New", "York", "city", "hall", "öl", "the", "a\x0bb", "x-y", "\x00z"]
    texts = ["".join(chance.choice(words) + chance.choice([" ", " ", " ", "\t ", ". ", ", ", "\n"]) for _ in range(chance.randrange(200))) for _ in range(60)]
    rows = [(["en", "de", None][n % 7 % 3], text) for n, text in enumerate(texts + odd_texts * 2)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert sorted(map(tuple, phrases.mine_phrases(docs, least, top).collect())) == by_counting(rows, least, top)


def test_nothing_to_count(spark):
    docs = spark.createDataFrame([("en", None), (None, ""), ("de", "one two")], "lang string, text string")
    assert phrases.mine_phrases(docs).count() == 0
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [4, 17, 32])
def test_filters_lose_nothing(bits):
    random_words = np.random.default_rng(bits).integers(0, min(1 << bits, 40), 5000).astype(np.uint64)
    parts = [QuotientFilter.of_sequence(part, bits) for part in np.split(random_words, 5)]
    shards = [[QuotientFilter.unpacked(*packed, bits) for _, *packed in part.shards(bits, 3)] for part in parts]
    merged = QuotientFilter.merged([one for part in shards for one in part])
    expected = Counter()
    for part in np.split(random_words, 5):
        part = part.tolist()
        expected.update((a, b, 0) for a, b in zip(part, part[1:]) if a and b)
        expected.update((a, b, c) for a, b, c in zip(part, part[1:], part[2:]) if a and b and c)
    assert dict(zip(zip(*(word.tolist() for word in merged.words(bits))), merged.count.tolist())) == expected


def test_permutation_is_invertible():
    grid = np.indices((16, 16, 16)).reshape(3, -1).astype(np.uint64)
    mixed = permuted(list(grid), 4)
    assert len({*zip(*(part.tolist() for part in mixed))}) == 16 ** 3
    assert all((a == b).all() for a, b in zip(restored(mixed, 4), grid))


def test_long_texts_are_cut_at_breaks():
    data = np.frombuffer(b"one two. three four five six, seven", np.uint8)
    assert [data[a:b].tobytes() for a, b in phrases.stretches(data, np.array([0, 4, len(data)]), 10)] == [b"one two.", b" three four five six,", b" seven"]
