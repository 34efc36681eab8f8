import random
import re

from hydroclim.llm import near_duplicates


def brute_force(texts, length, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def edited(words, changes, chance):
    words = list(words)
    for _ in range(changes):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10 ** 6)}"
    return " ".join(words)


def made_up_texts():
    """Families of edited copies around the threshold, a line that most texts share, and short texts made mostly of that line."""
    chance = random.Random(5)
    line = "this very common line is found in nearly all of the texts here".split()
    texts = []
    for family in range(12):
        words = [f"w{family}x{n}" for n in range(chance.choice([8, 30, 60, 200]))] + line
        texts += [edited(words, chance.randrange(0, 1 + len(words) // 40 + 1), chance) for _ in range(12)]
    texts += [" ".join(line + [f"t{n}"]) for n in range(40)] + [" ".join(line[n:]) for n in range(6)]
    return texts


def check(rows, expected):
    assert len(rows) == len(expected)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_groups_match_brute_force(spark, corpus, odd_texts):
    texts = odd_texts + made_up_texts() + odd_texts[:12]
    check(near_duplicates.similar_document_groups(spark, corpus(texts)).collect(), brute_force(texts, 4, 85))


def test_frequent_shingles_lose_no_link(spark, corpus, monkeypatch):
    texts = made_up_texts()
    monkeypatch.setattr(near_duplicates, "frequent_slots", lambda docs, length: near_duplicates.np.arange(1 << 18) % 3 > 0)
    check(near_duplicates.similar_document_groups(spark, corpus(texts)).collect(), brute_force(texts, 4, 85))


def test_one_document_of_each_group_stays(spark, corpus):
    words = [f"w{n}" for n in range(100)]
    rows = [(4, " ".join(words)), (2, " ".join([*words, "more"])), (9, "other text"), (None, "other text"), (1, None), (3, "")]
    docs = spark.read.parquet(corpus(rows) + "/documents.parquet")
    left = near_duplicates.keep_one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3, 9]
    assert near_duplicates.similar_document_groups(spark, corpus([])).count() == 0
