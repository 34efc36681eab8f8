import re

import numpy as np

from hydroclim.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = {}
    for window in windows:
        count[window] = count.get(window, 0) + 1
    covered = {i + step for i, window in enumerate(windows) if count[window] > 1 for step in range(5)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_counts_match_brute_force(spark, corpus, odd_texts):
    texts = odd_texts + ["a b c d e f a b c d e f", "line one\nline one\r\nline one", "tail\n", "tail", "five words in a row"] * 2
    rows = quality.repetition_quality(spark, corpus(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force(texts[row.doc_id] or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, texts[row.doc_id]
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.base_failed and row.kept)


def test_repeated_lines_fail_and_clean_text_stays(spark, corpus):
    clean = " ".join(f"w{n}" for n in range(200))
    lines = "\n".join(["one two three four", *(f"a{n} b{n} c{n}" for n in range(3))] * 3)
    kept = {r.doc_id: r.kept for r in quality.repetition_quality(spark, corpus([clean, lines])).collect()}
    assert kept == {0: True, 1: False}


def test_no_documents(spark, corpus):
    assert quality.repetition_quality(spark, corpus([])).count() == 0


def test_lines_with_equal_hashes_are_compared(spark, corpus):
    """Two different lines whose polynomial hashes agree modulo 2**64 for every odd base, as lines and as words."""
    bits = [bin(n).count("1") % 2 for n in range(2048)]
    one, other = ("".join("ab"[bit ^ flip] for bit in bits) for flip in (0, 1))
    hashes = [quality.SpanHasher(np.frombuffer(text.encode(), np.uint8))(np.array([0]), np.array([2048]))[0] for text in (one, other)]
    assert hashes[0] == hashes[1]
    rest = " c d e f"
    (row,) = quality.repetition_quality(spark, corpus([f"{one}{rest}\n{other}{rest}\n{one}\n{other}"])).collect()
    assert (row.n_dup_lines, row.n_repeat_words) == (0, 0)
