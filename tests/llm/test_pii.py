import hashlib
import re

from hydroclim.llm import pii

# Addresses and numbers made up for the tests; the card numbers only pass the checksum.
TEXTS = [
    "write to a.b@mail.example.com or %x@c-d.e.f%y@g.h now", "😀é 10.0.0.255 and 1.2.3.4.5.6.7.8 but 300.1.1.1 and 007.08.9.1",
    "card 4539 1488 0343 6467, 4539148803436467 27.65.93.188 end", "call +1 (269) 555-3296 4524132264652876 please", "+1 (269) 555-3296",
    "phone (269) 555-3296", "1" * 5000, "1-" * 5000, "a" * 20000 + "@", "x@y", "+12 ....... 3", None, "", "1.2.3.4@a.b", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5",
    "+4 - 9 - 1 - 5 - 5 - 5 - 0 - 1 - 7",
]


def luhn(number):
    values = [int(c) for c in reversed(number)]
    return sum(values[::2] + [v * 2 - 9 if v > 4 else v * 2 for v in values[1::2]]) % 10 == 0


def brute_force(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        number = re.sub("[^0-9]", "", m[0])
        spans += [("card", *m.span())] if 13 <= len(number) <= 19 and luhn(number) else []
    spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return spans


def test_strict_spans_match_brute_force(spark, corpus, odd_texts):
    texts = TEXTS + odd_texts + TEXTS[:5] * 20
    rows = pii.personal_data_spans(spark, corpus(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force(texts[row.doc_id] or "")
        joined = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest(), (texts[row.doc_id][:60], joined, row.spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in pii.STRICT]
        assert set(joined) <= set(row.spans.split(","))


def test_trees_add_spans_that_the_strict_rules_miss(spark, corpus):
    plain = ["card 4539148803436467 ok", "then 4539148803436467", "at +1 (269) 555-3296", "call +1 (269) 555-3296 today", "version 4.0 of 12 parts in 20240101"] * 60
    rows = {r.doc_id: r.spans for r in pii.personal_data_spans(spark, corpus(plain + [TEXTS[2], TEXTS[3]])).collect()}
    assert "card:26:42" in rows[len(plain)].split(",")
    assert "phone:5:22" in rows[len(plain) + 1].split(",")
    assert rows[4] == ""


def test_redaction_keeps_columns_and_other_text(spark, corpus):
    docs = spark.read.parquet(corpus(["to a@b.cd and 10.0.0.1!", None, "nothing here"]) + "/documents.parquet")
    result = pii.redact_documents(docs)
    assert result.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in result.collect()}
    assert texts == {0: ("to [EMAIL] and [IP]!", 20), 1: (None, None), 2: ("nothing here", 12)}
    assert pii.personal_data_spans(spark, corpus([])).count() == 0


def test_formats_outside_the_strict_patterns_are_redacted(spark, corpus):
    # Addresses and numbers made up for the test.
    texts = ["phone (269) 555-3296 now", 'mail "jörg@firma.example".', "write to jörg@müller.de!", "order 2695553296 of parts"]
    texts += ["mail a.b@mail.example.com", "nothing here"] * 40
    docs = spark.read.parquet(corpus(texts) + "/documents.parquet")
    result = {r.doc_id: r.text for r in pii.redact_documents(docs).collect()}
    assert [result[n] for n in range(4)] == ["phone [PHONE] now", 'mail "[EMAIL]".', "write to [EMAIL]!", texts[3]]


def test_cues_count_as_whole_words_only(spark, corpus):
    # Numbers made up for the test; the third context is cut inside its first word.
    texts = ["hotel booking 2695553296", "the telescope saw 1234567890 stars", "hotel rooms are numbered 2695553296", "tel 2695553296", "our fax: 2695553296"]
    docs = spark.read.parquet(corpus(texts + ["mail a.b@mail.example.com", "nothing here"] * 40) + "/documents.parquet")
    result = {r.doc_id: r.text for r in pii.redact_documents(docs).collect()}
    assert [result[n] for n in range(5)] == [*texts[:3], "tel [PHONE]", "our fax: [PHONE]"]
