import uuid

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark, tmp_path):
    """Writes documents from texts or (doc_id, text) rows and returns the folder that holds the table."""
    def write(texts, partitions=3):
        rows = [row if isinstance(row, tuple) else (number, row) for number, row in enumerate(texts)]
        rows = [(doc_id, text, None, "web", None if text is None else len(text)) for doc_id, text in rows]
        folder = str(tmp_path / uuid.uuid4().hex)
        spark.createDataFrame(rows, SCHEMA).repartition(partitions).write.parquet(f"{folder}/documents.parquet")
        return folder
    return write


#: Texts made up for the tests: empty, blank, repeated, very long, many scripts, runs of one character.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "'s", "it's 'star''s !'s don't we'll  x\n\n y \n", "  ", "a\x1cb　c", "é'tre 😀😀 12've",
    "one two three four five six seven eight nine ten eleven", "one two three four five six seven eight nine ten eleven",
    "same line\nsame line\nother line\n \nsame line", "x" * 5000, "ab " * 3000, "word " * 9 + "end", "# * $ % & | < > [ ]",
    " ".join(f"w{n}" for n in range(30000)), "ΑΣ ÇA İstanbul ﬁn", "\t'd\n'm", "1's2'lla", "a\r\nb\x0bc\x0cd",
]


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)
