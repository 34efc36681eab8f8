import hashlib
import os

import numpy as np
import tiktoken

from hydroclim.llm import byte_bpe
from hydroclim.llm.pair_merging import rank_file, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_equal_the_library_and_decode_to_the_text(spark, corpus, odd_texts):
    library = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks=rank_file(tokenizer_file(byte_bpe.RANK_FILE)))
    texts = odd_texts + ["'re", "'r", "a  'll", " 's", "<|endoftext|>", "  x", "ǅ ½ ٣"]
    rows = byte_bpe.byte_bpe_round_trip(spark, corpus(texts), os.environ["TOKENIZER_DIR"]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids), text[:50]
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.byte_bpe_round_trip(spark, corpus([])).count() == 0
