import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from hydroclim.llm import packing
from hydroclim.llm.pair_merging import tokenizer_file


def test_pieces_hold_the_tokens_and_fill_sequences_without_gaps(spark, corpus, odd_texts):
    library = Tokenizer.from_file(tokenizer_file(packing.WORD_FILE))
    library.encode_special_tokens = True
    texts = odd_texts + [" ".join(f"w{n}" for n in range(k)) for k in range(0, 900, 7)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.packed_sequences(spark, corpus(texts), os.environ["TOKENIZER_DIR"]).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    tokens = 0
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN], "<u4")
        tokens += len(ids)
        cuts = [ids[start:start + 4096] for start in range(0, len(ids), 4096)]
        found = sorted(pieces[doc_id], key=lambda row: row.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in found] == [
            (n, n * 4096, len(cut), zlib.crc32(cut)) for n, cut in enumerate(cuts)], (text or "")[:50]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-tokens // 4096) + 2


def test_plan_covers_every_piece_and_is_close_to_full():
    lengths = np.clip(np.random.default_rng(1).lognormal(6.3, 1.1, 200_000).astype(int) + 1, 1, 4096)
    counts = Counter(lengths.tolist())
    plan = packing.PackingPlan(counts, 4096)
    assert dict(plan.placed) == dict(counts)
    assert plan.sequences <= 1.01 * lengths.sum() / 4096
    assert len(plan.runs) < 100_000


def test_repeated_ids_null_ids_and_no_documents(spark, corpus):
    rows = packing.packed_sequences(spark, corpus([(None, "a"), (None, "a"), (1, "b"), (1, None)])).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 4
    assert packing.packed_sequences(spark, corpus([])).count() == 0
