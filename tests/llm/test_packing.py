"""Packed sequences: every id once, no gaps, little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
from rows import documents, prose
from tokenizers import Tokenizer

from cdplake.llm.packing import pack


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "  two  spaces\n\n x\t\ty ", "<|endoftext|> it's", "a<|endoftext|>b  <|endoftext|>\n<|endoftext|", *[prose(i, 20 + i * 37 % 900) for i in range(60)], prose(99, 9000)]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = documents(spark, texts)
    rows = pack(docs.coalesce(2), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert set(pieces) == set(range(len(texts)))
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for s in sequences.values():
        at = 0
        for r in sorted(s, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048 and at & (at - 1) == 0  # full, or a power of two
    assert sum(len(p) for p in pieces.values()) < 1.5 * len(texts) + len(rows) / 2
    assert pack(docs.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
