"""Token files: exact round trips."""

import os
import zlib

import numpy as np
import pytest
from rows import documents, prose

from cdplake.llm.token_files import encoder, read_tokens, token_digests, write_tokens
from cdplake.llm.words64 import BLOCK, pack, unpack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("bits", [0, 1, 7, 16, 33, 60, 64])
@pytest.mark.parametrize("n", [0, 1, 59, 5000])
def test_numbers_of_any_size_come_back(bits, n):
    r = np.random.default_rng(bits)
    numbers = r.integers(0, 1 << 64, n, np.uint64) >> r.integers(64 - bits, 65, n).astype(np.uint64) if bits else np.zeros(n, np.uint64)
    words, offsets, escapes = pack(numbers)
    assert np.array_equal(unpack(words, offsets, escapes, 0, n), numbers)
    assert len(offsets) == -(-len(words) // BLOCK) and len(escapes) == (numbers >= 1 << 60).sum()
    for first in range(0, n, 777):
        assert np.array_equal(unpack(words, offsets, escapes, first, min(n, first + 301)), numbers[first:first + 301])
    if bits == 7 and n > 100:
        assert len(words) < n / 7


# made-up texts with the characters on which tokenizers differ
ODD = ["", " ", "It's  HE'LL x　y\n\nz\t1234,5!?", "a<|endoftext|>b <|startoftext|> c", "é ́a İstanbul ΑΣ ΟΔΟΣ. ſ ß", "\x1c\x85  ​-﻿",
       "東京タワー 한국어 하 ᆫ", "🤷🏽‍♀️ \U0001f468‍\U0001f469‍\U0001f467", "don't can 't 's", "x" * 5000, "\x00\x01 ퟿"]


def test_words_are_encoded_as_in_the_whole_text():
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(FILE)
    for text in [*ODD, *ODD[:3], "End <|ENDOFTEXT|> Word.Next (word), 'word' naïve, naïve word\u0301. a-b", "<|endoftext|><|startoftext|>", prose(1, 900).title()]:
        assert encoder(FILE)([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_vocabularies_with_spaces_in_tokens_encode_whole_texts():
    from tokenizers import Tokenizer
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for text in ODD:
        assert encoder(other)([text])[0].tolist() == Tokenizer.from_file(other).encode(text, add_special_tokens=False).ids


def test_files_hold_all_documents_in_order(spark, tmp_path):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(FILE)
    texts = [*ODD, None, prose(1, 30_000), *[prose(i, 400) for i in range(300)], prose(2, 40_000), prose(3, 40_000)]
    docs = documents(spark, texts).repartition(7)
    write_tokens(docs, FILE, f"{tmp_path}/tokens")
    got = {r["doc_id"]: r for r in read_tokens(spark, f"{tmp_path}/tokens").collect()}
    sums = {r["doc_id"]: r for r in token_digests(spark, f"{tmp_path}/tokens").collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i]["ids"] == ids and got[i]["start"] == start
        assert tuple(sums[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(got) == len(texts)


def test_repeated_and_missing_ids_and_no_documents(spark, tmp_path):
    docs = documents(spark, ["b", "a", "a"]).selectExpr("nullif(doc_id, 1) % 2 as doc_id", "text", "3 as start", "'x' as ids")
    write_tokens(docs.union(docs), FILE, f"{tmp_path}/a")
    got = read_tokens(spark, f"{tmp_path}/a").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, None, 0, 0, 0, 0] and [r["start"] for r in got] == [0, 2, 4, 6, 8, 10]
    assert [r["ids"] for r in got[:2]] == [got[0]["ids"]] * 2 and len({tuple(r["ids"]) for r in got}) == 2
    write_tokens(docs.limit(0), FILE, f"{tmp_path}/b")
    assert token_digests(spark, f"{tmp_path}/b").count() == 0
