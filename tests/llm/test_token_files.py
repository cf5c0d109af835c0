from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from workpulse.llm import range_coder, token_files
from workpulse.llm.storage import fresh_path


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 299), max_size=3000), st.integers(300, 65536))
def test_blocks_come_back(ids, id_limit):
    assert range_coder.decode(range_coder.encode(np.array(ids, np.uint32), id_limit)).tolist() == ids


def test_repeats_take_little_room():
    words = np.random.default_rng(1).integers(0, 40000, 500)
    ids = np.tile(words, 400).astype(np.uint32)
    block = range_coder.encode(ids)
    assert (range_coder.decode(block) == ids).all() and len(block) < len(ids)


def test_two_followers_of_a_word_are_remembered():
    # Each of 2,000 ids has two followers, taken at random: one bit an id, but guessing only the latest is wrong half the time
    rng = np.random.default_rng(3)
    followers, turns, ids = rng.integers(0, 2000, (2000, 2)).tolist(), rng.integers(0, 2, 300_000).tolist(), [0]
    for turn in turns:
        ids.append(followers[ids[-1]][turn])
    block = range_coder.encode(np.array(ids, np.uint32))
    assert range_coder.decode(block).tolist() == ids
    assert 8 * len(block) / len(ids) < 3


def test_damage_is_noticed():
    block = bytearray(range_coder.encode(np.arange(1000, dtype=np.uint32)))
    block[-5] ^= 1
    for broken in (bytes(block), bytes(block[:10]), bytes(block[:-4])):
        with pytest.raises(ValueError):
            range_coder.decode(broken)


def read_back(docs, tokenizer_path, **settings):
    path = fresh_path(docs.sparkSession, "test-tokens")
    token_files.write_token_files(docs, path, tokenizer_path, end_id=1, **settings)
    rows = token_files.read_token_files(docs.sparkSession, path).orderBy("start").collect()
    return [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]


def expected(docs, tokenizer_path):
    tokenizer, start, out = Tokenizer.from_file(tokenizer_path), 0, []
    for r in sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        out.append((r.doc_id, start, ids))
        start += len(ids)
    return out


def test_same_ids_as_whole_texts(spark, small_dir, tokenizer_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert read_back(docs, tokenizer_path) == expected(docs, tokenizer_path)


def test_separators_and_odd_spaces(spark, tokenizer_path):
    texts = ["a|b | c||", "|", "x\u00a0y\u2003z", "tab\tline\r\nend ", "<s></s><|x|>", "e\u0301 \u1e9e \u4e2d\u6587", "\x00\x1f a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert read_back(docs, tokenizer_path) == expected(docs, tokenizer_path)


def test_long_texts_are_cut_into_blocks(spark, tokenizer_path):
    texts = ["one two three", "a long text of many words, " * 400, None, "the end", "again a long one " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert read_back(docs, tokenizer_path, block_ids=500) == expected(docs, tokenizer_path)


def test_odd_rows(odd_docs, no_docs, tokenizer_path):
    found, wanted = read_back(odd_docs, tokenizer_path), expected(odd_docs, tokenizer_path)
    assert sorted((d or 0, ids) for d, _, ids in found) == sorted((d or 0, ids) for d, _, ids in wanted)
    assert [d for d, _, _ in found] == [d for d, _, _ in wanted]
    assert read_back(no_docs, tokenizer_path) == []
