"""Made-up documents with everything that can be odd about a row."""

from __future__ import annotations

import os

import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "size string, shard string, `key` string, draw string, text_hash string, bits string, _found string, _copies string")
WORDS = "the quick brown fox jumps over lazy dogs while seven small birds sing near green river banks today".split()


def made_up_rows() -> list[tuple]:
    plain = " ".join(WORDS)
    rows = [(1, plain, "en", "b", 1), (2, plain, "en", "b", 1), (3, None, None, None, None), (4, "", "en", "a", 0), (5, " \t\n", None, "a", 3),
            (6, "?!? 123", "en", "a", 7), (7, "éà 😀 ñandú", "fr", "c", 10), (8, " ".join(WORDS * 3000), "en", "b", 9), (9, "word", None, "d", 4),
            (None, "no id at all here", "en", "a", 1), (None, None, None, None, None), (1, plain, "en", "b", 1),
            (10, " ".join(reversed(WORDS)), "en", "a", 1)]
    return [(*r, *("kept",) * 8) for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    spark.createDataFrame(made_up_rows(), COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
