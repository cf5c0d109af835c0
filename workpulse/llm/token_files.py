"""Token id files: documents as ids in order of doc_id, in blocks of the range coder, and back.

A file set is a Parquet folder with one row per run of whole documents: ``part``
and ``run`` give its place, ``doc_ids`` and ``lengths`` list its documents,
``n_ids`` is the number of their ids, and ``data`` holds the coded blocks.  Most
runs are one block; a very long document is cut into several, so that coding it
takes no more memory.  Spark's commit protocol writes the files, so a task that is
run again leaves no second copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from workpulse.llm import range_coder

#: Ids in a block, about: a run of documents ends when it has as many, and a longer one is cut evenly.
BLOCK_IDS = 1 << 21
#: Words whose ids a worker remembers; when there are more, it forgets the half that was not used lately.
REMEMBERED = 400_000
RUNS = "part int, run int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, data array<binary>"
SEPARATOR = "|"
CLOSING = ".,;:!?"


class WordEncoder:
    """Encodes texts with a tokenizer that treats words between ASCII white space alone, remembering words.

    Most words of a corpus come again and again.  New words are encoded many at
    a time, in one text.  Where the tokenizer marks the last id of a run of
    letters, that mark tells words of letters apart, and where it gives closing
    signs an id of their own, that id ends words such as ``end.``.  Other words
    need a separator between them; those that hold it are encoded alone.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.separator, = self.ids([SEPARATOR])[0]
        self.ends = np.zeros(1 << 16, bool)
        if mark := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(mark)]] = True
        self.closing = np.zeros(1 << 16, bool)
        self.closing[[ids[0] for ids in self.ids(list(CLOSING)) if len(ids) == 1]] = True

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def remember(self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        flat = ids.tobytes()
        self.known.update(zip(words, [flat[a:b] for a, b in zip((2 * starts).tolist(), (2 * ends).tolist())], strict=True))

    def learn(self, words: list[str]) -> None:
        letters, closed, rest = [], [], []
        for word in words:
            if word.isalpha():
                letters.append(word)
            elif word[-1] in CLOSING and word[:-1].isalpha():
                closed.append(word)
            elif SEPARATOR not in word:
                rest.append(word)
        # A run of letters has one end at least, a closing sign one at most: with as many ends as words, each has its own.
        for group, last in ((letters, self.ends), (closed, self.closing)):
            for at in range(0, len(group), 1000):
                some = group[at:at + 1000]
                ids = np.array(self.ids([" ".join(some)])[0], "<u2")
                ends = np.flatnonzero(last[ids]) + 1
                if len(ends) == len(some):
                    self.remember([w.encode() for w in some], ids, np.append(0, ends[:-1]), ends)
                else:
                    rest += some
        for at in range(0, len(rest), 1000):
            some = rest[at:at + 1000]
            ids = np.array(self.ids([f" {SEPARATOR} ".join(some)])[0], "<u2")
            ends = np.append(np.flatnonzero(ids == self.separator), len(ids))
            self.remember([w.encode() for w in some], ids, np.append(0, ends[:-1] + 1), ends)
        alone = [w for w in words if SEPARATOR in w]
        for word, ids in zip(alone, self.ids(alone)):
            self.known[word.encode()] = np.array(ids, "<u2").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text its ids as little-endian 16-bit integers; null counts as empty."""
        if len(self.known) > REMEMBERED // 2:
            self.older, self.known = self.known, {}
        split = [(t or "").encode().split() for t in texts]
        new = set().union(*split) - self.known.keys()
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        if new := new - again:
            self.learn([w.decode() for w in new])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder of this tokenizer, kept from task to task."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def run_writer(tokenizer_json: str, end_id: int, id_limit: int, block_ids: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u2").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, run = word_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u2")
            blocks = np.array_split(ids, max(1, round(len(ids) / block_ids)))
            row = {"part": part, "run": run, "doc_ids": list(doc_ids), "lengths": [len(t) // 2 for t in texts],
                   "n_ids": len(ids), "data": [range_coder.encode(b, id_limit) for b in blocks]}
            doc_ids.clear()
            texts.clear()
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("run", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("data", pa.list_(pa.binary()))]))

        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    held += len(texts[-1]) // 2
                    if held >= block_ids:
                        yield closed()
                        run, held = run + 1, 0
        if doc_ids:
            yield closed()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Write all texts of ``docs`` as token ids to the new folder ``path``, in ascending order of doc_id.

    Null texts count as empty; every document ends with ``end_id``.  Rows
    without a doc_id come first, repeated rows stay.  The tokenizer must treat
    words between white space alone and have at most 65,536 ids; its file is
    read here and sent along, so executors need no copy.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    id_limit = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(run_writer(tokenizer_json, end_id, id_limit, block_ids), RUNS).write.parquet(path)


def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode runs into one row per document, with its ids as little-endian unsigned 32-bit integers."""
    for batch in batches:
        for at in range(batch.num_rows):
            row, = batch.slice(at, 1).to_pylist()
            ids = np.concatenate([range_coder.decode(b) for b in row["data"]]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts + row["first"], pa.int64()),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set: doc_id, start (ids of all documents before it), ids (binary).

    Runs get their place while they are still coded, so that only coded bytes are ever exchanged.
    """
    runs = spark.read.schema(RUNS).parquet(path)
    sizes = runs.select("part", "run", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_ids").over(W.partitionBy("part").orderBy("run")) - F.col("n_ids")
    starts = sizes.withColumn("inside", inside).join(before, "part").select("part", "run", (F.col("before") + F.col("inside")).alias("first"))
    placed = runs.join(starts, ["part", "run"]).select("first", "doc_ids", "lengths", "data")
    return placed.mapInArrow(read_documents, "doc_id bigint, start bigint, ids binary")
