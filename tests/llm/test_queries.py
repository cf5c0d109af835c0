"""The corpus queries over the test tables, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
import tokenizers

from tests.llm.test_mixing import filled
from tests.llm.test_near_duplicates import plain_fingerprint, smallest_reachable
from tests.llm.test_repeated_passages import plain as without_repeats
from tests.llm.test_text_filters import plain_hits, plain_spans
from workpulse.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, small_dir, odd_dir):
    return {"sf0.001": small_dir, "odd": odd_dir}[request.param]


@pytest.fixture(scope="module")
def documents(folder) -> dict[int, tuple[str | None, str | None, str | None]]:
    rows = duckdb.sql(f"SELECT doc_id, text, source, lang FROM '{folder}/documents.parquet'").fetchall()
    return {doc_id: rest for doc_id, *rest in rows}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def rows_of(found, documents) -> dict:
    rows = found.collect()
    assert len(rows) == len(documents)
    return {r.doc_id: r for r in rows}


def test_source_mix(spark, folder, documents):
    found = rows_of(queries.source_mix(spark, folder), documents)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, (t, _, _) in documents.items()}
    sources, taken = Counter(), Counter()
    for i, (_, source, _) in documents.items():
        sources[source] += size[i]
        taken[source] += found[i].taken
        assert found[i].size == size[i] and 0 <= found[i].taken <= 2 * size[i]
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    targets = filled(sources, {s: (5, 2, 1)[at % 3] for at, s in enumerate(order)}, 1.5, 2.0)
    for i, (_, source, _) in documents.items():
        assert found[i].source_size == sources[source] and found[i].target == pytest.approx(targets[source])
    longest = max(size.values())
    assert all(abs(taken[s] - targets[s]) <= max(longest, 0.25 * targets[s]) for s in sources)


def test_page_verdicts(spark, folder):
    pages = duckdb.sql(f"SELECT page_id, url FROM '{folder}/pages.parquet'").fetchall()
    want = Counter()
    for page_id, url in pages:
        at = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), at[1]), at[2]) if at else ("", "")
        fits = [r for r in queries.URL_RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        want[page_id, host, path, rule, queries.URL_RULES.get(rule)] += 1
    found = queries.page_verdicts(spark, folder).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in found) == want
    assert {r.verdict for r in found} <= {"allow", "block"}


def test_personal_data_spans(spark, folder, documents):
    for i, r in rows_of(queries.personal_data_spans(spark, folder), documents).items():
        base = plain_spans(documents[i][0] or "")
        kinds = Counter(s.split(":")[0] for s in base)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == sha(",".join(base)) and r.spans.startswith(",".join(base))


def test_token_file_round_trip(spark, folder, documents, tokenizer_path):
    found, start = rows_of(queries.token_file_round_trip(spark, folder), documents), 0
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    for i in sorted(documents):
        ids = tokenizer.encode(documents[i][0] or "", add_special_tokens=False).ids + [1]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_even_shards(spark, folder, documents):
    slots, sizes = defaultdict(list), Counter()
    for i, r in rows_of(queries.even_shards(spark, folder), documents).items():
        data = (documents[i][0] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(len((t or "").encode()) for t, _, _ in documents.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 16 * 1.06 + longest


def test_languages(spark, folder, documents):
    learned = {lang for i, (_, _, lang) in documents.items() if lang and zlib.crc32(str(i).encode()) % 4 != 2}
    for i, r in rows_of(queries.languages(spark, folder), documents).items():
        text = documents[i][0] or ""
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert r.lang_pred in learned if any(map(str.isalpha, text)) else r.lang_pred == "und"


def test_benchmark_hits(spark, folder, documents):
    items = dict(duckdb.sql(f"SELECT item_id::VARCHAR, text FROM '{folder}/benchmark.parquet' WHERE item_id IS NOT NULL").fetchall())
    found = rows_of(queries.benchmark_hits(spark, folder), documents)
    for i in random.Random(0).sample(sorted(documents), 25):
        n_words, n_hit, names = plain_hits(documents[i][0], items)
        assert tuple(found[i]) == (i, n_words, n_hit, len(names), sha(",".join(names)), n_hit > 0)


def test_simhash_groups(spark, folder, documents):
    bits = {i: plain_fingerprint(t) for i, (t, _, _) in documents.items()}
    root = smallest_reachable(sorted(set(bits.values())), 2)
    group = {}
    for i in sorted(documents):
        group.setdefault(root[bits[i]], i)
    found = rows_of(queries.simhash_groups(spark, folder), documents)
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, f"{b:016x}", group[root[b]]) for i, b in bits.items()}


def test_text_without_repeats(spark, folder, documents):
    want = without_repeats({i: t for i, (t, _, _) in documents.items()})
    found = rows_of(queries.text_without_repeats(spark, folder), documents)
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, *counts, sha(kept)) for i, (*counts, kept) in want.items()}
