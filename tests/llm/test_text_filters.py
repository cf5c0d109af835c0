"""Language identification, benchmark decontamination, personal data and the URL filter."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from workpulse.llm import decontamination, language_id, link_trust, personal_candidates, personal_data

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_languages_of_unseen_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("text is not null and lang is not null")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.predictor(docs.where(~unseen))
    rows = docs.where(unseen & F.col("text").rlike(r"\p{L}")).select("lang", found.alias("found")).collect()
    assert len(rows) > 20
    assert sum(r.lang == r.found.lang for r in rows) / len(rows) > 0.95


def test_language_of_odd_rows(odd_docs, no_docs):
    kept = language_id.keep_identified(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 1, 2, 7, 8, 9, 10]
    unlabelled = language_id.keep_identified(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert sorted(r.doc_id for r in unlabelled.collect() if r.doc_id) == [1, 1, 2, 7, 8, 9, 10]
    found = odd_docs.select(language_id.predictor(no_docs).alias("found"))
    assert {(r.found.lang, r.found.score) for r in found.collect()} == {("und", 0.0)}
    assert language_id.keep_identified(no_docs).count() == 0


def test_chosen_languages_and_unlisted_ones(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    english = language_id.keep_identified(docs, languages=["en"])
    assert {r.lang for r in english.select("lang").distinct().collect()} <= {"en", None} and english.count() > 20
    assert language_id.keep_identified(docs, least_score=1.1).count() == 0
    model = language_id.train([(f"x{i}", f"{chr(97 + i) * 5} {chr(98 + i) * 4} " * 9) for i in range(4)] + [("en", "the words of a text")])
    assert set(model.languages) == {"germanic", language_id.OTHER}
    assert model.predict("aaaaa bbbb aaaaa")[0] == "x0" and model.predict("ddddd eeee")[0] == "x3"


def plain_hits(text: str | None, items: dict[str, str | None]) -> tuple[int, int, list[str]]:
    words = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, names = words(text), set(), set()
    for name, item in items.items():
        item = words(item)
        n = min(10, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if n and tuple(doc[i:i + n]) in windows:
                hit.update(range(i, i + n))
                names.add(name)
    return len(doc), len(hit), sorted(names)


def test_benchmark_hits_against_plain_search(spark):
    draw = random.Random(3)
    text = lambda n: "".join(draw.choice(["a", "B", "c1", "É", "d"]) + draw.choice([" ", ", ", "_", "\n"]) for _ in range(n))
    items = {f"i{n}": text(draw.choice([1, 4, 9, 10, 11, 25])) for n in range(12)} | {"empty": "", "signs": "?!", "null": None}
    texts = {i: text(draw.randrange(60)) + (items[f"i{i % 12}"] if i % 2 else "") + text(5) for i in range(80)} | {90: None, 91: "", 92: "É"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    expected = {i: plain_hits(t, items) for i, t in texts.items()}
    found = decontamination.contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    in_blocks = decontamination.find_items(docs, benchmark, block_bytes=60).select(
        "doc_id", "_found.n_words", decontamination.hit_words().alias("n_hit"), "_found.items").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in in_blocks} == expected


def test_contaminated_documents_go(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([("x", "Seven SMALL birds, sing near green river banks today"), (None, "word"), ("n", None)],
                                      "item_id string, text string")
    kept = decontamination.drop_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [3, 4, 5, 6, 7, 10]
    assert decontamination.drop_contaminated(no_docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(odd_docs, benchmark.where("false")).count() == odd_docs.count()


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text: str) -> list[str]:
    digits = lambda m: [int(c) for c in m[0] if c.isdigit()]
    luhn = lambda d: sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(reversed(d))) % 10 == 0
    found = [("email", m) for m in EMAIL.finditer(text)]
    found += [("ip", m) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", m) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, m in found]


def test_exact_personal_data_against_plain_patterns():
    draw = random.Random(9)
    pieces = ["a@b.c", "x.y%+@", "@", ".", "-", " ", "1.2.3.4", "256.1.1.1", "0255.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (555) 010-9999", "+", "5", "é", "a", "\n", "..", "user@host-1.example.org"]
    for _ in range(3000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(12)))
        spans = [f"{kind}:{a}:{b}" for kind, found in zip(personal_data.KINDS, personal_data.exact_spans(text)) for a, b in found]
        assert spans == plain_spans(text), text


def test_credentials_are_added(spark, odd_docs, no_docs):
    # The credentials are made up for the test.
    texts = [f'some words token = "{i:040x}" and more words' for i in range(7, 4000, 190)] + [f"room 2{i:05d} and a1b2c3{i} words" for i in range(60)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.added} == {i for i, t in enumerate(texts) if "token" in t}
    assert next(r.added for r in found if r.doc_id == 0) == [f"secret:{texts[0].index('0')}:{texts[0].index('0') + 40}"]
    assert personal_data.find_personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_added_spans_are_in_order_and_outside_exact_ones():
    # The credentials and addresses are made up for the test.
    text = 'code a1b2c3d4e5 then token = "x-y-z-1234" then f6g7h8i9j0 by a.1b2c3d4@example.org and 4111 1111 1111 1111'
    taken = sum(personal_data.exact_spans(text), [])
    found = personal_candidates.candidates(text, taken)
    assert [text[a:b] for a, b, _ in found] == ["a1b2c3d4e5", "x-y-z-1234", "f6g7h8i9j0"]
    everything = personal_candidates.candidates(text * 50, [(a + i * len(text), b + i * len(text)) for i in reversed(range(50)) for a, b in taken])
    assert len(everything) == 150 and everything == sorted(everything)


def test_names_follow_the_gazetteer(spark):
    # The names are made up for the test.
    docs = spark.createDataFrame([(i, f"then we saw {name} and went on") for i, name in enumerate(["Zorblat Quimby"] * 9 + ["Quimby Zorblat"] * 9)],
                                 "doc_id long, text string")
    found = personal_data.find_personal_data(docs, given_names={"Zorblat"})
    assert {r.doc_id for r in found.collect() if r.added} == set(range(9))
    assert not any(r.added for r in personal_data.find_personal_data(docs).collect())


def test_personal_data_without_exact_rules(spark):
    # All persons, numbers, addresses and credentials are made up for the test.
    found = {"local_phone": ["(555) 010-9999", "555-010-9999", "020 7946 0958", "01 23 45 67 89"], "id_number": ["078-05-1120"],
             "name": ["Mary Smith", "José García", "Anna von Berg", "John Q. Public"],
             "address": ["12 Main Street", "Hauptstraße 5", "7 rue de la Paix", "Calle Mayor 18"]}
    cases = [(f"then we saw {value} and went on", f"{kind}:12:{12 + len(value)}") for kind, values in found.items() for value in values]
    cases += [('the password = "correcthorse" is old', "secret:16:28"), ("password: Sw!rdfish-x\n", "secret:10:21")]
    cases += [(text, None) for text in ("on 2024-01-05 it was", "from 1999-2003 in", "the Apache License, Version 2.0.", "see New York and Los Angeles",
                                        "Orre Orre Orre Orre Orre", "on 5 January 2020 we", "in Chapter 5 of", "a password: please enter one", "it is 12 34 56")] * 20
    rows = personal_data.find_personal_data(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")).collect()
    assert {cases[r.doc_id]: r.added for r in rows} == {case: [case[1]] if case[1] else [] for case in cases}


def test_spread_against_plain_steps(spark):
    draw = random.Random(4)
    hosts = [f"h{i}.org" for i in range(12)] + ["good.com", "fine.com", "bad.net"]
    links = {h: {draw.choice(hosts) for _ in range(3)} - {h} for h in hosts}
    pages = [(i, f"http://{h}/es/", "".join(f'<a href="http://{t}/">' for t in links[h])) for i, h in enumerate(hosts)]
    pages += [(100 + i, "http://fine.com/more", None) for i in range(6)]
    blocked = {}
    seeds = {"allow": {"good.com": 1 / 8, "fine.com": 7 / 8}, "block": {"bad.net": 1.0}}
    back = {h: {s for s in hosts if h in links[s]} for h in hosts}
    for kind, along in (("allow", links), ("block", back)):
        mass = seeds[kind]
        for _ in range(8):
            mass = {h: 0.15 * seeds[kind].get(h, 0) + 0.85 * sum(mass.get(s, 0) / len(along[s]) for s in hosts if h in along[s]) for h in hosts}
        for h in hosts:
            blocked[h] = blocked.get(h, 0) + (mass[h] if kind == "block" else -mass[h])
    rows = link_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).where("rule is null").collect()
    assert {r.host: r.verdict for r in rows} == {h: "block" if blocked[h] > 0 else "allow" for h in hosts[:12]}
    assert len({r.verdict for r in rows}) == 2


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_and_links(spark):
    link = lambda *hosts: "".join(f'<a class="x" HREF="https://{h}/page">' for h in hosts)
    pages = [(1, "http://Good.com/a?q", link("friend.org")), (2, "http://bad.net/es/x", link()), (3, "http://farm.org/", link("BAD.net", "bad.net")),
             (4, "http://friend.org", link()), (5, "x://www.example.com/en/1", None), (6, "x://a.example.com/en/1", None), (7, "http://notexample.com/en/", None),
             (8, None, None), (9, "no address", None), (10, "http://alone.org/#://b.com/", None), (11, "http://farm.org/other", None),
             (12, "http://short.org/", '<a href="//bad.net/page">')]
    rows = link_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("bad.net", "/es/x", "net/es/", "block"), 3: ("farm.org", "/", None, "block"),
        4: ("friend.org", "", None, "allow"), 5: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        6: ("a.example.com", "/en/1", "example.com/en/", "block"), 7: ("notexample.com", "/en/", "com/", "allow"), 8: ("", "", None, "allow"),
        9: ("", "", None, "allow"), 10: ("alone.org", "/", None, "allow"), 11: ("farm.org", "/other", None, "block"),
        12: ("short.org", "/", None, "block")}
    assert link_trust.judge(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
