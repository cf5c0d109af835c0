"""Personal data in texts: exact patterns, and what has none by weak supervision.

E-mail and IP addresses, card and international phone numbers have exact rules.
Credentials, national phone and identity numbers, names and street addresses
have none, so whatever looks a little like them becomes a candidate.  Its form,
a gazetteer and the context vote on each candidate.  For every kind,
expectation-maximisation estimates how reliable each voter is from how often
they agree over the whole corpus, and its probabilities train the final
classifier, which also sees the candidate's length and a trait of its kind.

A candidate is reduced to a small code of votes and traits.  Only the counts of
these codes, a thousand or so at most, reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.llm import personal_candidates
from workpulse.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def emails(text: str) -> list[Span]:
    """From each ``@`` outwards, so that a long run of letters costs one look."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, free := domain.end()))
        at = text.find("@", max(free, at + 1))
    return found


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def exact_spans(text: str) -> list[list[Span]]:
    """Leftmost non-overlapping matches of each kind in :data:`KINDS`; those that fail their check are dropped."""
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part[-3:] if part.lstrip("0") else "0") <= 255
    ips = [m.span() for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
    cards = [m.span() for m in CARD.finditer(text) if 13 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    phones = [m.span() for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return [emails(text), ips, cards, phones]


def decoded(codes: np.ndarray) -> np.ndarray:
    """The five base 3 digits of each code, one row each."""
    return codes[:, None] // 3 ** np.arange(4, -1, -1) % 3


#: What is believed of any kind before looking: its share among candidates, and the answers (no, abstain, yes) of a voter.
BELIEFS = ((0.25, (0.15, 0.3, 0.55)), (0.75, (0.45, 0.4, 0.15)))


def probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation over two classes and independent voters.

    :data:`BELIEFS` weigh as much as the data.  Without them, voters that nearly always
    abstain would leave the decision to a single one.
    """
    likely = 1 / (1 + np.exp(3 - 2 * (votes.astype(float) - 1).sum(1)))
    for _ in range(rounds):
        joint = []
        for belongs, (believed, answers) in zip((likely, 1 - likely), BELIEFS):
            weight = counts * belongs
            share = np.full(len(votes), (weight.sum() / counts.sum() + believed) / 2)
            for voter, answer in product(range(votes.shape[1]), range(3)):
                same = votes[:, voter] == answer
                share[same] *= (weight[same].sum() + (weight.sum() + 1) * answers[answer]) / (2 * weight.sum() + 1)
            joint.append(share)
        likely = joint[0] / (joint[0] + joint[1])
    return likely


def accepted_codes(counts: dict[int, int], threshold: float = 0.5) -> list[int]:
    """Train the final classifier of one kind on the estimated probabilities of its codes and return those it accepts."""
    if not counts:
        return []
    codes, number = np.array(sorted(counts)), np.array([counts[c] for c in sorted(counts)], float)
    digits = decoded(codes)
    aim = probabilities(digits[:, :3], number)
    traits = np.concatenate([np.ones((len(codes), 1)), *(digits == v for v in range(3))], 1).astype(float)
    weights, share = np.zeros(traits.shape[1]), np.sqrt(number) / np.sqrt(number).sum()
    for _ in range(4000):
        guess = 1 / (1 + np.exp(-traits @ weights))
        weights -= 1.0 * (traits.T @ (share * (guess - aim)) + 1e-4 * weights)
    return codes[traits @ weights > np.log(threshold / (1 - threshold))].tolist()


def find_personal_data(docs: DataFrame, given_names: Collection[str] = personal_candidates.GIVEN) -> DataFrame:
    """Per document: doc_id, ``exact`` (spans ``kind:start:end`` by kind, then start) and ``added`` (the same
    for :data:`personal_candidates.KINDS`).

    Positions are code points, the end is exclusive.  Null texts count as empty,
    an empty table gives an empty one.  ``given_names`` is the gazetteer that
    votes on names; a list for the languages of the corpus finds more of them.
    """
    @F.pandas_udf("exact array<string>, maybe array<struct<span: string, code: int>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            by_kind = exact_spans(text or "")
            rows.append(([f"{kind}:{a}:{b}" for kind, spans in zip(KINDS, by_kind) for a, b in spans],
                         [{"span": f"{personal_candidates.KINDS[c // personal_candidates.CODES]}:{a}:{b}", "code": c}
                          for a, b, c in personal_candidates.candidates(text or "", sum(by_kind, []), given_names)]))
        return pd.DataFrame(rows, columns=["exact", "maybe"])

    found = stored(docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*"), "personal-data")
    counts = found.select(F.explode("maybe.code").alias("code")).groupBy("code").count().collect()
    by_kind = [{r.code: r["count"] for r in counts if r.code // personal_candidates.CODES == kind}
               for kind in range(len(personal_candidates.KINDS))]
    accepted = F.array(*[F.lit(c) for codes in by_kind for c in accepted_codes(codes)]).cast("array<int>")
    sure = F.filter("maybe", lambda m: F.array_contains(accepted, m["code"]))
    return found.select("doc_id", "exact", F.transform(sure, lambda m: m["span"]).alias("added"))
