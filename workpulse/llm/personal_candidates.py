"""Candidates for personal data without an exact rule, with the votes on each.

Three voters look at every candidate: its form, a gazetteer (of what names a
credential, of number ranges, given names or kinds of streets) and the words
around it.  They answer 0 for no, 1 to abstain and 2 for yes.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Collection, Iterator

#: Each has its own voters and classifier.
KINDS = ("secret", "local_phone", "id_number", "name", "address")
CODES = 3 ** 5
AROUND = 24

WORD_WITH_DIGIT = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+")
CREDENTIAL = r"(?:password|passwd|pwd|passphrase|token|secret|api_?key|access_?key|credential)"
NAMES_CREDENTIAL = re.compile(f"(?i){CREDENTIAL}")
ASSIGNED = re.compile(r"[=:]\s{0,2}[\"']?\Z")
ASSIGNMENT = re.compile(r"([=:])\s{0,2}([\"']?)")
NAMED = re.compile(rf"(?i){CREDENTIAL}\w{{0,20}}[\"']?\s{{0,2}}\Z")
VALUE = re.compile(r"[^\s\"'<>]{6,}")
PROSE = re.compile(r" \w")

GROUPED = re.compile(r"(?<![\w+.,:/(-])(?<![0-9)] )(?:(?:1[ .-])?\([0-9]{2,5}\)[ -]?[0-9]{2,5}|[0-9]{1,5}[ .-][0-9]{2,5}|[0-9]{9,11})"
                     r"(?:[ .-][0-9]{2,5}){0,4}+(?![\w/-]|[ .,:][0-9])")
DATES = ((4, 2, 2), (2, 2, 4), (1, 2, 4))
CALLS = re.compile(r"(?i)\b(?:phone|tele[fp]|tel\b|t[eé]l\b|call|fax|mobile|m[oó]vil|cell|handy|rufnummer|whatsapp)")
IDENTIFIES = re.compile(r"(?i)\b(?:ssn|social|security|identity|passport|tax|id\b|insurance)")

UPPER, LOWER = "A-ZÀ-ÖØ-Þ", "a-zß-öø-ÿ"
CAPITALISED = f"[{UPPER}](?:['’-]?[{UPPER}]?[{LOWER}]){{1,30}}+"
SMALL = "(?:de|du|des|del|la|las|le|los|van|von|der|den)"
NAME = re.compile(rf"(?<![\w'’-]){CAPITALISED}(?:(?: {SMALL}){{0,2}} {CAPITALISED}| [{UPPER}]\.(?= [{UPPER}])){{1,5}}+(?!\w)")
GIVEN = frozenset("""
    Aaron Adam Ahmed Alan Alejandro Alex Alexander Alice Amanda Amy Ana Andrea Andreas Andrew Angela Ann Anna Anne Anthony Antoine Antonio
    Barbara Benjamin Bernd Brian Camille Carlos Carmen Carol Catherine Charles Charlotte Chloé Christian Christine Christopher Claire Claudia
    Daniel David Deborah Diego Dieter Donald Donna Edward Elena Elizabeth Emily Emma Eric Fatima Felix Fernando Francisco Frank François
    George Hans Heike Helen Hélène Henry Isabel Isabelle Jack Jacques James Jane Javier Jean Jennifer Jessica Jim Joan Johannes John Jonas
    Jorge José Joseph Juan Julia Julie Jürgen Karen Karin Katharina Kevin Klaus Laura Léa Linda Lisa Louis Lucas Lucía Luis Manuel Marc
    Margaret María Maria Marie Mark Markus Martin Martina Mary Matthew Michael Michel Miguel Mohammed Monika Nancy Nicolas Nicole Olivia
    Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Rafael Richard Robert Ruth Sabine Samuel Sandra Sara Sarah Scott
    Sergio Sofia Sophie Stefan Stephen Steven Susan Susanne Thomas Timothy Ursula Uwe Walter Werner William Wolfgang Yusuf""".split())
TITLE = re.compile(r"(?i)(?:\b(?:mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|señora?|dear|name is|named|signed|my name)[.:]?|\bname:) \Z")
TITLES = frozenset("Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora Dear".split())

STREET = ("Street St Avenue Ave Road Rd Lane Ln Drive Boulevard Blvd Court Way Square Place Terrace Calle Avenida Plaza Paseo "
          "Rue Chemin Allée Quai").split()
STREETS = re.compile(rf"(?i)\b(?:{'|'.join(STREET)})\b|(?:stra(?:ß|ss)e|str|weg|gasse|platz|allee)\b")
NO_NAMES = frozenset([*STREET, *"""
    The This That These And For From With New North South East West Saint University College School Company License Version Chapter Figure
    Table Section Page Part Windows January February March April May June July August September October November December Januar Februar März
    Mai Juni Juli Oktober Dezember Monday Tuesday Wednesday Thursday Friday Saturday Sunday""".split()])
ADDRESS = re.compile(rf"(?<![\w.,'’-])(?:[0-9]{{1,5}}[A-Za-z]?,? (?:(?:rue|avenue|boulevard|place|chemin|allée|quai) )?(?:{SMALL} ){{0,2}}{CAPITALISED}"
                     rf"(?: {CAPITALISED}){{0,3}}+|{CAPITALISED}(?:(?: {SMALL}){{0,2}} {CAPITALISED}){{0,3}}+\.?,? [0-9]{{1,5}}[a-z]?)(?!\w|[.,-][0-9])")
LIVES = re.compile(r"(?i)(?:\baddress|\badresse|\banschrift|\bdirecci[oó]n|\bdomicilio|\blives? (?:at|in)|\bliving at|\bwohn|\bhabite)")
TOWN = re.compile(rf",? (?:[0-9]{{4,5}} )?[{UPPER}][{LOWER}]+")

Candidate = tuple[int, int, int, int, int, int, int]


def secrets(text: str) -> Iterator[Candidate]:
    """Values given to something named like a credential, and other words of six or more characters with a digit."""
    free = []
    for m in ASSIGNMENT.finditer(text):
        if not NAMED.search(text[max(0, m.start() - 2 * AROUND):m.start()]) or not (given := VALUE.match(text, m.end())):
            continue
        start, value = m.end(), given[0].rstrip(".,;:!?)]}&#")
        if len(value) < 6 or value.isascii() and value.isalnum() and not value.isalpha():
            continue  # the words with a digit below
        plain = value.isalpha() and value[1:].islower()
        prose = plain and m[1] == ":" and not m[2] and PROSE.match(text, given.end())
        free.append((start, start + len(value)))
        yield *free[-1], 0 if plain else 2 if len(value) >= 12 else 1, 2, 1 if prose else 2, min(2, len(value) // 12), 2
    at = 0
    for m in WORD_WITH_DIGIT.finditer(text):
        start, end = m.span()
        while at < len(free) and free[at][1] <= start:
            at += 1
        if end - start < 6 or at < len(free) and free[at][0] < end:
            continue
        word, left = m[0], text[max(0, start - AROUND):start]
        mixed = not word.isdigit()
        yield (start, end, 2 if mixed and len(word) >= 12 else 1 if mixed else 0, 2 if NAMES_CREDENTIAL.search(left) else 0,
               2 if ASSIGNED.search(left) else 0 if left[-1:].isspace() else 1, min(2, (end - start) // 12), int(mixed))


def numbers(text: str, identity: bool) -> Iterator[Candidate]:
    """Telephone numbers without a country code, or identity numbers such as 3-2-4 digits."""
    for m in GROUPED.finditer(text):
        groups = re.findall("[0-9]+", m[0])
        sizes, digits, left = tuple(map(len, groups)), "".join(groups), text[max(0, m.start() - AROUND):m.start()]
        if (sizes == (3, 2, 4)) != identity or not 7 <= len(digits) <= 11:
            continue
        if identity:
            valid = groups[0] not in ("000", "666") and groups[0] < "900" and groups[1] != "00" and groups[2] != "0000"
            votes = 2 if m[0].count("-") == 2 else 1, 2 if valid else 0, 2 if IDENTIFIES.search(left) else 1
        else:
            usual = "(" in m[0] or sizes[-2:] in ((3, 4), (4, 4)) or sizes == (2,) * 5
            national = len(digits) == 10 and digits[0] > "1" or len(digits) >= 9 and digits[0] == "0" or len(digits) == 11 and digits[0] == "1"
            votes = 0 if sizes in DATES else 2 if usual else 1, 2 if national else 1, 2 if CALLS.search(left) else 1
        yield *m.span(), *votes, min(2, len(groups) - 1), int("(" in m[0])


def names(text: str, given: Collection[str]) -> Iterator[Candidate]:
    """Capitalised words in a row, from the first of the ``given`` names or what follows a title."""
    for m in NAME.finditer(text):
        words = m[0].split(" ")
        first = next((i for i, w in enumerate(words[:-1]) if w in given or i and words[i - 1] in TITLES), 0)
        start, words = m.start() + sum(len(w) + 1 for w in words[:first]), words[first:]
        likely = len(words) <= 5 and len(set(words)) == len(words) and NO_NAMES.isdisjoint(words)
        context = 2 if TITLE.search(text[max(0, start - AROUND):start]) else 1
        yield start, m.end(), 2 if likely else 0, 2 if words[0] in given else 1, context, min(2, len(words) - 2), int("." in m[0])


def addresses(text: str) -> Iterator[Candidate]:
    """A house number before or after capitalised words."""
    for m in ADDRESS.finditer(text):
        street = STREETS.search(m[0])
        likely = street or NO_NAMES.isdisjoint(re.findall(r"\w+", m[0]))
        context = 2 if LIVES.search(text[max(0, m.start() - AROUND):m.start()]) or street and TOWN.match(text, m.end()) else 1
        yield *m.span(), 2 if likely else 0, 2 if street else 0, context, min(2, m[0].count(" ") - 1), int(m[0][0].isdigit())


def disjoint(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the union of ``spans``, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def candidates(text: str, taken: list[tuple[int, int]], given: Collection[str] = GIVEN) -> list[tuple[int, int, int]]:
    """(start, end, code) of all candidates outside the spans ``taken``, by kind, then start.

    The code has the number of the kind and five base 3 digits: the votes of
    form, gazetteer and context, a class of length and a trait of the kind.
    """
    found = []
    starts, ends = disjoint(taken)
    for kind, some in enumerate((secrets(text), numbers(text, False), numbers(text, True), names(text, given), addresses(text))):
        for start, end, *digits in sorted(some):
            after = bisect_right(ends, start)  # the first taken run that ends behind the candidate's start
            if after == len(starts) or end <= starts[after]:
                code = kind
                for digit in digits:
                    code = code * 3 + digit
                found.append((start, end, code))
    return found
