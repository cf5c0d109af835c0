"""Header name normalisation: PascalCase and messy headers to snake_case."""

from __future__ import annotations

import re

BYTE_ORDER_MARK = "\ufeff"
#: A word: capitals followed by small letters and digits, either part may be missing.
WORD = re.compile(r"[A-Z]+[a-z0-9]*|[a-z0-9]+")


def snake_case(name: str) -> str:
    """The words of a header name in lower case, joined by underscores.

    ``Over18`` -> ``over18``, ``YearsWithCurrManager`` -> ``years_with_curr_manager``,
    ``HRCode`` -> ``hrcode``.  Anything but ASCII letters and digits separates
    words; byte-order marks are ignored.
    """
    return "_".join(WORD.findall(name.replace(BYTE_ORDER_MARK, ""))).lower()


def snake_case_all(names: list[str] | tuple[str, ...]) -> list[str]:
    """Normalise a list of names, failing when two of them end up equal."""
    out = [snake_case(n) for n in names]
    seen: dict[str, str] = {}
    clashes = []
    for original, new in zip(names, out):
        if new in seen:
            clashes.append(f"{seen[new]!r} and {original!r} both become {new!r}")
        else:
            seen[new] = original
    if clashes:
        raise ValueError("column names collide after normalisation: " + "; ".join(clashes))
    return out
