"""Snake-case column names the way the catalogue cleaning expects."""

from __future__ import annotations

import re


def snake_case(name: str) -> str:
    """Lower snake case: split camelCase, spell out % and #, prefix a leading digit."""
    s = name.replace("%", "_percent_").replace("#", "_number_")
    s = re.sub(r"([a-z])([A-Z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    if not s:
        s = "x"
    if s[0].isdigit():
        s = "x" + s
    return s


def clean_names(names: list[str]) -> list[str]:
    """Snake-case every name; a repeated result gets the first free one of _2, _3, ... in column order."""
    out: list[str] = []
    for n in names:
        base = name = snake_case(n)
        k = 1
        while name in out:
            k += 1
            name = f"{base}_{k}"
        out.append(name)
    return out


def changed_names(names: list[str]) -> list[tuple[str, str]]:
    """(old, new) for the names that cleaning changes, in column order."""
    return [(o, n) for o, n in zip(names, clean_names(names)) if o != n]
