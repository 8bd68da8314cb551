"""Text folding for loose comparison of descriptions and names, on the JVM side."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decomposition_table() -> tuple[str, str]:
    """Latin letters with diacritics mapped to their base letter, then the combining marks (deleted).

    Built from Unicode canonical decomposition (NFD) over the Latin-1
    Supplement, Latin Extended-A/B and Latin Extended Additional blocks.
    """
    src, dst = [], []
    for cp in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    marks = [chr(cp) for cp in range(0x300, 0x370)]
    return "".join(src) + "".join(marks), "".join(dst)


_FROM, _TO = _decomposition_table()


def strip_accents(c: Column | str) -> Column:
    """Letters with diacritics replaced by their base letter; combining marks removed."""
    return F.translate(F.col(c) if isinstance(c, str) else c, _FROM, _TO)


def fold_text(c: Column | str) -> Column:
    """Accents removed, upper-cased, every white-space character removed."""
    return F.regexp_replace(strip_accents(F.upper(strip_accents(c))), r"(?U)\s+", "")


def fold_text_python(s: str | None) -> str | None:
    """The same folding in plain Python (full NFD), for checking ``fold_text``."""
    if s is None:
        return None
    base = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
    return "".join(base.upper().split())
