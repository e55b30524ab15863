"""Text column expressions: white-space cleaning, accent folding and slugs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Java regular expressions only treat no-break and other
Unicode spaces as white space under the `(?U)` flag, which every pattern
here sets.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ELLIPSIS = "…"
SCRAPER_MAX_LEN = 120


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding Unicode white space (the ends only)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c) -> Column:
    """Turn every run of Unicode white space into one space, then trim."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def scraper_text(c, max_len: int | None = SCRAPER_MAX_LEN) -> Column:
    """Scraper form: collapse white space; cut long text and mark it with an ellipsis; '' becomes null."""
    t = collapse_ws(c)
    if max_len is not None:
        t = F.when(
            F.length(t) > max_len,
            F.concat(F.rtrim(F.substring(t, 1, max_len)), F.lit(ELLIPSIS)),
        ).otherwise(t)
    return F.when(t == "", F.lit(None)).otherwise(t)


def cleaner_text(c) -> Column:
    """Cleaner form: null becomes '', then collapse white space and trim."""
    return collapse_ws(F.coalesce(_col(c), F.lit("")))


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Letters composed with marks, of all scripts, mapped to their base letter.

    Derived from the Unicode decomposition data, so the `translate` below folds
    composed accents without any Python on executors.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x10000):
        letter = chr(code)
        if unicodedata.decomposition(letter)[:1] not in ("", "<"):
            base, *marks = unicodedata.normalize("NFD", letter)
            if marks and all(unicodedata.category(m)[0] == "M" for m in marks):
                src.append(letter)
                dst.append(base)
    return "".join(src), "".join(dst)


@lru_cache(maxsize=1)
def _hangul_letters() -> tuple[str, ...]:
    """All Hangul syllables, their first and second letters, and the syllables with a third and that letter."""
    syllables = [chr(code) for code in range(0xAC00, 0xD7A4)]
    letters = [unicodedata.normalize("NFD", s) for s in syllables]
    closed = [(s, p[2]) for s, p in zip(syllables, letters, strict=True) if len(p) == 3]
    return (
        "".join(syllables), "".join(p[0] for p in letters), "".join(p[1] for p in letters),
        "".join(s for s, _ in closed), "".join(last for _, last in closed),
    )


def _split_hangul(text: Column) -> Column:
    """Hangul syllables written as their letters; other text is passed on untouched."""
    syllables, first, second, closed, third = _hangul_letters()

    def letters(ch: Column) -> Column:
        last = F.when(F.translate(ch, closed, third) != ch, F.translate(ch, closed, third)).otherwise("")
        spelt = F.concat(F.translate(ch, syllables, first), F.translate(ch, syllables, second), last)
        return F.when(ch.between("가", "힣"), spelt).otherwise(ch)

    return F.when(text.rlike("[가-힣]"), F.array_join(F.transform(F.split(text, ""), letters), "")).otherwise(text)


def fold(c) -> Column:
    """Accent-free lower-case key: lower, drop accents (composed or combining), 'đ' to 'd'."""
    src, dst = _fold_table()
    lowered = _split_hangul(F.lower(F.coalesce(_col(c), F.lit(""))))
    no_marks = F.regexp_replace(F.translate(lowered, src, dst), r"\p{M}+", "")
    return F.regexp_replace(no_marks, "đ", "d")


def slug(c) -> Column:
    """URL slug of the folded text: runs outside a-z and 0-9 become '-', ends trimmed of '-'."""
    dashed = F.regexp_replace(fold(c), r"[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


def split_tags(c) -> Column:
    """Comma-separated tag text to a list: pieces trimmed, empty ones dropped, order kept."""
    pieces = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda x: strip_ws(x))
    return F.filter(pieces, lambda x: x != "")
