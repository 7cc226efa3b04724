"""Column expressions for text: Unicode-aware strip, line splitting, slugs and names.

Spark's plain ``trim`` and ``\\s`` know only ASCII blanks, while page text carries tabs, no-break
spaces and separator characters, so these helpers spell out the Unicode rules for functions
that run inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: Unicode White_Space plus \x1c-\x1f.
_BLANKS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# Line boundaries as Python's str.splitlines() sees them.
LINE_BREAK_RE = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(c, rule: Callable[[Column], Column]) -> Column:
    """``rule`` applied to ``c``, which is worked out once for each row.

    A rule that reads an array for each of its elements would otherwise work the whole array out anew each time.
    """
    return F.get(F.transform(F.array(col_of(c)), rule), 0)


def ustrip(c) -> Column:
    """Strip Unicode whitespace at both ends, as Python's ``str.strip()``."""
    return F.btrim(col_of(c), F.lit(_BLANKS))


def lines_of(c) -> Column:
    """``array<string>`` of stripped, non-blank lines; NULL text gives NULL."""
    parts = F.split(col_of(c), LINE_BREAK_RE)
    return F.filter(F.transform(parts, lambda s: ustrip(s)), lambda s: s != "")


def city_slug(c) -> Column:
    """URL slug of a typed city name; may be empty."""
    s = F.lower(ustrip(c))
    s = F.regexp_replace(s, r"(?U)[\s\x1c-\x1f_]+", "-")
    s = F.regexp_replace(s, r"[^a-z0-9-]", "")
    s = F.regexp_replace(s, r"-{2,}", "-")
    return F.regexp_replace(s, r"^-+|-+$", "")


def display_name(slug) -> Column:
    """Slug with spaces, each letter upper-cased after a non-letter ('sector-5a' -> 'Sector 5A')."""
    spaced = F.regexp_replace(col_of(slug), "-", " ")
    parts = F.split(spaced, r"(?<=[^a-z])(?=[a-z])")
    cased = F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    name = F.array_join(cased, "")
    return F.when(col_of(slug) != "", name)


def capitalized(c) -> Column:
    """First character upper-cased, the rest lower-cased (Python's ``str.capitalize``)."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def nullif_empty(c) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def contains_any_ci(c, words) -> Column:
    """True when the lower-cased text holds any of ``words`` (already lower case)."""
    low = F.lower(col_of(c))
    cond = F.lit(False)
    for w in words:
        cond = cond | low.contains(w)
    return F.coalesce(cond, F.lit(False))


def fill_pct(missing, total) -> Column:
    """Whole-number share filled: ``(1 - missing / total) * 100``, half to even."""
    value = (F.lit(1.0) - col_of(missing).cast("double") / col_of(total).cast("double")) * 100.0
    return F.rint(value).cast("int")
