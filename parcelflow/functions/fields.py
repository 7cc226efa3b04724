"""Listing field rules as Column expressions over per-page arrays.

Each page keeps its text lines as ``array<string>`` and its property objects as an array of
structs, so every rule here is a higher-order array expression evaluated row by row, with
no shuffle. The rules pick the first or last match in page order, as the crawl profiles do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow import config
from parcelflow.functions.text import bound, col_of, contains_any_ci, nullif_empty, ustrip

# Area units anywhere in a line, structured profile: sq.ft / sqft / sq yard(s), any case.
KEYWORD_SIZE_RE = r"(?iU)sq\.?\s*ft|sqft|sq\s*yards?"
# A size in a JSON-LD description: the number (digits and commas) and the unit.
DESCRIPTION_SIZE_RE = r"(?iU)(\d[\d,]*)\s*(sq\.?\s*ft|sqft|sq\s*yards?)"
# Labelled area inside a line, deep profile: the label, whitespace, then the value.
AREA_LABEL_RE = (
    r"(?iU)(Plot area|Super Built-up Area|Built-up Area|Carpet Area|Area)\s+([^\n]+)"
)
# A number and an area unit anywhere in the deep text.
AREA_VALUE_RE = r"(?iU)\d[\d,]*(?:\.\d+)?\s*(sq\.?\s*(?:ft|yards?|m)|sqft)"

_ROLES_LOWER = [r.lower() for r in config.ROLES]
_AREA_LABELS = list(config.SPECIFIC_AREA_LABELS) + [config.GENERIC_AREA_LABEL]


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def text_price(lines) -> Column:
    """The whole first line that holds the currency sign."""
    return _first(F.filter(col_of(lines), lambda s: s.contains(config.CURRENCY)))


def keyword_size(lines) -> Column:
    """The whole first line that mentions an area unit (structured profile)."""
    return _first(F.filter(col_of(lines), lambda s: s.rlike(KEYWORD_SIZE_RE)))


def keyword_contact(lines) -> Column:
    """First line holding a role word (any case, as a substring), with the line before it.

    Each line's candidate is built in one pass over the array, so the first-match index is
    never re-evaluated for every place that reads it.
    """
    return bound(lines, _keyword_contact)


def _keyword_contact(lines: Column) -> Column:
    def candidate(s: Column, i: Column) -> Column:
        prev = F.get(lines, i - 1)
        use_prev = (
            prev.isNotNull()
            & (F.length(prev) > 2)
            & ~prev.isin("Overview", "Details", "Articles")
        )
        return F.when(
            contains_any_ci(s, _ROLES_LOWER),
            F.when(F.coalesce(use_prev, F.lit(False)), F.concat(prev, F.lit(" ("), s, F.lit(")"))).otherwise(s),
        )

    return _first(F.filter(F.transform(lines, candidate), lambda v: v.isNotNull()))


def _is_role_line(s: Column) -> Column:
    return F.lower(s).isin(*_ROLES_LOWER)


def labelled_contact(lines) -> Column:
    """The ``Owner Details`` block, else the first role line with the line before it (deep)."""
    return bound(lines, _labelled_contact)


def _labelled_contact(lines: Column) -> Column:
    def from_block(s: Column, i: Column) -> Column:
        name = F.get(lines, i + 1)
        after = F.get(lines, i + 2)
        return F.when(
            (s == "Owner Details") & name.isNotNull(),
            F.when(
                F.coalesce(_is_role_line(after), F.lit(False)),
                F.concat(name, F.lit(" ("), after, F.lit(")")),
            ).otherwise(name),
        )

    def from_role(s: Column, i: Column) -> Column:
        prev = F.get(lines, i - 1)
        alone = prev.isNull() | prev.isin("Owner Details", "Overview", "Articles")
        return F.when(
            _is_role_line(s),
            F.when(alone, s).otherwise(F.concat(prev, F.lit(" ("), s, F.lit(")"))),
        )

    # Only the first 'Owner Details' line counts, even when it is the last line.
    first_block = F.array_position(lines, "Owner Details")
    block = F.when(
        first_block > 0,
        F.get(F.transform(lines, from_block), (first_block - 1).cast("int")),
    )
    role = _first(F.filter(F.transform(lines, from_role), lambda v: v.isNotNull()))
    return F.coalesce(block, role)


def _starts_with_specific(v: Column) -> Column:
    cond = F.lit(False)
    for label in config.SPECIFIC_AREA_LABELS:
        cond = cond | v.startswith(label)
    return cond


def labelled_size(lines, text) -> Column:
    """A labelled area line, else the first number and unit in the whole text (deep)."""
    from_text = nullif_empty(ustrip(F.regexp_extract(col_of(text), AREA_VALUE_RE, 0)))
    return F.coalesce(bound(lines, _labelled_area), from_text)


def _labelled_area(lines: Column) -> Column:
    n = F.size(lines)

    def per_line(s: Column, i: Column) -> Column:
        label = F.regexp_extract(s, AREA_LABEL_RE, 1)
        value = ustrip(F.regexp_extract(s, AREA_LABEL_RE, 2))
        inline = F.when(
            s.rlike(AREA_LABEL_RE),
            F.when(
                (label == config.GENERIC_AREA_LABEL) & _starts_with_specific(value), value
            ).otherwise(F.concat(label, F.lit(" "), value)),
        )
        nxt = F.get(lines, i + 1)
        exact = F.when(
            s.isin(*_AREA_LABELS) & (i + 1 < n),
            F.when(
                (s == config.GENERIC_AREA_LABEL) & _starts_with_specific(nxt), nxt
            ).otherwise(F.concat(s, F.lit(" "), nxt)),
        )
        return F.coalesce(inline, exact)

    return _first(F.filter(F.transform(lines, per_line), lambda v: v.isNotNull()))


# Property objects: array<struct<offer, street, locality, floor_value, floor_unit,
# description, ...>> in object order (see parcelflow.functions.pagepass.JSONLD_OBJECT).


def _last(arr: Column) -> Column:
    return F.get(F.reverse(arr), 0)


def offer_price(objs) -> Column:
    """Price from ``offers``; the last object with a usable price wins."""

    def priced(o: Column) -> Column:
        text = o["offer"]
        ok = text.isNotNull() & ~ustrip(text).isin("0", "", "None")
        return F.when(
            ok,
            F.when(text.contains(config.CURRENCY), text).otherwise(
                F.concat(F.lit(config.CURRENCY), text)
            ),
        )

    vals = F.filter(F.transform(col_of(objs), priced), lambda v: v.isNotNull())
    return _last(vals)


def address_location(objs) -> Column:
    """Street and locality of ``address``, joined by ', '; the last object with a part wins."""

    def located(o: Column) -> Column:
        joined = F.concat_ws(", ", nullif_empty(o["street"]), nullif_empty(o["locality"]))
        return nullif_empty(joined)

    vals = F.filter(F.transform(col_of(objs), located), lambda v: v.isNotNull())
    return _last(vals)


def structured_size(objs) -> Column:
    """The last floor size, else the first size found in a description."""
    objs = col_of(objs)
    floors = F.filter(
        F.transform(
            objs,
            lambda o: F.when(
                o["floor_value"].isNotNull(),
                F.concat(o["floor_value"], F.lit(" "), o["floor_unit"]),
            ),
        ),
        lambda v: v.isNotNull(),
    )

    def described(o: Column) -> Column:
        d = o["description"]
        return F.when(
            d.rlike(DESCRIPTION_SIZE_RE),
            F.concat(
                F.regexp_extract(d, DESCRIPTION_SIZE_RE, 1),
                F.lit(" "),
                F.regexp_extract(d, DESCRIPTION_SIZE_RE, 2),
            ),
        )

    descs = F.filter(F.transform(objs, described), lambda v: v.isNotNull())
    return F.coalesce(_last(floors), _first(descs))


def property_objects(objs) -> Column:
    """The JSON-LD objects whose string ``@type`` names a property."""
    return F.filter(col_of(objs), lambda o: o["type"].isin(*config.PROPERTY_TYPES))


def page_verdict(title, text, kind: str) -> Column:
    """Label a page from its title and text: ok, blocked, rejected or missing.

    ``kind`` is ``"search"`` (rejected on 400/404 titles) or ``"detail"`` (missing on a 404
    title). Phrases are case-insensitive substrings, tested in order.
    """
    t = F.lower(F.coalesce(col_of(title), F.lit("")))
    b = F.lower(F.coalesce(col_of(text), F.lit("")))
    blocked = t.contains(config.BLOCKED_PHRASE) | b.contains(config.BLOCKED_PHRASE)
    missing_body = b.contains(config.MISSING_BODY_PHRASE)
    if kind == "search":
        rejected = F.lit(False)
        for p in config.REJECTED_TITLE_PHRASES:
            rejected = rejected | t.contains(p)
        return (
            F.when(blocked, "blocked")
            .when(rejected, "rejected")
            .when(missing_body, "missing")
            .otherwise("ok")
        )
    missing = t.contains(config.MISSING_TITLE_PHRASE) | missing_body
    return F.when(blocked, "blocked").when(missing, "missing").otherwise("ok")


def phrase_flags(text) -> Column:
    """Which verdict phrases a text holds (case-insensitive); NULL when the text is NULL.

    Lets a job test a wide text column where it is read and carry four booleans onward
    instead of the text itself.
    """
    t = col_of(text)
    low = F.lower(t)
    return F.when(
        t.isNotNull(),
        F.struct(
            low.contains(config.BLOCKED_PHRASE).alias("blocked"),
            low.contains(config.REJECTED_TITLE_PHRASES[0]).alias("err400"),
            low.contains(config.MISSING_TITLE_PHRASE).alias("err404"),
            low.contains(config.MISSING_BODY_PHRASE).alias("gone"),
        ),
    )


def verdict_from_flags(title_flags, text_flags, kind: str) -> Column:
    """:func:`page_verdict` over :func:`phrase_flags` of the title and of the text."""
    tf, bf = col_of(title_flags), col_of(text_flags)

    def has(flags: Column, name: str) -> Column:
        return F.coalesce(flags[name], F.lit(False))

    blocked = has(tf, "blocked") | has(bf, "blocked")
    if kind == "search":
        return (
            F.when(blocked, "blocked")
            .when(has(tf, "err400") | has(tf, "err404"), "rejected")
            .when(has(bf, "gone"), "missing")
            .otherwise("ok")
        )
    return (
        F.when(blocked, "blocked")
        .when(has(tf, "err404") | has(bf, "gone"), "missing")
        .otherwise("ok")
    )
