"""Per-page views of captured markup: text, lines, verdicts, JSON-LD objects and links.

Every function here is map-only: the page pass reads each capture where it was scanned,
and the array expressions that follow run on the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow import config
from parcelflow.functions import fields
from parcelflow.functions.pagepass import page_pass
from parcelflow.functions.text import bound, col_of, lines_of, nullif_empty, ustrip
from parcelflow.sources.tables import with_capture_defaults

TEXT_PROFILES = ("structured", "deep")


def parse(
    captures: DataFrame,
    outputs: list[str],
    keep: list[str] | None = None,
    only_where: dict[str, Column] | None = None,
) -> DataFrame:
    """Run the page pass over captures that have HTML, keeping ``keep`` columns.

    ``only_where`` maps an output to a condition on the capture; the output is extracted
    only where it holds (see :func:`parcelflow.functions.pagepass.page_pass`).
    """
    caps = with_capture_defaults(captures).filter(F.col("html").isNotNull())
    keep = keep or ["page_id", "url"]
    masks = {}
    for i, (out, cond) in enumerate((only_where or {}).items()):
        caps = caps.withColumn(f"_only_{i}", F.coalesce(cond, F.lit(False)))
        masks[out] = f"_only_{i}"
    base = "final_url" if "anchors" in outputs else None
    return page_pass(caps, outputs, keep=keep, base_col=base, only_where=masks)


def deep_text(body_text="body_text", node_text="node_text") -> Column:
    """Text the deep profile reads: the rendered body text, else the node text."""
    return F.coalesce(col_of(body_text), col_of(node_text))


def page_title(title="title", title_html="title_html") -> Column:
    return F.coalesce(col_of(title), col_of(title_html))


def node_text(captures: DataFrame) -> DataFrame:
    return parse(captures.filter(F.col("html") != ""), ["node_text"], ["page_id"])


def visible_text(captures: DataFrame) -> DataFrame:
    """Title and rendered body text: captured values when present, else derived from markup."""
    parsed = parse(
        captures,
        ["title_html", "visible_text"],
        ["page_id", "title", "body_text"],
        only_where={"title_html": F.col("title").isNull(), "visible_text": F.col("body_text").isNull()},
    )
    return parsed.select(
        "page_id",
        page_title().alias("title"),
        F.coalesce("body_text", "visible_text").alias("body_text"),
    )


def text_lines(captures: DataFrame, profiles=TEXT_PROFILES) -> DataFrame:
    """(profile, page_id, line_no, line): stripped non-blank lines of each page's text."""
    parsed = parse(captures, ["node_text"], ["page_id", "body_text"])
    texts = []
    for p in profiles:
        text = F.col("node_text") if p == "structured" else deep_text()
        texts.append(F.struct(F.lit(p).alias("profile"), lines_of(text).alias("lines")))
    return (
        parsed.select("page_id", F.explode(F.array(*texts)).alias("t"))
        .select("t.profile", "page_id", F.posexplode("t.lines").alias("line_no", "line"))
        .select("profile", "page_id", F.col("line_no").cast("int"), "line")
    )


def page_lines(captures: DataFrame, profiles=TEXT_PROFILES) -> DataFrame:
    """(profile, page_id, lines, text) with the lines kept as one array per page."""
    parsed = parse(captures, ["node_text"], ["page_id", "body_text"])
    texts = []
    for p in profiles:
        text = F.col("node_text") if p == "structured" else deep_text()
        texts.append(F.struct(F.lit(p).alias("profile"), text.alias("text")))
    return parsed.select("page_id", F.explode(F.array(*texts)).alias("t")).select(
        "t.profile", "page_id", lines_of("t.text").alias("lines"), F.col("t.text").alias("text")
    )


def page_status(captures: DataFrame, markers=config.LINK_MARKERS) -> DataFrame:
    """Detail pages labelled ok, blocked or missing from their text; status is not read."""
    is_detail = F.lit(False)
    for m in markers:
        is_detail = is_detail | F.col("url").contains(m)
    caps = captures.filter(is_detail)
    # The captured title and text are reduced to phrase flags before the Python step;
    # the HTML title and text nodes are extracted only where nothing was captured.
    flagged = with_capture_defaults(caps).select(
        "page_id",
        "url",
        "html",
        "title",
        "body_text",
        fields.phrase_flags("title").alias("title_flags"),
        fields.phrase_flags("body_text").alias("body_flags"),
    )
    parsed = parse(
        flagged.drop("title", "body_text"),
        ["title_html", "node_text"],
        ["page_id", "url", "title_flags", "body_flags"],
        only_where={"title_html": F.col("title_flags").isNull(), "node_text": F.col("body_flags").isNull()},
    )
    return parsed.select(
        "page_id",
        "url",
        fields.verdict_from_flags(
            F.coalesce("title_flags", fields.phrase_flags("title_html")),
            F.coalesce("body_flags", fields.phrase_flags("node_text")),
            "detail",
        ).alias("verdict"),
    )


# JSON-LD ------------------------------------------------------------------------------


def jsonld_objects(captures: DataFrame) -> DataFrame:
    parsed = parse(captures, ["jsonld"], ["page_id"])
    return parsed.select("page_id", F.posexplode("objects").alias("obj_pos", "o")).select(
        "page_id", F.col("obj_pos").cast("int"), F.col("o.type").alias("type"), F.col("o.obj").alias("obj")
    )


def jsonld_report(captures: DataFrame) -> DataFrame:
    """Per capture with JSON-LD scripts: how many, how many invalid, how many objects kept."""
    parsed = parse(captures, ["jsonld"], ["page_id", "url"])
    return parsed.filter(F.col("scripts") > 0).select(
        "page_id", "url", "scripts", "invalid", F.size("objects").cast("int").alias("objects")
    )


def property_objects(captures: DataFrame) -> DataFrame:
    return jsonld_objects(captures).filter(F.col("type").isin(*config.PROPERTY_TYPES))


def _link_struct(name: Column, url: Column) -> Column:
    return F.struct(ustrip(name).alias("name"), ustrip(url).alias("url"))


def links_all(objects="objects") -> Column:
    """Structured links of a page: readable entries of every ItemList, empty URLs dropped."""
    lists = F.filter(col_of(objects), lambda o: o["type"] == "ItemList")
    entries = F.flatten(F.transform(lists, lambda o: o["list_items"]))
    readable = F.filter(entries, lambda e: e["ok"])
    links = F.transform(readable, lambda e: _link_struct(F.coalesce(e["name"], F.lit("")), e["url"]))
    return F.filter(links, lambda link: F.coalesce(link["url"] != "", F.lit(False)))


def bad_entry_count(objects="objects") -> Column:
    """ItemList entries the structured profile cannot read (not an object, or a non-string URL)."""
    lists = F.filter(col_of(objects), lambda o: o["type"] == "ItemList")
    entries = F.flatten(F.transform(lists, lambda o: o["list_items"]))
    return F.size(F.filter(entries, lambda e: ~e["ok"]))


def links_first(objects="objects") -> Column:
    """Deep links of a page: ListItems of the first ItemList that yields a link."""
    lists = F.filter(col_of(objects), lambda o: o["type"] == "ItemList")
    per_list = F.transform(
        lists,
        lambda o: F.filter(
            F.transform(o["deep_items"], lambda e: _link_struct(e["name"], e["url"])),
            lambda link: F.coalesce(link["url"] != "", F.lit(False)),
        ),
    )
    return F.coalesce(F.get(F.filter(per_list, lambda ls: F.size(ls) > 0), 0), F.array().cast(
        "array<struct<name:string,url:string>>"
    ))


def marked_anchors(anchors="anchors", markers=config.LINK_MARKERS) -> Column:
    """Anchors whose raw href holds a link marker: (name, url) with the resolved URL."""

    def marked(a: Column) -> Column:
        cond = F.lit(False)
        for m in markers:
            cond = cond | a["href"].contains(m)
        return cond

    kept = F.filter(col_of(anchors), marked)
    return F.transform(kept, lambda a: F.struct(a["name"].alias("name"), a["url"].alias("url")))


def _explode_links(df: DataFrame, links: Column) -> DataFrame:
    return df.select("page_id", F.posexplode(links).alias("link_pos", "l")).select(
        "page_id", F.col("link_pos").cast("int"), F.col("l.name").alias("name"), F.col("l.url").alias("url")
    )


def itemlist_links_all(captures: DataFrame) -> DataFrame:
    return _explode_links(parse(captures, ["jsonld"], ["page_id"]), links_all())


def itemlist_links_first(captures: DataFrame) -> DataFrame:
    return _explode_links(parse(captures, ["jsonld"], ["page_id"]), links_first())


def anchor_links(captures: DataFrame, markers=config.LINK_MARKERS) -> DataFrame:
    """Marked anchors of each page as (page_id, link_pos, name, url)."""
    return _explode_links(parse(captures, ["anchors"], ["page_id"]), marked_anchors(markers=markers))


def distinct_in_page(links: Column) -> Column:
    """Keep the first link per exact URL within one page's link array, in order."""

    def first_of(both: Column) -> Column:
        return F.filter(both["links"], lambda link, i: F.array_position(both["urls"], link["url"]) == i + 1)

    return bound(links, lambda ls: bound(F.struct(ls.alias("links"), F.transform(ls, lambda link: link["url"]).alias("urls")), first_of))


def fallback_links(objects="objects", anchors="anchors", markers=config.LINK_MARKERS) -> Column:
    """Deep link set of a page: JSON-LD links, else marked anchors, distinct by URL."""
    anchored = marked_anchors(anchors, markers)

    def chosen(first: Column) -> Column:
        return F.struct(
            distinct_in_page(F.when(F.size(first) > 0, first).otherwise(anchored)).alias("links"),
            F.when(F.size(first) > 0, F.lit("jsonld")).otherwise(F.lit("anchor")).alias("source"),
        )

    return bound(links_first(objects), chosen)


def links_with_fallback(captures: DataFrame, markers=config.LINK_MARKERS) -> DataFrame:
    """Per page: JSON-LD links, else marked anchors, distinct by URL, with their source."""
    parsed = parse(captures, ["jsonld", "anchors"], ["page_id"])
    chosen = parsed.select("page_id", fallback_links(markers=markers).alias("f"))
    return chosen.select(
        "page_id", F.col("f.source").alias("source"), F.posexplode("f.links").alias("link_pos", "l")
    ).select(
        "page_id",
        F.col("link_pos").cast("int"),
        F.col("l.name").alias("name"),
        F.col("l.url").alias("url"),
        "source",
    )


def link_name(name="name") -> Column:
    return nullif_empty(ustrip(name))
