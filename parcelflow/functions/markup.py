"""Plain-Python readers for captured HTML and its JSON-LD.

These run inside Spark tasks (see :mod:`parcelflow.functions.pagepass`), one page at a
time, and only turn markup into plain values: text, script bodies, anchors, result cards
and JSON values rendered the way Python prints them. Every listing rule that picks,
validates or combines those values is a Spark Column expression elsewhere.
"""

from __future__ import annotations

import html as _html
import json
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

# The inside of a tag up to its end; a ">" in a quoted attribute value doesn't end it.
_INSIDE = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
# Comments, script and style elements (content up to the closing tag), then any tag.
_STRIP_RE = re.compile(
    r"<!--.*?-->"
    rf"|<script\b{_INSIDE}>.*?</script\s*>"
    rf"|<style\b{_INSIDE}>.*?</style\s*>"
    rf"|</?[A-Za-z]{_INSIDE}>"
    r"|<![^>]*>"
    r"|<\?[^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_SCRIPT_RE = re.compile(
    rf"<!--.*?-->|<script\b(?P<attrs>{_INSIDE})>(?P<body>.*?)</script", re.IGNORECASE | re.DOTALL
)
_TITLE_RE = re.compile(rf"<title\b{_INSIDE}>(.*?)</title\s*>", re.IGNORECASE | re.DOTALL)
# What ends or hides an anchor's text: comments, scripts, styles, and anchor tags themselves.
_ANCHOR_RE = re.compile(
    rf"<!--.*?-->|<script\b{_INSIDE}>.*?</script\s*>|<style\b{_INSIDE}>.*?</style\s*>"
    rf"|<a(?=[\s/>])(?P<attrs>{_INSIDE})>|(?P<end></a\s*>)",
    re.IGNORECASE | re.DOTALL,
)
_TAG_RE = re.compile(rf"</?[A-Za-z]{_INSIDE}>|<![^>]*>", re.DOTALL)
_ATTR_RE = re.compile(
    r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.DOTALL
)

JSONLD_TYPE = "application/ld+json"


def clean_lines(text: str) -> list[str]:
    """Lines of ``text`` at every Unicode line boundary, stripped, blanks dropped."""
    return [s for s in (line.strip() for line in text.splitlines()) if s]


def attributes(attr_text: str) -> dict[str, str]:
    """Attributes of a start tag as a dict of lower-case name to raw value."""
    out: dict[str, str] = {}
    for m in _ATTR_RE.finditer(attr_text):
        name = m.group(1).lower()
        if name in out:
            continue
        value = m.group(2)
        if value is None:
            value = m.group(3)
        if value is None:
            value = m.group(4)
        out[name] = value if value is not None else ""
    return out


def node_text(page: str) -> str:
    """All text nodes of a page, one or more per line, without scripts, styles or comments."""
    text = _html.unescape(_STRIP_RE.sub("\n", page))
    return "\n".join(clean_lines(text))


def html_title(page: str) -> str | None:
    """Text of the first ``<title>`` element, entities decoded and stripped."""
    m = _TITLE_RE.search(page)
    if m is None:
        return None
    return _html.unescape(_TAG_RE.sub("", m.group(1))).strip()


def jsonld_bodies(page: str) -> list[str]:
    """Raw bodies of ``application/ld+json`` scripts, in document order; comments hold no scripts."""
    out = []
    for m in _SCRIPT_RE.finditer(page):
        kind = attributes(m["attrs"]).get("type") if m["attrs"] is not None else None
        if kind is not None and kind.strip() == JSONLD_TYPE:
            out.append(m["body"])
    return out


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def parse_json_value(text: str):
    """Parse one strict JSON value; NaN, Infinity and trailing text are errors.

    Half of a surrogate pair, which is no character and can't be stored, becomes U+FFFD.
    """
    value = json.loads(text, parse_constant=_reject_constant)
    if "\\ud" in text or "\\uD" in text:
        whole = json.dumps(value, ensure_ascii=False).encode("utf-16-le", "surrogatepass")
        value = json.loads(whole.decode("utf-16-le", "replace"))
    return value


def compact_json(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def python_text(value) -> str:
    """The text Python's ``str`` gives a JSON value: ``True``, ``8500000.0``, ``{'a': 1}``."""
    if isinstance(value, str):
        return value
    return str(value)


def _string_or_none(value):
    return value if isinstance(value, str) else None


def property_view(obj: dict) -> dict:
    """Values of a property object that the structured field rules read.

    Each value is present only when the object holds it in a usable shape: ``offers``,
    ``address`` and ``floorSize`` must be objects, truthiness is Python's, and rendered
    values are Python's text for them.
    """
    offer = None
    offers = obj.get("offers")
    if isinstance(offers, dict):
        chosen = offers.get("price") or offers.get("priceSpecification")
        if chosen:
            offer = python_text(chosen)
    street = locality = None
    address = obj.get("address")
    if isinstance(address, dict):
        street = _string_or_none(address.get("streetAddress"))
        locality = _string_or_none(address.get("addressLocality"))
    floor_value = floor_unit = None
    floor = obj.get("floorSize")
    if isinstance(floor, dict) and floor.get("value"):
        floor_value = python_text(floor["value"])
        floor_unit = python_text(floor["unitCode"]) if "unitCode" in floor else "sqft"
    return {
        "offer": offer,
        "street": street,
        "locality": locality,
        "floor_value": floor_value,
        "floor_unit": floor_unit,
        "description": _string_or_none(obj.get("description")),
    }


def list_entries(obj: dict) -> list[dict]:
    """Direct elements of an ``itemListElement`` array, as read by the structured profile.

    ``ok`` is false for an element the structured job cannot read: not an object, or an
    object whose ``url`` is a non-empty value that is not a string.
    """
    elements = obj.get("itemListElement")
    if not isinstance(elements, list):
        return []
    out = []
    for item in elements:
        if not isinstance(item, dict):
            out.append({"name": None, "url": None, "ok": False})
            continue
        name = item.get("name")
        url = item.get("url")
        if url and not isinstance(url, str):
            out.append({"name": None, "url": None, "ok": False})
            continue
        out.append(
            {
                "name": name if isinstance(name, str) else "",
                "url": url if isinstance(url, str) else None,
                "ok": True,
            }
        )
    return out


def _flatten(value) -> list:
    """The elements of nested arrays in order; a value that is no array is its own element."""
    out, todo = [], [value]
    while todo:
        v = todo.pop()
        if isinstance(v, list):
            todo.extend(reversed(v))
        else:
            out.append(v)
    return out


def flat_list_items(obj: dict) -> list[dict]:
    """``ListItem`` entries of ``itemListElement`` flattened through nested arrays (deep profile)."""
    out = []
    for item in _flatten(obj.get("itemListElement")):
        if not isinstance(item, dict) or item.get("@type") != "ListItem":
            continue
        name = item.get("name")
        url = item.get("url")
        out.append(
            {
                "name": name if isinstance(name, str) else "",
                "url": url if isinstance(url, str) else None,
            }
        )
    return out


def _object_row(obj: dict) -> dict:
    kind = obj.get("@type")
    return {
        "type": kind if isinstance(kind, str) else None,
        "obj": compact_json(obj),
        "list_items": list_entries(obj),
        "deep_items": flat_list_items(obj),
        **property_view(obj),
    }


def jsonld_objects(page: str) -> tuple[int, int, list[dict]]:
    """Script count, invalid script count and the kept JSON-LD objects of a page.

    A top-level object is kept; a top-level array contributes its object elements.
    ``@graph`` is not opened. Duplicate keys keep their last value. A script nested too deeply
    to be read or written counts as invalid.
    """
    bodies = jsonld_bodies(page)
    invalid = 0
    objects = []
    for body in bodies:
        try:
            value = parse_json_value(body)
            candidates = value if isinstance(value, list) else [value]
            rows = [_object_row(v) for v in candidates if isinstance(v, dict)]
        except (ValueError, RecursionError):
            invalid += 1
            continue
        objects.extend(rows)
    return len(bodies), invalid, objects


def anchors(page: str, base: str | None) -> list[dict]:
    """Every ``<a href>`` in document order: decoded href, resolved URL and stripped text.

    An anchor without an end tag ends where the next one begins.
    """
    out = []
    attrs, parts, at = None, [], 0

    def close() -> None:
        if attrs is None or "href" not in attrs:
            return
        href = _html.unescape(attrs["href"])
        try:
            resolved = urljoin(base or "", href.strip())
        except ValueError:
            resolved = None
        out.append({"href": href, "url": resolved, "name": _html.unescape(_TAG_RE.sub("", "".join(parts))).strip()})

    for m in _ANCHOR_RE.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        if m["attrs"] is not None or m["end"]:
            close()
            attrs, parts = attributes(m["attrs"]) if m["attrs"] is not None else None, []
    parts.append(page[at:])
    close()
    return out


# Elements after which a browser starts a new line of rendered text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre "
    "section summary table tbody td tfoot th thead title tr ul".split()
)
_HIDDEN_TAGS = frozenset(["script", "style", "noscript", "template", "head", "title"])
# Elements that the next one of their kind ends.
_ENDED_BY_NEXT = frozenset("dd dt li option p td th tr".split())
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


class _Node:
    __slots__ = ("tag", "parent", "children", "has_anchor", "shown")

    def __init__(self, tag: str, parent: "_Node | None", attrs=()):
        self.tag = tag
        self.parent = parent
        self.shown = not any(k == "hidden" or k == "style" and v and _NOT_DISPLAYED.search(v) for k, v in attrs)
        if parent is not None and self.shown:
            parent.children.append(self)
        self.children: list = []
        self.has_anchor = False


class _TreeBuilder(HTMLParser):
    """A forgiving element tree: text children are strings; the title and hidden elements are dropped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", None)
        self.cur = self.root
        self.hidden = 0

    def handle_starttag(self, tag, attrs):
        if tag in _HIDDEN_TAGS and tag != "head":
            self.hidden += 1
            return
        if self.hidden:
            return
        if tag == self.cur.tag and tag in _ENDED_BY_NEXT:
            self.cur = self.cur.parent
        node = _Node(tag, self.cur, attrs)
        if tag == "a":
            p = node
            while p is not None and p.shown:
                p.has_anchor = True
                p = p.parent
        if tag not in _VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        if self.hidden:
            return
        _Node(tag, self.cur, attrs)

    def handle_endtag(self, tag):
        if tag in _HIDDEN_TAGS and tag != "head":
            self.hidden = max(0, self.hidden - 1)
            return
        if self.hidden:
            return
        p = self.cur
        while p is not None and p.tag != tag:
            p = p.parent
        if p is not None and p.parent is not None:
            self.cur = p.parent

    def handle_data(self, data):
        if not self.hidden:
            self.cur.children.append(data)

    def parse_marked_section(self, i, report=1):
        """``<![...]>`` is a comment in HTML, whatever it holds."""
        return self.parse_bogus_comment(i, 0)


def _render(node: _Node) -> list[str]:
    """Text of a node in order, with line breaks around block elements."""
    parts: list[str] = []
    todo: list = list(reversed(node.children))
    while todo:
        child = todo.pop()
        if isinstance(child, str):
            parts.append(child)
            continue
        edge = ["\n"] if child.tag in BLOCK_TAGS else []
        todo += [*edge, *reversed(child.children), *edge]
    return parts


def _rendered_lines(node: _Node) -> str:
    lines = [" ".join(line.split()) for line in "".join(_render(node)).splitlines()]
    return "\n".join(line for line in lines if line)


def _tree(page: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(page)
    builder.close()
    return builder.root


def visible_text(page: str) -> str:
    """Rendered text approximated from markup: block elements and ``<br>`` break lines."""
    return _rendered_lines(_tree(page))


def price_cards(page: str, symbol: str = "₹") -> tuple[int, list[str]]:
    """Number of price elements and, for each, the text of its card.

    A price element is the innermost element whose own text holds ``symbol``; its card is
    the nearest enclosing ``div`` (not itself) that contains an ``<a>``.
    """
    count, cards, _ = card_report(page, symbol)
    return count, cards


def card_report(page: str, symbol: str = "₹") -> tuple[int, list[str], list[str]]:
    """As :func:`price_cards`, and the own text of each price element without a card."""
    cards: list[str] = []
    loose: list[str] = []
    count = 0
    rendered: dict[int, str] = {}
    todo = [_tree(page)]
    while todo:
        node = todo.pop()
        todo.extend(c for c in reversed(node.children) if isinstance(c, _Node))
        if not any(isinstance(c, str) and symbol in c for c in node.children):
            continue
        count += 1
        p = node.parent
        while p is not None and not (p.tag == "div" and p.has_anchor):
            p = p.parent
        if p is None:
            loose.append(_rendered_lines(node))
            continue
        if id(p) not in rendered:
            rendered[id(p)] = _rendered_lines(p)
        cards.append(rendered[id(p)])
    return count, cards, loose
