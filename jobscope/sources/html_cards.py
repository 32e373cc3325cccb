"""Job cards from result-page HTML.

Pages are parsed where they lie, inside ``mapInPandas`` tasks: Spark's own XML
functions reject the unclosed tags real pages contain, so a tolerant HTML
parser is needed. The helper splits a page into tags and text with one
regular expression per segment (script and style contents stay opaque),
decodes entities, and builds a small element tree with the rules of the
standard-library parser (unmatched end tags are ignored; an end tag closes
every element opened after its match). That slower parser is kept as
``parse_html_stdlib`` so tests can check both build the same trees. Card
fields are then read by CSS class and position among descendants.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd

from jobscope.schemas import CARD_TEXT_FIELDS

CARD_CLASS = {"b-block--top-bord"}
DATE_CLASS = {"b-tit__date"}
TITLE_CLASS = {"js-job-link"}
TAG_BOX_CLASS = {"job-list-tag", "b-content"}
INTRO_CLASS = {"b-list-inline", "b-clearfix", "job-list-intro", "b-content"}

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}

CARD_SCHEMA = ("keyword string, search_time timestamp_ntz, page int, pos int, "
               + ", ".join(f"{name} string" for name in CARD_TEXT_FIELDS)
               + ", parse_error string")


class Element:
    """An element with its children (elements and text); attributes are parsed on first use."""

    __slots__ = ("tag", "_raw", "_attrs", "children", "parent")

    def __init__(self, tag: str, attrs, parent: "Element | None"):
        self.tag, self.children, self.parent = tag, [], parent
        self._raw, self._attrs = (attrs, None) if isinstance(attrs, str) else (None, attrs)

    @property
    def attrs(self) -> dict:
        if self._attrs is None:
            self._attrs = _attributes(self._raw)
        return self._attrs

    def classes(self) -> set:
        return set((self.attrs.get("class") or "").split())

    def descendants(self) -> Iterator["Element"]:
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def text(self) -> str:
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def find_all(self, tag: str, classes: set | None = None) -> list["Element"]:
        return [e for e in self.descendants()
                if e.tag == tag and (not classes or classes <= e.classes())]

    def find(self, tag: str, classes: set | None = None) -> "Element | None":
        for e in self.descendants():
            if e.tag == tag and (not classes or classes <= e.classes()):
                return e
        return None


class _TreeBuilder(HTMLParser):
    """Tree builder on the standard-library parser (slower; kept to check the fast one)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Element(tag, {k: v or "" for k, v in attrs}, self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html_stdlib(body: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(body)
    builder.close()
    return builder.root


# One pass of a compiled regular expression splits a page into comments,
# declarations, end tags, start tags and text; the tree is built from those
# tokens with the same rules as the standard-library builder above.
_TOKENS = re.compile(r"""
    (?P<comment><!--.*?(?:--!?>|\Z))
  | (?P<decl><[!?][^>]*>?)
  | </(?P<end>[a-zA-Z][^\t\n\r\f />\x00]*)[^>]*>
  | <(?P<start>[a-zA-Z][^\t\n\r\f />\x00]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*)>
  | (?P<text>[^<]+|<)
""", re.S | re.X)
_ATTR = re.compile(r"""((?<=['"\s/])[^\s/>][^\s/=>]*)(\s*=+\s*('[^']*'|"[^"]*"|(?!['"])[^>\s]*))?""")


def _attributes(text: str) -> dict:
    attrs = {}
    for name, has_value, value in _ATTR.findall(" " + text):
        if value[:1] in ("'", '"') and value[:1] == value[-1:] and len(value) >= 2:
            value = value[1:-1]
        attrs[name.lower()] = unescape(value) if has_value else ""
    return attrs


_RAW_BLOCK = re.compile(r"""<(script|style)(?=[\t\n\r\f />])((?:[^>"']|"[^"]*"|'[^']*')*)>(.*?)"""
                        r"""(?:</\1(?=[\t\n\r\f />])[^>]*>|\Z)""", re.S | re.I)


def _feed(segment: str, current: Element) -> Element:
    """Add the tokens of a segment without raw-text elements; return the open element."""
    for _comment, _decl, end, start, attrs, text in _TOKENS.findall(segment):
        if text:
            current.children.append(unescape(text) if "&" in text else text)
        elif start:
            tag = start.lower()
            node = Element(tag, attrs, current)
            current.children.append(node)
            if tag not in VOID_TAGS and not attrs.rstrip().endswith("/"):
                current = node
        elif end:
            tag, node = end.lower(), current
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node.parent is not None:
                current = node.parent
    return current


def parse_html(body: str) -> Element:
    """Element tree of a page, tolerant of unclosed and stray tags.

    Script and style contents are opaque text (a ``</p>`` inside a script is
    not a tag); everything else is tokenized by one regular expression.
    """
    root = Element("#document", {}, None)
    current, pos = root, 0
    for block in _RAW_BLOCK.finditer(body):
        current = _feed(body[pos:block.start()], current)
        node = Element(block.group(1).lower(), block.group(2), current)
        current.children.append(node)
        if block.group(3):
            node.children.append(block.group(3))
        pos = block.end()
    _feed(body[pos:], current)
    return root


def clean(text: str | None) -> str | None:
    """Delete newlines, then strip Unicode white space at both ends."""
    return None if text is None else text.replace("\n", "").strip()


def _nth(items: list, n: int):
    return items[n] if len(items) > n else None


def card_fields(card: Element) -> dict:
    """The ten listed fields of one card; missing elements give None and are named in parse_error.

    One walk over the card's descendants, in document order, collects every
    ``a`` and ``li`` and the first date span, title link, tag box and intro list.
    """
    anchors, items = [], []
    date = title = tag_box = intro = None
    for e in card.descendants():
        tag = e.tag
        if tag == "a":
            anchors.append(e)
            if title is None and TITLE_CLASS <= e.classes():
                title = e
        elif tag == "li":
            items.append(e)
        elif tag == "span" and date is None and DATE_CLASS <= e.classes():
            date = e
        elif tag == "div" and tag_box is None and TAG_BOX_CLASS <= e.classes():
            tag_box = e
        elif tag == "ul" and intro is None and INTRO_CLASS <= e.classes():
            intro = e
    missing = []

    def need(value, name):
        if value is None:
            missing.append(name)
        return value

    need(date, "announce_date")
    need(title, "title")
    company = need(_nth(anchors, 1), "company")
    industry = need(_nth(items, 2), "industry")
    pay = need(tag_box.find("span") if tag_box is not None else None, "salary_text")
    intro_items = intro.find_all("li") if intro is not None else []
    location = need(_nth(intro_items, 0), "location")
    experience = need(_nth(intro_items, 1), "experience")
    education = need(_nth(intro_items, 2), "education")
    first = _nth(anchors, 0)
    detail_href = first.attrs.get("href") if first is not None else None
    company_href = company.attrs.get("href") if company is not None else None
    need(detail_href, "detail_url")
    if company is not None:
        need(company_href, "company_url")
    fields = {
        "announce_date": clean(date.text()) if date is not None else None,
        "title": title.text() if title is not None else None,
        "company_name": clean(company.text()) if company is not None else None,
        "company_url": "https:" + company_href if company_href is not None else None,
        "industry": industry.text() if industry is not None else None,
        "salary_text": pay.text() if pay is not None else None,
        "location": location.text() if location is not None else None,
        "experience": experience.text() if experience is not None else None,
        "education": education.text() if education is not None else None,
        "detail_url": "https:" + detail_href if detail_href is not None else None,
    }
    fields["parse_error"] = ("missing " + ",".join(missing)) if missing else None
    return fields


def page_cards(body: str, parse=None) -> list[dict]:
    """Every card of one page in document order."""
    root = (parse or parse_html)(body)
    cards = [card_fields(card) for card in root.find_all("article", CARD_CLASS)]
    for element in root.descendants():  # frees the page now; cycles would keep it until they are collected
        element.parent = None
    return cards


OUTPUT_CHUNK = 1000  # cards per output frame, to bound worker memory on large input batches


def cards_from_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (keyword, search_time, page, body) -> one row per card."""
    columns = ["keyword", "search_time", "page", "pos", *CARD_TEXT_FIELDS, "parse_error"]

    def frame(rows):
        out = pd.DataFrame(rows, columns=columns)
        out["page"] = out["page"].astype("int32")
        out["pos"] = out["pos"].astype("int32")
        return out

    for batch in batches:
        rows = []
        for keyword, search_time, page, body in zip(batch["keyword"], batch["search_time"],
                                                     batch["page"], batch["body"]):
            if body is None:
                continue
            for pos, fields in enumerate(page_cards(body)):
                rows.append({"keyword": keyword, "search_time": search_time, "page": page,
                             "pos": pos, **fields})
            if len(rows) >= OUTPUT_CHUNK:
                yield frame(rows)
                rows = []
        if rows:
            yield frame(rows)
