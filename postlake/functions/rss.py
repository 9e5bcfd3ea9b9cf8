"""RSS 2.0 items from one poll document, as plain facts for a Spark Arrow UDF.

A poll may be truncated: only items whose closing tag precedes the
truncation point count.  HTML named entities (``&nbsp;`` and the like), which
feeds use but XML does not define, become numeric references outside CDATA
sections; CDATA content is kept as written.
"""

from __future__ import annotations

import html.entities
import re
import xml.etree.ElementTree as ET

_XML_NAMED = {"amp", "lt", "gt", "quot", "apos"}
_ENTITY = re.compile(r"&([A-Za-z][A-Za-z0-9]*);")
_CDATA = re.compile(r"(<!\[CDATA\[.*?\]\]>)", re.S)


def _numeric(match: re.Match) -> str:
    name = match.group(1)
    if name in _XML_NAMED:
        return match.group(0)
    code = html.entities.name2codepoint.get(name)
    return f"&#{code};" if code is not None else match.group(0)


def _xml_safe(doc: str) -> str:
    parts = _CDATA.split(doc)
    return "".join(p if p.startswith("<![CDATA[") else _ENTITY.sub(_numeric, p) for p in parts)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _text(el) -> str | None:
    if el is None:
        return None
    return "".join(el.itertext()).strip()


def feed_items(doc: str | None) -> list[dict] | None:
    """Items of a poll in document order: title, author, link, published (pubDate text)."""
    if doc is None:
        return None
    parser = ET.XMLPullParser(events=("end",))
    items: list[dict] = []

    def drain():
        for _event, el in parser.read_events():
            if _local(el.tag) != "item":
                continue
            kids = {}
            for child in el:
                if _local(child.tag) == child.tag:  # elements of other vocabularies, such as atom:link, don't count
                    kids.setdefault(child.tag, child)
            items.append(
                {
                    "item_pos": len(items),
                    "title": _text(kids.get("title")),
                    "author": _text(kids.get("author")),
                    "link": _text(kids.get("link")),
                    "published": _text(kids.get("pubDate")),
                }
            )

    try:
        parser.feed(_xml_safe(doc))
        drain()
        parser.close()
    except ET.ParseError:
        pass
    drain()
    return items
