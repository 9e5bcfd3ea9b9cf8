"""A small element tree over the standard library's HTML tokenizer.

Job boards serve loose HTML: unclosed paragraphs, stray end tags, entities,
scripts holding markup-like text.  The extraction rules of this library are
stated in terms of a forgiving tree builder with these properties:

* void tags (``br``, ``img``, ...) close at once and a later end tag for them
  is ignored;
* an end tag closes everything up to the nearest open tag of that name, or is
  ignored when no such tag is open; nothing else is ever closed implicitly, so
  ``<p>`` and ``<li>`` nest when left open;
* a bare attribute has the value ``""``; a repeated attribute keeps its last
  value; ``class`` is a set of tokens;
* adjacent character data (entity references included) forms one text node;
  comments, doctypes and processing instructions are not text;
* text under ``script``, ``style``, ``template``, ``rt`` and ``rp`` is not
  text of the document;
* a text node made only of ASCII white space becomes ``"\\n"`` if it holds a
  newline and ``" "`` otherwise, except inside ``pre`` and ``textarea``.

Only this module runs per document in Python; the Spark side receives plain
lists and structs of "facts" and applies every choice with native expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
HIDDEN_TEXT_TAGS = frozenset({"script", "style", "template", "rt", "rp"})
PRESERVE_WS_TAGS = frozenset({"pre", "textarea"})
ASCII_SPACES = " \n\t\x0c\r"


class Element:
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        cls = attrs.get("class")
        self.classes = frozenset(cls.split()) if cls else frozenset()
        self.children: list = []


class Text:
    __slots__ = ("value", "hidden")

    def __init__(self, value: str, hidden: bool):
        self.value = value
        self.hidden = hidden


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack = [self.root]
        self.buffer: list[str] = []
        self.hidden_depth = 0
        self.preserve_depth = 0

    def _flush(self):
        if not self.buffer:
            return
        value = "".join(self.buffer)
        self.buffer = []
        if not self.preserve_depth and value.strip(ASCII_SPACES) == "":
            value = "\n" if "\n" in value else " "
        self.stack[-1].children.append(Text(value, self.hidden_depth > 0))

    def _open(self, tag, attrs):
        self._flush()
        values: dict[str, str] = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        el = Element(tag, values)
        self.stack[-1].children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._open(tag, attrs)
        if tag in VOID_TAGS:
            return
        self.stack.append(el)
        if tag in HIDDEN_TEXT_TAGS:
            self.hidden_depth += 1
        if tag in PRESERVE_WS_TAGS:
            self.preserve_depth += 1

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for el in self.stack[i:]:
                    if el.tag in HIDDEN_TEXT_TAGS:
                        self.hidden_depth -= 1
                    if el.tag in PRESERVE_WS_TAGS:
                        self.preserve_depth -= 1
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.buffer.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()


def parse(html: str) -> Element:
    """Parse a document or fragment into an element tree; never raises on bad markup."""
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        pass
    builder._flush()
    return builder.root


def iter_elements(el: Element):
    """Descendant elements of ``el`` in document order (``el`` excluded)."""
    stack = list(reversed(el.children))
    while stack:
        node = stack.pop()
        if isinstance(node, Element):
            yield node
            stack.extend(reversed(node.children))


def iter_strings(el: Element):
    """Visible text nodes under ``el`` in document order."""
    stack = list(reversed(el.children))
    while stack:
        node = stack.pop()
        if isinstance(node, Text):
            if not node.hidden:
                yield node.value
        else:
            stack.extend(reversed(node.children))


def raw_text(el: Element) -> str:
    """All visible text nodes concatenated as they are."""
    return "".join(iter_strings(el))


def stripped_nodes(el: Element) -> list[str]:
    """Visible text nodes, each stripped of white space, empty ones dropped."""
    out = []
    for s in iter_strings(el):
        s = s.strip()
        if s:
            out.append(s)
    return out


def tight_text(el: Element) -> str:
    """Stripped text nodes joined with nothing."""
    return "".join(stripped_nodes(el))


def first(el: Element, predicate):
    for node in iter_elements(el):
        if predicate(node):
            return node
    return None


def has_class(tag: str | None, *classes: str):
    """Predicate: element named ``tag`` (any tag when None) carrying any of ``classes``."""
    wanted = frozenset(classes)

    def test(node: Element) -> bool:
        return (tag is None or node.tag == tag) and not wanted.isdisjoint(node.classes)

    return test


def list_items(ul: Element) -> list[str]:
    """Tight text of every ``li`` under ``ul``, nested items included, in document order."""
    return [tight_text(li) for li in iter_elements(ul) if li.tag == "li"]


CARD_CLASSES = ("job-search-card", "base-search-card", "base-card--link")
DESCRIPTION_CLASSES = ("description__text", "show-more-less-html__markup")
APPLY_BUTTON_CLASSES = ("apply-button", "apply__button")

_is_card = has_class("div", *CARD_CLASSES)
_is_title = has_class("h3", "base-search-card__title")
_is_company = has_class("h4", "base-search-card__subtitle")
_is_location = has_class(None, "job-search-card__location")
_is_link = has_class("a", "base-card__full-link")
_is_description = has_class("div", *DESCRIPTION_CLASSES)
_is_button = has_class("a", *APPLY_BUTTON_CLASSES)


def card_facts(html: str | None) -> list[dict] | None:
    """Every job card of a search-result fragment, outer cards before nested ones.

    Returns per card: ``urn`` (the ``data-entity-urn`` value, ``""`` when
    absent), ``title``/``company``/``location`` as tight text of their first
    matching element (``None`` when absent), ``href`` of the first card link
    (``None`` when there is no link or it has no ``href``) and ``skills_raw``,
    the raw text of the first ``span`` whose raw text contains ``Skills:``.
    """
    if html is None:
        return None
    cards = []
    for card in iter_elements(parse(html)):
        if not _is_card(card):
            continue
        title = company = location = href = skills = None
        found_title = found_company = found_location = found_link = found_skills = False
        for node in iter_elements(card):
            if not found_title and _is_title(node):
                title, found_title = tight_text(node), True
            if not found_company and _is_company(node):
                company, found_company = tight_text(node), True
            if not found_location and _is_location(node):
                location, found_location = tight_text(node), True
            if not found_link and _is_link(node):
                href, found_link = node.attrs.get("href"), True
            if not found_skills and node.tag == "span":
                text = raw_text(node)
                if "Skills:" in text:
                    skills, found_skills = text, True
        cards.append(
            {
                "urn": card.attrs.get("data-entity-urn", ""),
                "title": title,
                "company": company,
                "location": location,
                "href": href,
                "skills_raw": skills,
            }
        )
    return cards


def _headings(root: Element) -> list[dict]:
    """Every ``h2``/``h3`` in document order with its raw and tight text and the
    items of its nearest following sibling ``ul`` (``None`` when it has none)."""
    following = {}  # for each heading, the next list among its siblings
    for parent in (root, *iter_elements(root)):
        nearest = None
        for node in reversed(parent.children):
            if not isinstance(node, Element):
                continue
            if node.tag in ("h2", "h3"):
                following[id(node)] = nearest
            elif node.tag == "ul":
                nearest = node
    out = []
    for node in iter_elements(root):
        if node.tag in ("h2", "h3"):
            found = following.get(id(node))
            items = None if found is None else list_items(found)
            out.append({"raw": raw_text(node), "tight": tight_text(node), "items": items})
    return out


def detail_facts(html: str | None, scope: str = "container") -> dict | None:
    """Facts of a detail document for the description/requirements/apply rules.

    ``scope="container"`` (detail pages): ``nodes`` are the stripped text nodes of
    the first description container, ``None`` without one, and ``first_list``
    is the items of the first ``ul`` inside that container.
    ``scope="document"`` (HTML fragments from the API): the whole fragment is the
    container.  In both scopes ``headings`` covers the whole document and the
    apply button is the first ``a.apply-button`` or ``a.apply__button``.
    """
    if html is None:
        return None
    root = parse(html)
    container = root if scope == "document" else first(root, _is_description)
    nodes = first_list = None
    if container is not None:
        nodes = stripped_nodes(container)
        ul = first(container, lambda n: n.tag == "ul")
        first_list = list_items(ul) if ul is not None else None
    button = first(root, _is_button)
    return {
        "nodes": nodes,
        "headings": _headings(root),
        "first_list": first_list,
        "has_button": button is not None,
        "button_href": None if button is None else button.attrs.get("href"),
    }
