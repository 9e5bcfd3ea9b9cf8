"""Native column expressions shared by the jobs: white space, fetch status, JSON shape, UTF-8.

Everything here stays inside the JVM (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts, as a Java regex class.
WS = r"[\s\p{Z}\x1c-\x1f\x85]"
# A requirements block in plain text: keyword, white space or colons, then marker lines.
BULLETS = r"(?iu)(?:requirements|qualifications)[\s\p{Z}\x1c-\x1f\x85:]++((?:[-*•][^\n]*+\n?+)++)"
# Line breaks as Python's str.splitlines() sees them.
LINES = r"\R|[\x1c-\x1e]"
# Characters stripped from both ends of a bullet line.
BULLET_CHARS = "-*• "
# White space allowed around a JSON document.
JSON_WS = " \t\n\r"


def strip_ws(c: Column) -> Column:
    """Strip Unicode white space from both ends (``str.strip()``)."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def is_ok(status: Column) -> Column:
    """A fetch is ok when its status is present and not an HTTP error (400-599)."""
    return status.isNotNull() & ~status.between(400, 599)


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def one_value(text: Column) -> Column:
    """The text is exactly one JSON value.

    Spark's JSON readers stop after a complete value and ignore what follows.  With the
    text as the first of two array elements, anything that follows it breaks the array or
    adds to it.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<string>", STRICT_JSON)
    return F.coalesce(F.size(pair) == 2, F.lit(False))


# From the end of the last match: whole strings and anything else but numbers, then a valid number.
_NEXT_NUMBER = (
    r'(?s)\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?![0-9.eE+\-])"
)
# A code point that Unicode keeps out of texts.
_MARK = "\ufdd0"


def mark_numbers(text: Column) -> Column:
    """JSON text with every number in it as a marked string of the same digits; see :func:`unmark_numbers`."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_MARK}$2"')


def unmark_numbers(value: Column) -> Column:
    """A value read from marked JSON text: numbers, also those within an object or array, are as they were written."""
    restored = F.regexp_replace(value, f'"{_MARK}([^"]*+)"|{_MARK}', "$1")
    return F.when(value.contains(_MARK), restored).otherwise(value)


def parse_object_of(text: Column, kind: str) -> Column:
    """Parse ``text`` as one JSON object into the struct or map type ``kind``; NULL if it is anything else.

    The text is read as the first of two array elements: Spark's JSON readers ignore what
    follows a complete value, but here that breaks the array or adds to it.  A value that
    doesn't fit its field's type is NULL.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<{kind}>", STRICT_JSON)
    # As the argument of a function the pair is parsed once, not once for each use.
    return F.get(F.transform(F.array(pair), lambda p: F.when(F.size(p) == 2, F.get(p, 0))), 0)


def looks_like_object(text: Column) -> Column:
    """The text is one JSON value that starts with ``{``, JSON white space aside."""
    return F.btrim(text, F.lit(JSON_WS)).startswith("{") & one_value(text)


def parse_object(text: Column, ddl: str) -> Column:
    """Parse ``text`` as one JSON object with the fields of ``ddl``.

    The struct carries ``_corrupt_record``; use :func:`object_ok` to tell a valid
    object from malformed text or a non-object value.
    """
    return F.from_json(text, f"{ddl}, _corrupt_record string", STRICT_JSON)


def object_ok(text: Column, parsed: Column) -> Column:
    """True when ``parsed`` (from :func:`parse_object`) is a whole, valid JSON object."""
    return (
        text.isNotNull()
        & looks_like_object(text)
        & parsed.isNotNull()
        & parsed["_corrupt_record"].isNull()
    )


def json_kind(text: Column) -> Column:
    """``object``, ``not_object`` (another single JSON value, ``null`` included) or ``bad_json``."""
    parsed = parse_object(text, "_probe string")
    return (
        F.when(object_ok(text, parsed), F.lit("object"))
        .when(~F.btrim(text, F.lit(JSON_WS)).startswith("{") & one_value(text), F.lit("not_object"))
        .otherwise(F.lit("bad_json"))
    )


def empty_list() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def first_nonempty(*cols: Column) -> Column:
    """First argument that is neither NULL nor ``''``; NULL when none is."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def split_lines(c: Column) -> Column:
    return F.split(c, LINES)


def text_requirements(text: Column) -> Column:
    """Bullet lines after the leftmost requirements keyword in plain text, cleaned.

    Lines that are blank are dropped; marker characters and spaces are stripped
    from both ends, then white space.  No block gives ``[]``.
    """
    block = F.regexp_extract(F.coalesce(text, F.lit("")), BULLETS, 1)
    lines = F.filter(split_lines(block), lambda s: strip_ws(s) != F.lit(""))
    items = F.transform(lines, lambda s: strip_ws(F.btrim(s, F.lit(BULLET_CHARS))))
    return F.when(block == F.lit(""), empty_list()).otherwise(items)


def collapse_ws(c: Column) -> Column:
    """Runs of Unicode white space as one space, ends stripped."""
    return strip_ws(F.regexp_replace(c, f"{WS}+", " "))
