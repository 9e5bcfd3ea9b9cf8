"""Arrow-batched Python passes over HTML: one parse per document, a struct of facts out.

Spark has no HTML parser, so each document is parsed once on the executors by
:mod:`postlake.functions.markup`; every choice made from the facts (which
heading, which fallback, which default) is a native expression downstream.
The UDFs are marked non-deterministic so that the optimizer never duplicates
a parse when the result is used by several expressions or an explode.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from postlake import schemas
from postlake.functions import markup
from postlake.session import ship_package


#: Documents whose facts a Python worker holds at once.
AT_ONCE = 64


def facts_of(batches: Iterator[pa.Array], facts: Callable[[str | None], object], kind: pa.DataType) -> Iterator[pa.Array]:
    """The facts of each document, put out for a few documents at a time.

    Facts as Python objects take many times the room of their HTML, so those of a whole Arrow
    batch, which may hold thousands of documents, are never held together.
    """
    for batch in batches:
        for start in range(0, len(batch), AT_ONCE):
            yield pa.array([facts(html) for html in batch.slice(start, AT_ONCE).to_pylist()], kind)


def _facts_udf(facts: Callable[[str | None], object], schema: DataType):
    kind = to_arrow_type(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return facts_of(batches, facts, kind)

    return F.arrow_udf(run, schema).asNondeterministic()


_card_udf = _facts_udf(markup.card_facts, schemas.CARD_FACTS)
_page_udf = _facts_udf(markup.detail_facts, schemas.DETAIL_FACTS)
_fragment_udf = _facts_udf(partial(markup.detail_facts, scope="document"), schemas.DETAIL_FACTS)


def _ready() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


def card_facts(html: Column) -> Column:
    """``array<struct<urn, title, company, location, href, skills_raw>>`` per search page."""
    _ready()
    return _card_udf(html)


def page_facts(html: Column) -> Column:
    """Detail facts of a full page; the description container is the first matching div."""
    _ready()
    return _page_udf(html)


def fragment_facts(html: Column) -> Column:
    """Detail facts of an HTML fragment (an API description); the whole fragment is the container."""
    _ready()
    return _fragment_udf(html)
