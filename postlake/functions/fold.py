"""Unicode normal forms that Spark SQL lacks, as pandas UDFs over Arrow batches.

Used for grouping names and titles, and for search over posting texts.
"""

from __future__ import annotations

import re
import unicodedata
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_WS_RUN = re.compile(r"\s+")
_BRACKETS = re.compile(r"\([^()]*\)|\[[^\[\]]*\]")


def _fold(s: str) -> str:
    return unicodedata.normalize("NFKC", s).casefold()


def _squash(s: str) -> str:
    return _WS_RUN.sub(" ", s).strip()


def _drop_groups(s: str) -> str:
    prev = None
    while prev != s:
        prev, s = s, _BRACKETS.sub("", s)
    return s


@pandas_udf(StringType())
def _casefold_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else v.casefold(), na_action="ignore")


@pandas_udf(StringType())
def _name_norm_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _squash(_fold(v)), na_action="ignore")


@pandas_udf(StringType())
def _title_norm_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _squash(_drop_groups(_fold(v))), na_action="ignore")


@pandas_udf(StringType())
def _search_norm_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _squash(_fold(unquote_plus(v, encoding="utf-8"))), na_action="ignore")


def _ready() -> None:
    """Ship this package to the Python workers of the active session."""
    from postlake.session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


def casefold(c: Column) -> Column:
    """Unicode case folding (``str.casefold``)."""
    _ready()
    return _casefold_udf(c)


def name_norm(c: Column) -> Column:
    """NFKC, case-folded, white-space runs as one space, ends stripped."""
    _ready()
    return _name_norm_udf(c)


def title_norm(c: Column) -> Column:
    """As :func:`name_norm`, with every ``(...)`` and ``[...]`` group removed first."""
    _ready()
    return _title_norm_udf(c)


def search_norm(c: Column) -> Column:
    """``%XX`` decoded as UTF-8 and ``+`` as space, then as :func:`name_norm`."""
    _ready()
    return _search_norm_udf(c)
