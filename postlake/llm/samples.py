"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def thinned(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of doc_id, so the same in every run."""
    share = size / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(BUCKETS)) < int(share * BUCKETS))
