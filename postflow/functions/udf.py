"""Callers' own scalar functions, applied with Arrow-batched Python UDFs.

Built-in expressions stay in the JVM and should be preferred; a caller's
Python function is the escape hatch. It runs in Arrow batches (not one
pickled row at a time), and NULL input is passed through as NULL without
calling the function.
"""

from __future__ import annotations

from typing import Any, Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def typed_udf(fn: Callable[[Any], Any], return_type: DataType | str) -> Callable[[Column], Column]:
    """Wrap ``fn`` as a typed UDF; NULL in gives NULL out."""
    def safe(v):
        return None if v is None else fn(v)
    return F.udf(safe, return_type, useArrow=True)


def word_count(text: str) -> int:
    """Number of white-space separated words (an example caller function)."""
    return len(text.split())
