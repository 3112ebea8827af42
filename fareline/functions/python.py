"""Applying an opaque Python function to a column.

Built-in expressions are always preferred; when the logic exists only as a
Python function, it runs as a pandas UDF so values cross to Python in Arrow
batches, never one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col_of


def map_values(c: Column | str, fn: Callable, return_type: str) -> Column:
    """``fn`` applied to every non-NULL value of ``c`` (NULL stays NULL), as
    a vectorized pandas UDF returning ``return_type``."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or (isinstance(v, float) and v != v) else fn(v))

    return apply(col_of(c))
