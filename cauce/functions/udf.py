"""Caller-supplied Python functions as columns.

Built-in expressions in :mod:`cauce.functions.columns` should be preferred; these wrappers are for
logic Spark cannot express. Row functions run through Arrow-batched Python UDFs, and
``vectorized=True`` takes a function over whole pandas Series instead, which is faster still.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ship_by_value(fn: Callable) -> None:
    """Send functions defined in this package to the Python workers by value.

    Functions are normally pickled by reference, which needs the package installed on every
    executor; by value they run wherever the job runs.
    """
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)


def _null_guarded(fn: Callable) -> Callable:
    def guarded(*args):
        if any(a is None for a in args):
            return None
        return fn(*args)

    guarded.__name__ = getattr(fn, "__name__", "fn")
    return guarded


def apply_udf(
    df: DataFrame,
    fn: Callable,
    cols: list[str],
    return_type: T.DataType | str,
    name: str,
    *,
    vectorized: bool = False,
    null_in_null_out: bool = True,
) -> DataFrame:
    """Append ``fn(*cols)`` as column ``name`` of type ``return_type``.

    A row function gets plain Python values; with ``null_in_null_out`` any NULL argument gives NULL
    without calling it. A vectorized function gets and returns pandas Series.
    """
    args = [F.col(c) for c in cols]
    _ship_by_value(fn)
    if vectorized:
        udf = F.pandas_udf(fn, returnType=return_type)
    else:
        body = _null_guarded(fn) if null_in_null_out else fn
        udf = F.udf(body, returnType=return_type, useArrow=True)
    return df.withColumn(name, udf(*args))
