"""Order-keeping list steps inside each row.

A list attribute sometimes repeats a key, and only the last element per key
counts. Comparing every element with every later one costs the square of the
list's length; here the list is sorted once by (key, place), so an element is
the last of its key exactly when the next sorted element has another key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_last_per_key(rows: DataFrame, items: str, key: Callable[[Column], list[Column]], out: str) -> DataFrame:
    """Add ``out``: the elements of list column ``items`` whose key does not come again later.

    ``key`` gives the key parts of one element; parts compare null-safely.
    The kept elements stay in list order. The sorted list is staged as a
    column, so the comparison with the next element reads it instead of
    sorting again per element.
    """
    def tag(x: Column, i: Column) -> Column:
        return F.struct(*[part.alias(f"_k{n}") for n, part in enumerate(key(x))], i.alias("_i"))

    parts = len(key(F.lit(None)))
    staged = rows.withColumn("_lpk_sorted", F.array_sort(F.transform(F.col(items), tag)))
    ordered = F.col("_lpk_sorted")

    def same_as_next(e: Column, j: Column) -> Column:
        nxt = F.try_element_at(ordered, j + 2)
        same = reduce(lambda a, b: a & b, [nxt[f"_k{n}"].eqNullSafe(e[f"_k{n}"]) for n in range(parts)])
        return (j + 1 < F.size(ordered)) & same

    places = F.array_sort(F.transform(F.filter(ordered, lambda e, j: ~same_as_next(e, j)), lambda e: e["_i"]))
    kept = F.transform(places, lambda i: F.element_at(F.col(items), i + 1))
    return staged.withColumn(out, kept).drop("_lpk_sorted")
