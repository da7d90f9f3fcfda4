"""Array arithmetic on factor vectors: dot products and truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column, length: int | None = None) -> Column:
    """Dot product of two numeric arrays, summed in double precision in index order.

    With a known ``length`` the product is written out element by element,
    which whole-stage code generation compiles; otherwise higher-order
    functions handle any length. Both add the terms in the same order.
    """
    if length is not None:
        terms = [a[j].cast("double") * b[j].cast("double") for j in range(length)]
        total = terms[0]
        for term in terms[1:]:
            total = total + term
        return total
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def truncate(a: Column, length: int) -> Column:
    """The first ``length`` components of a vector."""
    return F.slice(a, 1, length)
