"""Reusable column expressions.

Everything here is a built-in Spark expression, so plans keep whole-stage
code generation and no row leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_hash(key: str | Column, seed: int | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``, the key written in decimal.

    It depends on nothing but the key and the seed, so a row's draw does not
    change with partitioning, row order or other rows.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def hash_threshold(fraction: float) -> str:
    """The 8-hex-digit bound below which a share ``fraction`` of hashes falls."""
    return format(int(math.floor(fraction * 2**32)), "08x")


def keyed_part(key: str | Column, seed: int | str, fraction: float) -> Column:
    """True for about ``fraction`` of keys: first 8 hex digits below the bound."""
    return F.substring(keyed_hash(key, seed), 1, 8) < F.lit(hash_threshold(fraction))


def first_set_index(cols: Sequence[str]) -> Column:
    """0-based position of the first indicator equal to 1, or -1, as a double.

    NULL, 0 and any other value count as not set.
    """
    return (F.array_position(F.array(*[F.col(c) for c in cols]), 1) - 1).cast(
        "double"
    )


def set_count(cols: Sequence[str]) -> Column:
    """Number of indicators equal to 1 (NULL counts as 0).

    The indicators are counted as one array.  A term for each of them makes the
    generated method too long for the JVM to compile, and it is then interpreted.
    """
    return F.lit(len(cols)) - F.size(F.array_remove(F.array(*cols), F.lit(1)))


def has_invalid_indicator(cols: Sequence[str]) -> Column:
    """True when some indicator holds a value other than 0, 1 or NULL."""
    valid = F.array(F.lit(0), F.lit(1), F.lit(None).cast("int"))
    return F.size(F.array_except(F.array(*cols), valid)) > 0


def non_null_strings(*items: Column) -> Column:
    """Array of the non-NULL items in order; the items must be distinct.

    ``array_except`` with a NULL-only array keeps the generated code path,
    where a lambda filter would fall back to interpretation.
    """
    return F.array_except(F.array(*items), F.array(F.lit(None).cast("string")))


def recode(col: str | Column, mapping: dict, default=None) -> Column:
    """Map values through ``mapping``; others get ``default`` and NULL stays NULL."""
    c = _col(col)
    expr = F.when(c.isNull(), F.lit(None))
    for k, v in mapping.items():
        expr = expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def strip_one_cr(line: str | Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def digits_to(text: str | Column, to: str) -> Column:
    """Cast text made only of ASCII digits; anything else, or overflow, is NULL."""
    t = _col(text)
    return F.when(t.rlike("\\A[0-9]+\\z"), t.try_cast(to))
