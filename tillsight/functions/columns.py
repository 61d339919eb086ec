"""Helpers for referencing, combining and hashing columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so dots and spaces in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return the column with exactly this name, or the given expression."""
    return F.expr(quote_identifier(value)) if isinstance(value, str) else value


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where none of the named columns is null."""
    return F.expr(
        " and ".join(f"{quote_identifier(name)} is not null" for name in names)
        or "true"
    )


def record(fields: Mapping[str, object]) -> Column:
    """Build a struct from expressions and Python literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def row_fingerprint(names: Iterable[str]) -> list[Column]:
    """Return a 128-bit row hash as two columns, to be shuffled instead of a wide row.

    Among a trillion distinct rows, the probability of any collision on both columns is about 1e-15.
    """
    # Spark's hash functions skip nulls; the isnull flags distinguish (null, 'a') from ('a', null).
    hash_args = "".join(
        f", isnull({quote_identifier(name)}), {quote_identifier(name)}"
        for name in names
    )
    return [
        F.expr(f"xxhash64({seed}{hash_args})").alias(f"_fingerprint{seed}")
        for seed in (1, 2)
    ]


def deterministic_uniform(seed: int, *values: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the arguments, so it is stable across task retries."""
    hashed = F.xxhash64(F.lit(seed), *(column(value) for value in values))
    return F.shiftrightunsigned(hashed, 11) / float(2**53)
