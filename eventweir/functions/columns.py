"""Shared column expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    rlike,
    sha2,
    substring,
    unhex,
    xxhash64,
)

ColumnOrName = Column | str


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the anchor used here rejects a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def digest(text: ColumnOrName) -> Column:
    """Hash a string to a compact 16-byte key for shuffles and joins.

    Uses truncated SHA-256; the probability of any collision among a trillion strings is about 1e-15.
    """
    return unhex(substring(sha2(text, 256), 1, 32))


def checksum(*columns: ColumnOrName) -> Column:
    """Aggregate the columns into a short checksum that is independent of row order."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(28)"))
    return substring(sha2(concat_ws(":", count("*"), hash_sum), 256), 1, 32)


def approx_distinct(value: ColumnOrName, bits: int = 14) -> Column:
    """Estimate the distinct count with HyperLogLog. The standard error is 0.8% at 14 bits and 1.6% at 12."""
    return least(hll_sketch_estimate(hll_sketch_agg(value, bits)), count(value))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that it is evaluated once per row.

    Spark would otherwise inline the expression into every downstream filter on the column. A generator prevents
    that while still allowing predicate pushdown on other columns.
    """
    return explode(array(expr))


def quoted(name: str) -> str:
    """Quote a column or field name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"
