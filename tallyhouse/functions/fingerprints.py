"""Row fingerprints that distinguish nulls, empty strings and column positions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import columns


def row_fingerprint(column_names: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the given columns, sensitive to their order and types.

    Spark's hash functions skip nulls, so ``('a', null)`` and ``(null, 'a')`` would collide.
    Hashing a null flag before each value prevents this. Use two seeds to get 128 bits.
    """
    hash_inputs = [
        part for value in columns(column_names) for part in (value.isNull(), value)
    ]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def portable_fingerprint(column_names: Sequence[str]) -> Column:
    """Compute an MD5 hex digest of the given columns that is reproducible outside Spark.

    Values are joined with ``|`` before hashing. Null is encoded as ``N`` and any other value as
    ``<UTF-8 byte length>:<text>``, so ``(7, null, 300, '')`` becomes ``1:7|N|3:300|0:``.
    """
    texts = [value.cast("string") for value in columns(column_names)]
    encoded = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.md5(F.concat_ws("|", *[F.coalesce(part, F.lit("N")) for part in encoded]))


def hash_bucket(
    values: Sequence[Column], num_buckets: Column | int, seed: int = 0
) -> Column:
    """Hash the values and seed to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(num_buckets))


def deterministic_uniform(value: Column, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the value and seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), value), 11) / float(2**53)
