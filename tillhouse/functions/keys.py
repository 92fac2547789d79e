"""Warehouse keys. Each is derived only from its row, so it needs no sequence and is stable across rebuilds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

# The null placeholder and separator must match those used for keys in existing warehouses.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with the key separator."""
    string_cols = (
        F.coalesce(as_column(column).cast("string"), F.lit(NULL_KEY_PLACEHOLDER))
        for column in columns
    )
    return F.md5(F.concat_ws(KEY_SEPARATOR, *string_cols))


def pack_key(key: str) -> Column:
    """Encode a string key as binary to reduce shuffle size: MD5 hex digests as 16 bytes, other strings verbatim.

    A prefix byte identifies the encoding, so ``unpack_key`` can restore every value.
    """
    is_md5 = f"length({key}) = 32 AND lower(hex(unhex({key}))) = {key}"
    return F.expr(
        f"IF({is_md5}, concat(X'00', unhex({key})), concat(X'01', CAST({key} AS BINARY))) AS {key}"
    )


def unpack_key(key: str) -> Column:
    """Decode a key encoded by ``pack_key`` to its original string."""
    payload = f"substr({key}, 2)"
    return F.expr(
        f"IF(substr({key}, 1, 1) = X'00', lower(hex({payload})), CAST({payload} AS STRING)) AS {key}"
    )


def version_id(key: ColumnOrName, valid_from: ColumnOrName) -> Column:
    """The identity of one version of a key: the MD5 hex of text like 'C1|2024-02-15 09:30:00.25+00'."""
    return F.md5(
        F.concat(key, F.lit("|"), as_column(valid_from).cast("string"), F.lit("+00"))
    )


def row_hash(*columns: ColumnOrName) -> Column:
    """Return a 16-byte MD5 hash of the columns that distinguishes nulls from strings and respects column boundaries."""
    return F.unhex(
        F.md5(
            F.to_json(
                F.array(*(as_column(column).cast("string") for column in columns))
            )
        )
    )


def date_key(column: ColumnOrName) -> Column:
    """Convert a date or timestamp to a YYYYMMDD integer."""
    return F.year(column) * 10_000 + F.month(column) * 100 + F.day(column)
