"""Content-derived surrogate keys.

A key is the SHA-256 of the JSON form of the content, so equal content gives an equal
key in any file, position or load order, and different content a different key. JSON
keeps field names, so a null field (left out) and an empty text differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(*cols: Column) -> Column:
    """Hex SHA-256 over the named struct of the given (aliased) columns."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def prefixed_key(prefix: str, *cols: Column) -> Column:
    return F.concat(F.lit(prefix), content_hash(*cols))
