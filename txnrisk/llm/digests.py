"""SHA-256 over many rows, in constant memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: The digest of a key without pieces.
EMPTY = hashlib.sha256().hexdigest()


def digests_in_order(rows: DataFrame, key: str, piece: str, separator: str, name: str = "sha256") -> DataFrame:
    """``key`` and the lower-case hex digest of its pieces, joined by ``separator``.

    Each key's rows must follow each other in one partition, in the order of the
    pieces. A digest is one sequential computation, so a key is read by one task,
    piece by piece; nothing of it is held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, found = [], []
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if digest is None or k != current:
                    if digest is not None:
                        keys.append(current)
                        found.append(digest.hexdigest())
                    current, digest = k, hashlib.sha256()
                else:
                    digest.update(separator.encode())
                digest.update(text.as_py().encode())
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(found)], names=[key, name])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([digest.hexdigest()])],
                                             names=[key, name])

    return rows.select(key, piece).mapInArrow(run, StructType([rows.schema[key], StructField(name, StringType())]))
