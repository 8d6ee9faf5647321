"""Words, word hashes and small Arrow helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a task turns into Python objects at a time; bounds memory, not results.
SLICE_ROWS = 500

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """The runs of characters other than the six ASCII white-space characters, as UTF-8."""
    return (text or "").encode().split()


class WordHashes(dict):
    """Word -> 64-bit hash, remembering frequent words within a bound."""

    LIMIT = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


# One for all operators, since Python workers serve one after the other.
_HASHES = WordHashes()


def hash_words(found: list[bytes]) -> np.ndarray:
    return _HASHES.of(found)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit sums over all bits (a fixed one-to-one mapping)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes, in order of start."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for step in range(size):
        total = total * _FACTOR + hashes[step:step + count]
    return scramble(total)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_slices(frame: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``work`` to small Arrow slices; it returns the output columns by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        for part in slices(batches):
            columns = work(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[field.name], field.type, from_pandas=False) for field in target], schema=target
            )

    return frame.mapInArrow(run, schema)


def keyed_documents(docs: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``text`` and ``row_key``, a hash of both, and the columns ``also``.

    Rows are told apart by id and text: exact repetitions of a row are one document, and two
    texts under one id are two documents.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *also).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )


def held_out(column: str, parts: int, part: int):
    """Whether the CRC-32 of an id's decimal text leaves remainder ``part`` (null ids: not)."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))
