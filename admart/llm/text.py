"""Words of long texts, a bounded piece at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000
PIECE_BYTES = 1 << 20
# For bytes.translate: A-Z become lower case; of ASCII, all but letters and digits separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python 1,000 at a time, unless the session sets another number.

    Spark's default of 10,000 rows suits short values; as many whole documents,
    with what is made of them, take hundreds of megabytes in each worker.
    """
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, TEXTS_PER_BATCH)


def word_pieces(text: bytes, overlap: int = 0) -> Iterator[list[bytes]]:
    """The white-space separated words of ``text``, in lists from about 1 MB each.

    Every list after the first begins with the last ``overlap`` words before
    it, so that windows of ``overlap + 1`` words are each seen exactly once.
    """
    start, carried = 0, []
    while start < len(text):
        end = start + PIECE_BYTES
        if end < len(text):
            space = _SPACE.search(text, end)
            end = space.start() if space else len(text)
        words = carried + text[start:end].split()
        yield words
        carried = words[-overlap:] if overlap else []
        start = end
