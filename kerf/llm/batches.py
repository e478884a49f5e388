"""Arrow batches of texts, in pieces whose size does not depend on the number of rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Work on a text takes tens of times its bytes in memory.
PIECE_BYTES = 1 << 20


def pieces(batch: pa.RecordBatch, text: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``text`` column holds about ``limit`` bytes at most.

    A single longer text is a piece of its own, never cut.
    """
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(text)).fill_null(0).to_pylist()):
        if i > start and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)
