"""Training sequences of power-of-two lengths, each from one document.

A document of n tokens is cut at the binary digits of n, longest pieces first, so every piece fills
a sequence of its own length: no padding, and no attention across documents. Sequences of equal
length form a bucket from which batches are drawn.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armada.llm.bpe import encoder, text_slices

#: Id that ends every document.
END = 0


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two of at most ``longest``, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, ranks_path: str, longest: int = 1024, with_tokens: bool = True) -> DataFrame:
    """One row per piece, which is one sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, tokens``: ``start``
    counts the document's ids before the piece, ``ids_crc32`` checks the ids as little-endian
    unsigned 32-bit numbers, ``doc_tokens`` includes the closing id, ``offset`` is always 0.
    ``longest`` is a power of two. Null and empty texts are a single closing id. Repeated rows are
    packed each for themselves. Other columns of ``docs`` are ignored. ``with_tokens=False`` leaves
    ``tokens`` out.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.array([END], "<u4").tobytes()
    columns = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64()}

    def run(batches):
        own = encoder(ranks_path)
        for batch in batches:
            for doc_ids, texts in text_slices(batch):
                rows, tokens = [], []
                for doc_id, ids in zip(doc_ids, own.encode(texts), strict=True):
                    ids += end
                    n, start = len(ids) // 4, 0
                    for length in binary_lengths(n, longest):
                        piece = ids[4 * start:4 * (start + length)]
                        rows.append((doc_id, start, length, zlib.crc32(piece), n))
                        tokens.append(piece)
                        start += length
                arrays = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), columns.values(), strict=True)]
                if with_tokens:
                    bounds = np.cumsum([0, *(len(t) // 4 for t in tokens)], dtype=np.int32)
                    arrays.append(pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(tokens), "<i4")))
                yield pa.RecordBatch.from_arrays(arrays, [*columns, "tokens"][:len(arrays)])

    schema = ", ".join(f"{c} long" for c in columns) + ", tokens array<int>" * with_tokens
    pieces = docs.select("doc_id", "text").mapInArrow(run, schema)
    # The id follows from partition and row, so sequences need no common counter and no shuffle.
    return pieces.select(*columns, F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"), *["tokens"] * with_tokens)
