"""Shuffle for word-level records, whose count is on the order of the corpus word count.

As Spark rows they would take several times the space of the text. Instead, each task serializes a
bucket's records into one compressed binary value (a packet), and Spark shuffles the packets.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from aislewatch.llm.arrays import run_start_mask
from aislewatch.llm.batches import MEGABYTE

PACKETS_SCHEMA = "bucket long, n_records long, packet binary"

BUCKET_TEXT_BYTES = 4 * MEGABYTE
MIN_BUCKETS = 32
FAN_OUT = 8192

# Smaller packets compress poorly. A task buffers at most `FAN_OUT` times this many records.
RECORDS_PER_PACKET = 96

# Columnar records: one array per field, plus a `bucket` array.
Records = dict[str, np.ndarray]

_PACKETS_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "n_records": pa.int64(), "packet": pa.binary()}
)


def estimate_bucket_count(n_text_bytes: int) -> int:
    """Return a bucket count at which each bucket fits in task memory, for any corpus size."""
    return max(math.ceil(n_text_bytes / BUCKET_TEXT_BYTES), MIN_BUCKETS)


@dataclass(frozen=True)
class PacketShuffle:
    """Shuffles records with the given `fields` (name to NumPy dtype) into `n_buckets` buckets.

    Packets are only efficient when large, so a task writes at most `FAN_OUT` at a time. With more
    buckets than that, records are first shuffled by bucket range and then repacked. Repacking
    applies `combine`, so that a hot key emitted by every task can't overload a bucket.
    """

    fields: dict[str, str]
    n_buckets: int
    combine: Callable[[Records], Records] = dict

    def pack(self, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Serialize records into `PACKETS_SCHEMA` rows."""
        return self._pack({"bucket": buckets, **columns}, self._widths()[0])

    def pack_all(self, chunks: Iterable[Records]) -> Iterator[pa.RecordBatch]:
        """Serialize a stream of record chunks into `PACKETS_SCHEMA` rows.

        Chunks are buffered until they fill the packets. Otherwise packets would shrink as the
        bucket count grows with the corpus.
        """
        dtypes, width = self._types(), self._widths()[0]
        min_records = RECORDS_PER_PACKET * math.ceil(self.n_buckets / width)
        typed_chunks = (
            {name: np.asarray(chunk[name], dtypes[name]) for name in dtypes}
            for chunk in chunks
        )
        for batch in _batch_records(typed_chunks, min_records):
            columns = {
                name: np.concatenate([chunk.pop(name) for chunk in batch])
                for name in dtypes
            }
            yield from self._pack(columns, width).to_batches()
            columns.clear()

    def by_bucket(self, packets: DataFrame) -> GroupedData:
        """Group packets by bucket. Read each group with `unpack`."""
        widths = self._widths()
        for wide, narrow in zip(widths, widths[1:]):
            packets = self._repack(packets, wide, narrow)
        return packets.groupBy("bucket")

    def unpack(self, packets: pa.Table) -> Records:
        """Deserialize packets into one array per field."""
        dtypes = self._types()
        record_bytes = sum(dtype.itemsize for dtype in dtypes.values())
        chunks = [np.empty((record_bytes, 0), np.uint8)]
        for n, packet in zip(packets["n_records"].to_pylist(), packets["packet"]):
            decompressed = pa.decompress(
                packet.as_buffer(), n * record_bytes, "zstd", asbytes=True
            )
            chunks.append(
                np.frombuffer(decompressed, np.uint8).reshape(record_bytes, n)
            )
        byte_planes = iter(np.concatenate(chunks, axis=1))
        return {
            name: np.column_stack([next(byte_planes) for _ in range(dtype.itemsize)])
            .view(dtype)
            .ravel()
            for name, dtype in dtypes.items()
        }

    def _repack(self, packets: DataFrame, wide: int, narrow: int) -> DataFrame:
        """Split ranges of `wide` buckets, salting each into `wide` roughly bucket-sized groups."""
        salted = packets.withColumn("lane", pmod(xxhash64("packet"), lit(wide)))
        return salted.groupBy("bucket", "lane").applyInArrow(
            lambda group: self._pack(self.combine(self.unpack(group)), narrow),
            PACKETS_SCHEMA,
        )

    def _pack(self, columns: Records, width: int) -> pa.Table:
        targets = columns["bucket"] // width
        order = np.argsort((targets % FAN_OUT).astype(np.uint16), kind="stable")
        targets = targets[order]
        fields = [
            columns[name].astype(dtype)[order] for name, dtype in self._types().items()
        ]
        # Byte shuffle: the n-th bytes of a field are similar, so they compress best together.
        byte_planes = np.stack(
            [
                f.view(np.uint8)[n :: f.itemsize]
                for f in fields
                for n in range(f.itemsize)
            ]
        )
        offsets = np.append(np.flatnonzero(run_start_mask(targets)), len(order))
        compressed = [
            pa.compress(byte_planes[:, start:end].tobytes(), "zstd", asbytes=True)
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.table(
            [targets[offsets[:-1]], np.diff(offsets), compressed],
            schema=_PACKETS_ARROW_SCHEMA,
        )

    def _types(self) -> dict[str, np.dtype]:
        return {
            name: np.dtype(dtype)
            for name, dtype in {"bucket": "u4", **self.fields}.items()
        }

    def _widths(self) -> list[int]:
        """Return the number of buckets that a packet covers at each shuffle stage."""
        widths = [1]
        while widths[0] * FAN_OUT < self.n_buckets:
            widths.insert(0, widths[0] * FAN_OUT)
        return widths


def _batch_records(
    chunks: Iterable[Records], min_records: int
) -> Iterator[list[Records]]:
    """Group consecutive chunks into batches of at least `min_records`; the last may be smaller."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk["bucket"])
        if n_buffered >= min_records:
            yield buffer
            buffer, n_buffered = [], 0
    if buffer:
        yield buffer
