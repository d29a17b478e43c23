import numpy as np
import pyarrow as pa
import pytest

from aislewatch.llm.packets import FAN_OUT, RECORDS_PER_PACKET, PacketShuffle


def make_partitioned_records(
    n_records: int, n_parts: int, n_buckets: int
) -> list[dict]:
    key_chunks = np.array_split(np.arange(n_records), n_parts)
    return [{"bucket": keys % n_buckets, "key": keys} for keys in key_chunks]


@pytest.mark.parametrize("n_buckets", [1, 50, 3 * FAN_OUT])
@pytest.mark.parametrize("n_records", [3, 30_000])
def test_partitioned_records_round_trip_exactly_once(n_records, n_buckets):
    shuffle = PacketShuffle({"key": "u8"}, n_buckets)
    packed = pa.Table.from_batches(
        shuffle.pack_all(make_partitioned_records(n_records, 70, n_buckets))
    )
    unpacked = shuffle.unpack(packed)
    assert sorted(unpacked["key"]) == list(range(n_records))
    assert (unpacked["bucket"] == unpacked["key"] % n_buckets).all()


def test_buffers_small_parts_only_until_packets_are_full():
    n_buckets = 500
    parts = iter(
        make_partitioned_records(
            3 * RECORDS_PER_PACKET * n_buckets, 3 * RECORDS_PER_PACKET, n_buckets
        )
    )
    first_batch = next(PacketShuffle({"key": "u8"}, n_buckets).pack_all(parts))
    assert first_batch["n_records"].to_pylist() == [RECORDS_PER_PACKET] * n_buckets
    assert len(list(parts)) == 2 * RECORDS_PER_PACKET


@pytest.mark.parametrize("parts", [[], make_partitioned_records(0, 2, 4)])
def test_empty_input_returns_no_packets(parts):
    assert sum(map(len, PacketShuffle({"key": "u8"}, 4).pack_all(parts))) == 0
