import pyarrow as pa
import pytest

from aislewatch.llm.batches import iter_chunks


@pytest.mark.parametrize("string_type", [pa.string(), pa.large_string()])
def test_oversized_text_in_any_column_gets_its_own_chunk(string_type):
    texts = pa.array(["a", None, "a", "a" * 5000, "", "a"], string_type)
    other_texts = pa.array([None, "b", "b" * 5000, "b", "", "b"], string_type)
    batch = pa.record_batch({"n": range(6), "text": texts, "other": other_texts})
    chunks = iter_chunks([batch, batch.slice(0, 0)], max_bytes=2000)
    assert [chunk["n"].to_pylist() for chunk in chunks] == [[0, 1], [2], [3], [4, 5]]
