import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislewatch.llm import tokens
from aislewatch.llm.packing import pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segment_encoding_matches_full_text_encoding_with_small_cache(
    name, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 16)
    monkeypatch.setattr(tokens, "CACHE_IDS", 200)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = tokens.SegmentEncoder(tokenizer.to_str())
    fragments = st.sampled_from([*"aZ9 \n\t.,'!é́  　\x1c\x85Σ", "'s", "<|endoftext|>"])

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=4)
    )
    def assert_ids_match_tokenizer(texts):
        ids, bounds = tokens.Segments(pa.array(texts), encoder).ids()
        for text, start, end in zip(texts, bounds, bounds[1:]):
            assert (
                ids[start:end].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_ids_match_tokenizer()


def test_pieces_have_power_of_two_lengths_and_reconstruct_documents(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, n)) for n in (1, 7, 300, 300, 9000)),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "length", "ids", "slot"
    )
    pieces = pack_documents(docs_df, end_id=1, batch_tokens=4096).collect()

    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_path())
    reconstructed_ids = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == len(reconstructed_ids[piece.doc_id]) and piece.offset == 0
        assert len(piece.ids) // 4 == piece.length == 2**piece.bucket <= 2048
        reconstructed_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        doc_token_counts = [
            piece.doc_tokens for piece in pieces if piece.doc_id == doc_id
        ]
        assert reconstructed_ids[doc_id] == ids
        assert doc_token_counts == [len(ids)] * (
            len(ids) // 2048 + (len(ids) % 2048).bit_count()
        )

    sorted_pieces = sorted(pieces, key=lambda piece: piece.sequence_id)
    assert [piece.sequence_id for piece in sorted_pieces] == list(range(len(pieces)))
    assert [piece.length for piece in sorted_pieces] == sorted(
        (p.length for p in pieces), reverse=True
    )
    batch_ids = [piece.batch for piece in sorted_pieces if piece.length == 2048]
    assert batch_ids == [index // 2 for index in range(len(batch_ids))]


def test_packs_duplicate_and_null_id_rows_separately(spark):
    pieces = pack_documents(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")]), end_id=1
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (1, 2): 2,
        (None, 2): 1,
    }
    assert {piece.sequence_id for piece in pieces} == {0, 1, 2}


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, []), end_id=1).count() == 0


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_documents_df(spark, []), end_id=1, max_length=1000)
