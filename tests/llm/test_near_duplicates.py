import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aislewatch.llm import near_duplicates
from aislewatch.llm.components import connected_components
from aislewatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from aislewatch.llm.sketches import ShingleSets, expected_odd_bits, odd_sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    lowercase_ascii,
    generate_words,
    add_conflicting_columns,
    split_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tuple(split_words(lowercase_ascii(text)))
    return {
        words[n : n + width] for n in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(ids, edges) -> dict:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def replace_random_words(
    rng: random.Random, words: list[str], n_changes: int
) -> list[str]:
    replacements = dict(
        zip(
            rng.sample(range(len(words)), n_changes),
            generate_words(rng, n_changes, "vwxyz"),
        )
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def test_groups_match_brute_force_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_SLICE", 16)
    rng = random.Random(7)
    base = generate_words(rng, 100)
    edit_chain = [generate_words(rng, 100)]
    boundary_words = generate_words(rng, 103)
    for _ in range(40):
        edit_chain.append(
            replace_random_words(rng, edit_chain[-1], rng.choice([2, 2, 2, 3]))
        )
    near_threshold = [
        replace_random_words(rng, base, rng.choice([1, 2, 2, 3, 4])) for _ in range(150)
    ]
    word_lists = [
        *edit_chain,
        *near_threshold,
        boundary_words,
        boundary_words[:83],
        boundary_words[21:],
        base * 100,
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS * 2]
    rng.shuffle(texts)

    shingle_sets = [shingles(text, 4) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(shingle_words=4)
    )
    assert sorted(row[:4] for row in groups_df.collect()) == [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "A  b"),
        (1, "c"),
        (2, "a\nb"),
        (3, None),
        (3, None),
    ]
    rows += [(4, ""), (None, "c"), (None, "c")]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "row_key", "kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id or 0, *split_words(lowercase_ascii(row.text)))
        for row in deduplicated_df.collect()
    ) == [
        *[(0, "c")] * 2,
        (1, "a", "b"),
        (1, "c"),
        (3,),
        (4,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.8, 0.95])
def test_odd_sketches_estimate_similarity_and_lsh_bands_find_pairs(similarity):
    rng, n_pairs = random.Random(8), 500
    word_lists = [[str(rng.random()) for _ in range(200)] for _ in range(n_pairs)]
    texts = [
        " ".join(words[:n])
        for n in (200, round(200 * similarity))
        for words in word_lists
    ]
    signatures = ShingleSets(pa.array(texts), 1).minhashes(256)
    sketches = odd_sketches(signatures.ravel(), np.full(len(texts), 256), 512).view(
        np.uint64
    )
    odd_bits = np.bitwise_count(sketches[:n_pairs] ^ sketches[n_pairs:]).sum(axis=1)
    assert odd_bits.mean() == pytest.approx(
        expected_odd_bits(similarity, 256, 512), abs=1.5
    )
    assert odd_bits.max() < SimilarityConfig().max_odd_bits()

    n_bands, n_rows = SimilarityConfig().banding()
    matches = (signatures[:n_pairs] == signatures[n_pairs:])[:, : n_bands * n_rows]
    assert matches.reshape(n_pairs, n_bands, n_rows).all(axis=2).any(axis=1).all()


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_finds_path_and_star_components_regardless_of_task_count(spark, links_per_task):
    rng = random.Random(9)
    ids = rng.sample(range(-(10**12), 10**12), 700)
    edges = [*zip(ids[:200], ids[1:200]), *((ids[200], leaf) for leaf in ids[200:400])]
    edges += [tuple(rng.sample(ids[400:], 2)) for _ in range(150)] * 2
    expected = {
        pair
        for pair in find_connected_components(ids, edges).items()
        if pair[0] != pair[1]
    }
    labels_df = connected_components(
        make_df(spark, "a long, b long", edges), links_per_task
    )
    assert sorted(labels_df.collect()) == sorted(expected)
