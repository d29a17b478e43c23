"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact verification.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that match on a band of MinHash samples share a bucket.
3. Two nodes in a bucket are a candidate pair if their odd sketches are close in Hamming distance.
4. Candidates are verified on their full shingle sets, and the edges form connected components.

Only the components matter, so a bucket's pairs are never fully enumerated. Each iteration compares
a few anchors with the members of other components, and each component verifies only its closest
candidates. Both limits grow on each iteration until no cross-component candidates remain. A group
of a million near-duplicates thus costs about a million comparisons per band, with no loss of
connectivity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from aislewatch.llm.batches import MEGABYTE, with_arrow_columns, unique_column_name
from aislewatch.llm.components import connected_components
from aislewatch.llm.sketches import ShingleSets, expected_odd_bits, odd_sketches
from aislewatch.primitives.staging import as_lookup, broadcast_if_small, materialize

N_SAMPLES = 256
SAMPLE_SKETCH_BITS = 512
SET_SKETCH_BITS = 1024

# Maximum probability that a pair exactly at the threshold shares no band. The sketch filter allows
# similarity to be underestimated by this many standard deviations, for a similar miss rate.
BAND_MISS_PROBABILITY = 5e-6
SKETCH_DEVIATIONS = 5

MEMBERS_PER_SLICE = 256
CANDIDATE_LIMIT_GROWTH = 64

# Spark applies a window group limit before the shuffle only for limits under 1,000 rows per group.
_MAX_RANK = 512
_ROW_KEY = ["doc_id", "text_key"]


@dataclass(frozen=True)
class SimilarityConfig:
    """The word shingle size and minimum Jaccard similarity for two documents to match."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.min_percent < 100:
            raise ValueError(
                "needs at least one word a shingle and from 10 to 99 percent"
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) for the longest bands that meet `BAND_MISS_PROBABILITY`."""
        for n_rows in range(16, 0, -1):
            log_mismatch_prob = math.log1p(-((self.min_percent / 100) ** n_rows))
            n_bands = math.ceil(math.log(BAND_MISS_PROBABILITY) / log_mismatch_prob)
            if n_bands * n_rows <= N_SAMPLES:
                break
        return n_bands, n_rows

    def max_odd_bits(self) -> int:
        """Return the maximum Hamming distance between the sample sketches of a candidate pair."""
        jaccard = self.min_percent / 100
        margin = (
            SKETCH_DEVIATIONS * math.sqrt(jaccard * (1 - jaccard) / N_SAMPLES)
            + 4 / N_SAMPLES
        )
        return math.ceil(
            expected_odd_bits(jaccard - margin, N_SAMPLES, SAMPLE_SKETCH_BITS)
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of `docs` to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept`, plus the hashes `text_key` and
    `component_text_key`, which distinguish texts that share a `doc_id`. Other columns are dropped.
    `component_id` is the smallest `doc_id` in the connected component; `kept` flags that document.

    Null or wordless texts match nothing, and long texts are not truncated. Rows with a null
    `doc_id` are excluded from matching: they get a null component and are kept. Rows that share a
    `doc_id` are each grouped by their own text.
    """
    texts = docs.select("doc_id", xxhash64("text").alias("text_key"), "text")
    sketches = materialize(_compute_sketches(texts, config))
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    nodes = materialize(
        sketches.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(F.min(struct(*_ROW_KEY, "n_shingles", "sketch", "bands")).alias("first"))
        .select(monotonically_increasing_id().alias("node"), "fingerprint", "first.*")
    )
    labelled = _with_components(nodes, _cluster_nodes(nodes, texts, config))
    canonical = labelled.groupBy("component").agg(
        F.min(struct(*_ROW_KEY)).alias("first")
    )
    # Spark can split a skewed component across tasks only if the other side of the join does not
    # come directly from an aggregation.
    lookup = labelled.join(as_lookup(canonical), "component").select(
        "fingerprint", "first"
    )
    grouped = sketches.filter(is_eligible).join(lookup, "fingerprint")
    ineligible = sketches.filter(~is_eligible).withColumn("first", struct(*_ROW_KEY))
    return grouped.unionByName(ineligible).select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("first.doc_id").eqNullSafe(col("doc_id")).alias("kept"),
        "text_key",
        col("first.text_key").alias("component_text_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to one row per near-duplicate group.

    Exact duplicates of the retained row are dropped too. Rows with a null `doc_id` are all kept.
    """
    is_canonical = col("kept") & (col("text_key") == col("component_text_key"))
    duplicate_keys = materialize(
        find_near_duplicate_groups(docs, config)
        .groupBy(*_ROW_KEY, is_canonical.alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    n_duplicate_keys, n_repeated = duplicate_keys.agg(
        count("*"), count_if("stays")
    ).first()
    key_col = unique_column_name(docs, "row_key")

    def join_on_row_key(keys: DataFrame, n_keys: int, how: str) -> DataFrame:
        lookup = broadcast_if_small(
            keys.select(struct(*_ROW_KEY).alias(key_col)), n_keys
        )
        same_id = col("doc_id") == col(key_col)["doc_id"]
        return docs.join(
            lookup, same_id & (xxhash64("text") == col(key_col)["text_key"]), how
        )

    unique_docs = join_on_row_key(duplicate_keys, n_duplicate_keys, "left_anti")
    if not n_repeated:
        return unique_docs
    repeated_docs = join_on_row_key(duplicate_keys.filter("stays"), n_repeated, "inner")
    return unique_docs.union(repeated_docs.dropDuplicates([key_col]).drop(key_col))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_bands, n_rows = config.banding()

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1])
        return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        shingles = ShingleSets(chunk["text"], config.shingle_words)
        samples = shingles.minhashes(N_SAMPLES)
        sample_counts = np.full(len(chunk), N_SAMPLES)
        sample_sketches = odd_sketches(
            samples.ravel(), sample_counts, SAMPLE_SKETCH_BITS
        )
        set_sketches = odd_sketches(shingles.hashes, shingles.sizes, SET_SKETCH_BITS)
        return {
            "n_shingles": shingles.sizes,
            "fingerprint": list(map(bytes, shingles.fingerprints())),
            "bands": to_list_array(
                samples[:, : n_bands * n_rows].reshape(-1, n_bands, n_rows).sum(axis=2)
            ),
            "sketch": to_list_array(np.hstack([sample_sketches, set_sketches])),
        }

    schema = (
        "n_shingles long, fingerprint binary, bands array<long>, sketch array<long>"
    )
    return with_arrow_columns(
        texts, schema, sketch_chunk, chunk_bytes=MEGABYTE // 2
    ).drop("text")


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `component` label of every `node` connected to a node with a smaller ID."""
    members = materialize(_bucket_members(nodes))
    centralities = members.groupBy("node").agg(
        F.sum("n_agreements").alias("centrality")
    )
    candidate_nodes = materialize(
        nodes.drop("bands", "fingerprint").join(centralities, "node")
    )
    n_candidate_nodes = candidate_nodes.count()
    sketches = broadcast_if_small(candidate_nodes.drop(*_ROW_KEY), n_candidate_nodes)
    row_keys = broadcast_if_small(
        candidate_nodes.select("node", *_ROW_KEY), n_candidate_nodes
    )
    node_texts = materialize(texts.join(row_keys, _ROW_KEY).select("node", "text"))

    labels = nodes.select("node", col("node").alias("component")).limit(0)
    rejected = labels.toDF("a", "b")
    candidate_limit = 1
    is_complete = n_candidate_nodes == 0
    while not is_complete:
        labelled = _with_components(members, labels).join(sketches, "node")
        buckets = materialize(_find_unresolved_buckets(labelled))
        n_buckets, max_unresolved = buckets.agg(
            count("*"), F.max("n_outsiders")
        ).first()
        if not n_buckets:
            break
        active_members = labelled.join(broadcast_if_small(buckets, n_buckets), "bucket")
        candidates = _generate_candidate_pairs(active_members, candidate_limit, config)
        unverified = candidates.join(rejected, ["a", "b"], "left_anti")
        top_candidates = materialize(
            _select_top_candidates(unverified, candidate_limit)
        )
        n_pairs, n_deferred = top_candidates.agg(
            count("*"), count_if("is_put_off")
        ).first()
        if n_pairs:
            pairs = broadcast_if_small(
                top_candidates.filter(~col("is_put_off")), n_pairs
            )
            results = materialize(_verify_pairs(pairs, node_texts, config))
            rejected = rejected.union(results.filter(~col("is_link")).select("a", "b"))
            labels = connected_components(
                labels.union(results.filter("is_link").select("a", "b"))
            )
            labels = broadcast_if_small(labels, n_candidate_nodes)
        is_complete = max_unresolved <= candidate_limit and not n_deferred
        candidate_limit *= CANDIDATE_LIMIT_GROWTH
    return labels


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (`bucket`, `node`) rows for buckets with at least two members.

    Buckets with identical members are deduplicated. `n_agreements` is the bucket size times the
    number of bands that produced that set of members.
    """
    entries = nodes.select(explode("bands").alias("bucket"), "node")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("node"), bit_xor(xxhash64("node")))
        .filter(col("size") > 1)
    )
    distinct_buckets = shared_buckets.groupBy(shared_buckets.columns[1:]).agg(
        F.min("bucket").alias("bucket"), F.sum("size").alias("n_agreements")
    )
    return entries.join(
        as_lookup(distinct_buckets.select("bucket", "n_agreements")), "bucket"
    )


def _with_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components.

    `main` is the bucket's largest component, and `n_outsiders` counts the members outside it.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("count"), F.max("centrality").alias("centrality")
    )
    bucket_size = F.sum("count")
    return (
        component_stats.groupBy("bucket")
        .agg(
            max_by("component", struct("count", "centrality", "component")).alias(
                "main"
            ),
            (bucket_size - F.max("count")).alias("n_outsiders"),
            ceil(bucket_size / MEMBERS_PER_SLICE).alias("n_slices"),
        )
        .filter(col("n_outsiders") > 0)
    )


def _generate_candidate_pairs(
    members: DataFrame, n_anchors: int, config: SimilarityConfig
) -> DataFrame:
    """Pair anchors with members of other components that have similar sketches, as `a` < `b`.

    Each bucket samples about `n_anchors` anchors from the nodes outside its main component, or uses
    them all if there are no more than that. In the first iteration, when every component is a
    single node, the anchor is the most central node: near-duplicates are closer to their original
    than to each other, so this connects most of them at once.

    Members are salted into slices, and anchors are replicated to every slice. Each pair is assigned
    to one of its components other than the main one, recorded in `seeker`.
    """
    if n_anchors == 1:
        is_anchor = col("node") == col("main")
    else:
        is_sampled = pmod(xxhash64("node", "bucket"), col("n_outsiders")) < n_anchors
        is_anchor = (col("component") != col("main")) & is_sampled
    all_salts = explode(sequence(lit(0).cast("long"), col("n_slices") - 1))
    salt = pmod(xxhash64("node"), col("n_slices"))
    node = struct("node", "component", "n_shingles", "sketch")
    anchors = members.filter(is_anchor).select(
        "bucket", all_salts.alias("slice"), node.alias("x")
    )
    salted_members = members.select(
        "bucket", salt.alias("slice"), "main", node.alias("y")
    )

    x, y = col("x"), col("y")
    n_sample_words = SAMPLE_SKETCH_BITS // 64
    n_words = (SAMPLE_SKETCH_BITS + SET_SKETCH_BITS) // 64
    odd_bits = [bit_count(x.sketch[n].bitwiseXOR(y.sketch[n])) for n in range(n_words)]
    distance = sum(odd_bits[:n_sample_words])
    # This is a lower bound on the symmetric difference size, so the filter has no false negatives.
    min_diff = greatest(
        sum(odd_bits[n_sample_words:]), F.abs(x.n_shingles - y.n_shingles)
    )
    percent = config.min_percent
    can_match = (100 + percent) * min_diff <= (100 - percent) * (
        x.n_shingles + y.n_shingles
    )
    return (
        anchors.join(salted_members, ["bucket", "slice"])
        .filter(x.component != y.component)
        .filter((distance <= config.max_odd_bits()) & can_match)
        .groupBy(least(x.node, y.node).alias("a"), greatest(x.node, y.node).alias("b"))
        .agg(
            F.min(distance).alias("distance"),
            F.max(coalesce(nullif(y.component, col("main")), x.component)).alias(
                "seeker"
            ),
        )
    )


def _select_top_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    """Select about `limit` of the closest pairs per `seeker` component.

    Each truncated window returns one extra row, flagged `is_put_off`, to signal deferred pairs.
    """
    n_salts = math.ceil(limit / _MAX_RANK)
    limit_per_salt = min(limit, _MAX_RANK)
    salt = pmod(xxhash64("a", "b"), lit(n_salts))
    window = Window.partitionBy("seeker", salt).orderBy("distance", "a", "b")
    ranked = candidates.withColumn("rank", row_number().over(window))
    return ranked.filter(col("rank") <= limit_per_salt + 1).select(
        "a", "b", (col("rank") > limit_per_salt).alias("is_put_off")
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Set `is_link` for each pair by whether its exact Jaccard similarity meets the threshold."""

    def compare(chunk: pa.RecordBatch) -> dict:
        left, right = (
            ShingleSets(chunk[name], config.shingle_words) for name in ("text", "other")
        )
        merged = (
            np.sort(np.append(left[row], right[row])) for row in range(len(chunk))
        )
        n_shared = np.array(
            [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in merged]
        )
        n_union = left.sizes + right.sizes - n_shared
        return {"is_link": 100 * n_shared >= config.min_percent * n_union}

    texts_a = node_texts.toDF("a", "text").join(pairs, "a").select("a", "b", "text")
    texts_b = node_texts.toDF("b", "other").join(pairs, "b").select("a", "b", "other")
    grouped = texts_a.unionByName(texts_b, allowMissingColumns=True).groupBy("a", "b")
    paired = grouped.agg(F.max("text").alias("text"), F.max("other").alias("other"))
    compared = with_arrow_columns(
        paired, "is_link boolean", compare, inputs={"other": col("other")}
    )
    return compared.select("a", "b", "is_link")
