"""Chat formatting for logs that store a full snapshot of a conversation after each turn.

Cumulative snapshots would overrepresent the opening turns in training. A rolling hash fingerprints
every prefix of every conversation, and an anti-join drops conversations that are a prefix of a
longer one. Deduplication shuffles only fingerprints; texts are shuffled once, for rendering.

Each input row is a turn with `conv_id`, `turn`, `role` and `text`; other columns are ignored.

- Turns with a null `conv_id` are dropped.
- A null `turn` sorts first. A null role defaults to `unknown`, and a null text to an empty string.
- Duplicate rows count once. Distinct turns with the same number are all kept, ordered by digest.
- Conversations are split into parts of `part_turns` turn numbers, so no task has to collect an
  unbounded conversation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    length,
    lit,
    md5,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    when,
    xxhash64,
)

from aislewatch.primitives.staging import as_lookup, materialize

TURNS_PER_PART = 4096
UNKNOWN_ROLE = "unknown"

_HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `after_role`, text, `closing`. Defaults to ChatML.

    Each `marker` in logged text is escaped as `defused_marker` to prevent turn injection.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    marker: str = "<|"
    defused_marker: str = "< |"
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def format_chats(
    turns: DataFrame, template: ChatTemplate = CHATML, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Deduplicate and render conversations, returning one row per `conv_id` and `part`.

    Each row has `n_copies`, `n_turns`, the rendered `text`, and `loss_spans`: the code point ranges
    to train on, covering the text and closing delimiter of each turn in `trained_roles`.
    """
    deduplicated = as_lookup(
        deduplicate_conversations(turns, part_turns).drop("n_turns")
    )

    def escape_markers(col_name: str) -> Column:
        return replace(col_name, lit(template.marker), lit(template.defused_marker))

    header = concat(
        lit(template.opening), escape_markers("role"), lit(template.after_role)
    )
    turn = struct(
        "turn",
        "digest",
        header.alias("head"),
        concat(escape_markers("text"), lit(template.closing)).alias("body"),
        col("role").isin(*template.trained_roles).alias("is_trained"),
    )
    parts = (
        _normalize_turns(turns, part_turns)
        .join(deduplicated, "conv_id")
        .groupBy("conv_id", "part", "n_copies")
        .agg(sort_array(collect_set(turn)).alias("turns"))
    )
    return parts.select(
        "conv_id",
        "part",
        "n_copies",
        size("turns").cast("long").alias("n_turns"),
        array_join(transform("turns", lambda t: concat(t.head, t.body)), "").alias(
            "text"
        ),
        _loss_spans(col("turns")).alias("loss_spans"),
    )


def deduplicate_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Drop duplicate conversations and those that are a prefix of a longer one.

    Returns `conv_id`, `n_turns` and `n_copies`. Turns are compared by role and text, not by turn
    number. Among exact duplicates, the smallest `conv_id` is kept.
    """
    prefixes = materialize(_prefix_hashes(_normalize_turns(turns, part_turns)))
    join_keys = ["n_turns", *_HASH_COLUMNS]
    conversations_by_hash = prefixes.filter("is_whole").groupBy(join_keys)
    proper_prefixes = prefixes.filter(~col("is_whole")).select(join_keys).distinct()
    return (
        conversations_by_hash.agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
        )
        .join(proper_prefixes, join_keys, "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def _normalize_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        floor(greatest("turn", lit(0)) / part_turns).alias("part"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        md5(concat_ws(":", length(role).cast("string"), role, text)).alias("digest"),
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the conversation prefix (of length `n_turns`) ending at each turn.

    The rolling hash is a cumulative XOR of the hashes of each turn's position and digest.
    """
    unique = turns.select("conv_id", "part", "turn", "digest").distinct()
    numbered = _with_running_aggregates(
        unique.withColumn("n_turns", lit(1)), ["n_turns"], F.sum, try_add
    )
    hashed = numbered.withColumns(
        {name: xxhash64(lit(name), "n_turns", "digest") for name in _HASH_COLUMNS}
    ).withColumn("is_whole", col("n_turns") == col("all_n_turns"))
    prefixes = _with_running_aggregates(
        hashed, _HASH_COLUMNS, bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    return prefixes.select("conv_id", "n_turns", "is_whole", *_HASH_COLUMNS)


def _with_running_aggregates(
    turns: DataFrame,
    col_names: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace each column with its running aggregate and add the final value as `all_<name>`.

    Each part is aggregated in its own window partition, then combined via per-part summary rows.
    """
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "digest")
    conv_window = Window.partitionBy("conv_id")
    prior_parts = conv_window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    summaries = (
        turns.groupBy("conv_id", "part")
        .agg(*(aggregate(name).alias(name) for name in col_names))
        .select(
            "conv_id",
            "part",
            *(
                aggregate(name).over(prior_parts).alias(f"earlier_{name}")
                for name in col_names
            ),
            *(
                aggregate(name).over(conv_window).alias(f"all_{name}")
                for name in col_names
            ),
        )
    )
    return turns.join(summaries, ["conv_id", "part"]).withColumns(
        {
            name: combine(
                coalesce(f"earlier_{name}", lit(0)), aggregate(name).over(part_window)
            )
            for name in col_names
        }
    )


def _loss_spans(turns: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.cast("long").alias("position"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.position + length(turn.head)
        end = start + length(turn.body)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return make_state(
            end, when(turn.is_trained, updated_spans).otherwise(acc.spans)
        )

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    return F.aggregate(turns, make_state(lit(0), empty_spans), add_turn).spans
