"""Quality rules that adapt to each language and source.

Two fixed rules reject very short and very repetitive documents. The rest get a feature vector of
transformed statistics, and are rejected as outliers if its Mahalanobis distance from their
stratum's minimum covariance determinant (MCD) estimate is too large. For example, a symbol ratio
that is an outlier in a prose source can be accepted in a code source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sqrt,
    xxhash64,
)

from aislewatch.llm.mcd import (
    VECTORS_PER_TASK,
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from aislewatch.llm.text_statistics import (
    REPEAT_WORDS,
    STATISTICS,
    with_text_statistics,
)
from aislewatch.primitives.staging import as_lookup, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_STRATUM_DOCUMENTS = 50

# Text statistics have heavier tails than a Gaussian, so the cutoff is set high.
CUTOFF_DEVIATIONS = 5.0


def assess_quality(
    docs: DataFrame,
    *,
    cutoff_deviations: float = CUTOFF_DEVIATIONS,
    min_stratum_documents: int = MIN_STRATUM_DOCUMENTS,
    vectors_per_task: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, text statistics and quality flags for each row.

    `base_failed` flags rows that fail the fixed rules. The rest get a robust `distance` and are
    `kept` unless it is as unlikely as `cutoff_deviations` standard deviations of a Gaussian.
    Other columns are dropped.

    A stratum is a (language, source) pair. Sources with fewer than `min_stratum_documents` are
    pooled by language, and pools that are still too small are merged. A null `lang` or `source` is
    treated as its own value. Null and empty texts fail the minimum word count, and long texts are
    not truncated. Rows are not deduplicated by `doc_id`, and identical rows get identical results.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    doc_stats = materialize(
        with_text_statistics(docs.select("doc_id", "lang", "source", "text"))
        .drop("text")
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn("origin", _null_safe_hash("lang", "source"))
    )
    features, std_floors = zip(*_feature_columns())
    eligible = doc_stats.filter(~col("base_failed"))
    vectors = eligible.withColumn("draw", xxhash64(monotonically_increasing_id())).join(
        as_lookup(_assign_strata(eligible, min_stratum_documents)), "origin"
    )
    vectors = vectors.withColumn("vector", array(*features))
    estimates = fit_mcd(
        vectors.select("stratum", "stratum_size", "vector", "draw"),
        std_floors,
        vectors_per_task,
    )
    columns = ["doc_id", "lang", "source", *STATISTICS, "base_failed"]
    distance = sqrt(squared_distance(len(std_floors), _sampling_variances()))
    scored = vectors.join(estimates, "stratum").select(
        *columns, distance.alias("distance")
    )
    failed = doc_stats.filter("base_failed").select(columns)
    cutoff = chi_square_quantile(cutoff_deviations, len(std_floors)) ** 0.5
    return scored.unionByName(failed, allowMissingColumns=True).withColumn(
        "kept", coalesce(col("distance") <= cutoff, lit(False))
    )


def _feature_columns() -> list[tuple[Column, float]]:
    """Return (feature expression, standard deviation floor) pairs.

    The log transform makes sizes roughly Gaussian, and the arcsine square root transform stabilizes
    the variance of proportions. The last two features add each text's `_sampling_variances` to
    their floor, which allows for the repetition that occurs naturally even in very long texts.
    """

    def arcsine_sqrt_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(col(numerator) / col(denominator)))

    return [
        (log("n_words"), 1.0),
        (log(col("word_chars") / col("n_words")), 0.05),
        (arcsine_sqrt_ratio("n_symbols", "word_chars"), 0.03),
        (arcsine_sqrt_ratio("n_punctuation", "word_chars"), 0.03),
        (arcsine_sqrt_ratio("n_capitals", "word_chars"), 0.06),
        (arcsine_sqrt_ratio("n_digits", "word_chars"), 0.10),
        (arcsine_sqrt_ratio("n_dup_lines", "n_lines"), 0.10),
        (arcsine_sqrt_ratio("n_repeat_words", "n_words"), 0.10),
    ]


def _sampling_variances() -> list[Column]:
    """Return the per-text sampling variances of the duplicate-line and repeated-word features.

    The arcsine square root of a proportion over n trials has variance 1 / 4n, so short texts are
    allowed more repetition than long ones. Words repeat in runs, each of which counts as one trial.
    """
    return [0.25 / col("n_lines"), 0.25 * REPEAT_WORDS / col("n_words")]


def _assign_strata(docs: DataFrame, min_documents: int) -> DataFrame:
    """Map each `origin` to its `stratum` and `stratum_size`."""
    origin_counts = docs.groupBy("origin", "lang").count()
    is_large = col("stratum_size") >= min_documents
    strata = origin_counts.withColumns(
        {"stratum": col("origin"), "stratum_size": col("count")}
    )
    for pool_key in (_null_safe_hash("lang"), lit(0).cast("long")):
        undersized = (
            strata.filter(~is_large)
            .withColumn("stratum", pool_key)
            .drop("stratum_size")
        )
        pool_sizes = undersized.groupBy("stratum").agg(
            F.sum("count").alias("stratum_size")
        )
        strata = strata.filter(is_large).unionByName(
            undersized.join(pool_sizes, "stratum")
        )
    return strata.select("origin", "stratum", "stratum_size")


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns with their null flags, since a plain hash ignores which column is null."""
    return xxhash64(*columns, *map(isnull, columns))
