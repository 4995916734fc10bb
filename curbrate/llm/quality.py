"""Quality filtering that rejects statistical outliers within each language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, log, sqrt, when

from curbrate.llm.batches import limit_arrow_batch_size
from curbrate.llm.joins import document_key, group_key, salted_join, join_decisions
from curbrate.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis,
)
from curbrate.llm.text_statistics import TextStatistics, with_statistics
from curbrate.workspace import materialize, scaffolding

# Ratio features as (numerator, denominator, scale). The scale is the variation in the ratio's square
# root that is considered normal even in a very homogeneous source.
_RATIO_FEATURES = [
    ("n_symbols", "word_chars", 0.03),
    ("n_punctuation", "word_chars", 0.05),
    ("n_capitals", "word_chars", 0.05),
    ("n_digits", "word_chars", 0.10),
    ("n_dup_lines", "n_lines", 0.18),
    ("n_repeat_words", "n_words", 0.15),
]
# The equivalent scale for the log of the mean word length.
_WORD_LENGTH_SCALE = 0.08
_NUM_FEATURES = len(_RATIO_FEATURES) + 1


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail_probability: float = 1e-6,
) -> DataFrame:
    """Compute statistics and quality decisions for `docs` (`doc_id`, `text`, `lang`, `source`).

    Returns `doc_id`, the `TextStatistics` fields, `base_failed`, `distance`, `kept` and `doc_key`
    for each row. A document fails the base rules if it has fewer than `min_words` words, or more
    than `max_repeat_percent` of them are in repeated phrases. The remaining documents are used to
    fit a robust mean and covariance per language and source. `distance` is the Mahalanobis distance
    from that fit. A document is kept unless the probability of normally distributed data lying
    that far out is below `tail_probability`.

    Null text is treated as empty, and texts are never truncated. A null language or source is a
    regular grouping value, and groups of up to four documents have no outliers. Duplicate rows are
    all counted and returned. Ids may be null, extra columns are ignored, and empty input yields
    empty output.
    """
    texts = docs.select(
        _key().alias("doc_key"), group_key("lang", "source").alias("group"), "text"
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < max(min_words, 1)) | too_repetitive
    max_distance = chi_square_quantile(1 - tail_probability, _NUM_FEATURES) ** 0.5
    with scaffolding(docs.sparkSession, "quality-verdicts") as persist_result:
        derived_columns = {
            "base_failed": base_failed,
            "point": when(~base_failed, _feature_vector()),
        }
        with limit_arrow_batch_size(docs.sparkSession):
            stats = materialize(
                with_statistics(texts).withColumns(derived_columns), "text-statistics"
            )
        passed = stats.filter("NOT base_failed")
        fits = fit_robust_covariance(passed.select("group", "point"), _NUM_FEATURES)
        scored = salted_join(passed, fits, "group", "rows", "doc_key").select(
            *stats.columns,
            sqrt(squared_mahalanobis(col("point"), _NUM_FEATURES)).alias("distance")
        )
        decisions = scored.unionByName(
            stats.filter("base_failed"), allowMissingColumns=True
        )
        is_kept = coalesce(col("distance") <= max_distance, lit(False)).alias("kept")
        columns = [
            *TextStatistics._fields,
            "base_failed",
            "distance",
            is_kept,
            "doc_key",
        ]
        return persist_result(decisions.select("doc_key.doc_id", *columns))


def drop_rejected(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that `evaluate_quality` rejected, preserving all columns."""
    rejected = decisions.filter("NOT kept").select("doc_key", "kept").distinct()
    rejected = materialize(rejected, "rejected")
    return join_decisions(docs, rejected, _key()).filter("kept IS NULL").select("row.*")


def _key() -> Column:
    return document_key("lang", "source")


def _feature_vector() -> Column:
    """Build the features, using log and square root to make them roughly normal for typical text."""
    word_length = log(col("word_chars") / col("n_words")) / _WORD_LENGTH_SCALE
    ratios = (
        sqrt(col(numer) / col(denom)) / scale for numer, denom, scale in _RATIO_FEATURES
    )
    return array(word_length, *ratios)
