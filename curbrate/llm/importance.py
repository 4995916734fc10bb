"""Sample documents that resemble a target corpus (importance resampling, Xie et al., 2023).

Both corpora are modelled as bags of hashed features. A document's weight is the log ratio of its
likelihood under the target corpus to that under the source corpus. Adding Gumbel noise and taking
the top scores samples without replacement, in proportion to that ratio. Logs are stored in fixed
point (integer thousandths), so sums are independent of summation order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    sha2,
    size,
    substring,
    when,
)

from curbrate.llm.batches import Batches, limit_arrow_batch_size
from curbrate.llm.joins import document_key, join_decisions
from curbrate.llm.word_features import (
    FeatureSpace,
    build_head_vocabulary,
    with_features,
)
from curbrate.operators.ordering import with_row_index
from curbrate.workspace import materialize, scaffolding

_FIXED_POINT_SCALE = 1000


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 10,
    min_words: int = 20,
    seed: int = 0,
    space: FeatureSpace = FeatureSpace(),
    head_size: int = 2**18,
) -> DataFrame:
    """Sample `percent` of eligible `docs` (`doc_id`, `text`), weighted toward the `target` texts.

    Documents with at least `min_words` words are eligible, and the sample size is rounded down.
    Returns `doc_id`, `n_features`, `weight`, `score`, `rank` (1-based by descending score; null if
    not sampled), `n_words` and `doc_key` for every row. Bucket totals include every feature of
    every text, with add-one smoothing. `head_size` limits the broadcast vocabulary and does not
    affect the result.

    Null or empty text has no features and weight 0, and texts are never truncated. Ties are broken
    by ascending id (nulls last), then by text hash. A null id gets the same noise as an empty id.
    Duplicate rows are all counted and get consecutive ranks. An empty target is treated as the
    uniform distribution. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    spark = docs.sparkSession
    with scaffolding(spark, "resampled") as persist_result, limit_arrow_batch_size(
        spark
    ):
        head_vocab = build_head_vocabulary(docs, space, head_size)
        texts_df = docs.select(document_key().alias("doc_key"), "text")
        features_df = materialize(
            with_features(texts_df, head_vocab), "hashed-features"
        )
        target_totals = bucket_totals(
            with_features(target.select("text"), head_vocab), space
        )
        weighted_df = _weighed(
            features_df,
            bucket_log_ratios(bucket_totals(features_df, space), target_totals),
        )
        weighted_df = weighted_df.select("doc_key.doc_id", "*")
        scored_df = materialize(
            weighted_df.withColumn("score", col("weight") + _gumbel_noise(seed)),
            "scores",
        )

        is_eligible = col("n_words") >= min_words
        sort_order = [desc("score"), asc_nulls_last("doc_id"), col("doc_key.content")]
        ranked_df = with_row_index(scored_df.filter(is_eligible), sort_order)
        rank = col("row_index") + 1
        eligible_df = ranked_df.withColumn(
            "rank", when(rank <= ranked_df.count() * percent // 100, rank)
        )
        result_df = eligible_df.unionByName(
            scored_df.filter(~is_eligible), allowMissingColumns=True
        )
        columns = (
            "doc_id",
            "n_features",
            "weight",
            "score",
            "rank",
            "n_words",
            "doc_key",
        )
        return persist_result(result_df.select(*columns))


def filter_sampled(docs: DataFrame, resampled_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` selected by `resample`, keeping all columns and duplicate rows."""
    sampled_keys_df = (
        resampled_df.filter(isnotnull("rank"))
        .groupBy("doc_key")
        .agg(F.min("rank").alias("rank"))
    )
    return (
        join_decisions(docs, sampled_keys_df, document_key())
        .filter(isnotnull("rank"))
        .select("row.*")
    )


def bucket_totals(features_df: DataFrame, space: FeatureSpace) -> np.ndarray:
    """Count the features per hash bucket in the output of `with_features`."""
    counts_df = (
        features_df.select(explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    counts_table = counts_df.toArrow()
    totals = np.zeros(space.buckets, np.int64)
    totals[counts_table["bucket"].to_numpy()] = counts_table["count"].to_numpy()
    return totals


def bucket_log_ratios(
    source_totals: np.ndarray, target_totals: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of smoothed target to source frequency."""
    source_sum, target_sum = (
        float(totals.sum() + len(totals)) for totals in (source_totals, target_totals)
    )
    ratios = (target_totals + 1) * source_sum / ((source_totals + 1) * target_sum)
    return np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def _weighed(features_df: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    broadcast_ratios = features_df.sparkSession.sparkContext.broadcast(log_ratios)

    def sum_log_ratios(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n_features"].to_numpy()
            prefix_sums = np.concatenate(
                [[0], broadcast_ratios.value[batch["buckets"].flatten()].cumsum()]
            )
            weights = prefix_sums[sizes.cumsum()] - prefix_sums[sizes.cumsum() - sizes]
            yield batch.drop_columns("buckets").append_column(
                "weight", pa.array(weights)
            )

    counted_df = features_df.withColumn("n_features", size("buckets").cast("long"))
    schema_df = counted_df.drop("buckets").withColumn("weight", lit(None).cast("long"))
    return counted_df.mapInArrow(sum_log_ratios, schema_df.schema)


def _gumbel_noise(seed: int) -> Column:
    """Return a Gumbel variate that depends only on the seed and the document id."""
    hash_input = concat(
        lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))
    )
    uniform = (
        conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("long") + 0.5
    ) / 2**32
    return floor(-_FIXED_POINT_SCALE * log(-log(uniform)))
