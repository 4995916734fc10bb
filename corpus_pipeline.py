"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return documents with
their input columns preserved, regardless of column names. In every stage, null text is treated as
empty, a null id, language or source is treated as a regular value, text is never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from curbrate.llm.boilerplate import remove_boilerplate
from curbrate.llm.mixing import apply_mix
from curbrate.llm.quality import drop_rejected, evaluate_quality
from curbrate.llm.queries import packing_layout, plan_production_mix
from curbrate.llm.simhash import drop_near_duplicates
from curbrate.llm.tables import read_table
from curbrate.workspace import materialize, scaffolding


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and outlier documents. Duplicate rows get the same result."""
    return drop_rejected(docs, evaluate_quality(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources. All rows are kept, even duplicate or emptied ones.

    Exact duplicates of a full text count as one source, so the next stage can keep one of them.
    """
    return remove_boilerplate(docs, count_column=None, copies_count_once=True)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each group of near-duplicates, keeping one row with the smallest id.

    Distinct texts that tie for the smallest id, or whose ids are all null, are each kept once.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, preserving their ids."""
    return apply_mix(docs, plan_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence, once per copy of a repeated document."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_well_formed),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scaffolding(spark, last_name) as persist_result:
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return persist_result(last_stage(spark, docs, sf_dir))
