"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the table directory. All stages except the last
return input rows with every column preserved, regardless of column names. Every stage accepts an empty
DataFrame, and texts are never truncated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smelthouse.llm.exact_dedup import drop_exact_duplicates
from smelthouse.llm.languages import keep_cross_validated
from smelthouse.llm.minhash import MinHash
from smelthouse.llm.mixing import apply_mixture
from smelthouse.llm.near_dedup import drop_near_duplicates
from smelthouse.llm.queries import packing_plan, quality_mixture, read_table
from smelthouse.llm.staging import shuffle_cleanup
from smelthouse.storage.scratch import materialize_step, release_materialized


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labeled rows and drop texts without a confident prediction.

    Null texts, empty texts and texts without letters are also dropped; if no row is labeled, only these are dropped.
    A null ``lang`` or id does not exclude a row, and duplicate rows are kept or dropped together. Scoring is
    cross-validated, so a row's own ``lang`` label does not guarantee that it is kept.
    """
    return keep_cross_validated(docs, min_score=0.5)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the row with the smallest id in each.

    Null texts and texts without words are all kept. A row with a null id is kept only if its cluster has no id.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample junk and toxic documents and upsample clean ones to match the target token weights.

    Domains are learned from the ``labels`` table. With no usable labels, every row is kept once. Duplicate rows
    get the same number of copies, and rows with a null text or id are scored like any other.
    """
    return apply_mixture(
        docs, quality_mixture(docs, read_table(spark, sf_dir, "labels"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token chunks into sequences, treating copies separately. A null text yields only an end token."""
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to the shared directory for the next stage.

    A stage's input and intermediate tables are released once its output is written, so only the final output remains.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        with shuffle_cleanup(spark):
            output_df = materialize_step(partial(stage, spark, docs, sf_dir))
        release_materialized(docs)
        docs = output_df
    return docs
