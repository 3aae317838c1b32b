"""Report queries that run the corpus operators on a directory of tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from smelthouse.llm.domains import train_domain_classifier
from smelthouse.llm.exact_dedup import label_exact_duplicates
from smelthouse.llm.languages import identify_languages
from smelthouse.llm.lexicon import learn_lexicon
from smelthouse.llm.licenses import find_notices
from smelthouse.llm.minhash import MinHash
from smelthouse.llm.mixing import plan_mixture
from smelthouse.llm.near_dedup import label_near_duplicates
from smelthouse.llm.packing import pack_pieces
from smelthouse.llm.suffixes.dedup import remove_repeated_passages
from smelthouse.llm.tokens import token_pieces

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
TARGET_WEIGHTS = {"clean": 0.90, "junk": 0.06, "toxic": 0.04}
LICENSE_NAMES = ("mit license", "apache license", "general public license")
GENERIC_SECRETS = ("assign", "access", "hex")

# Reference implementation of exact_copies in plain SQL (DuckDB dialect).
EXACT_DUPLICATES_SQL = """
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(whole) AS text_sha256
FROM (
    SELECT doc_id, whole, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
    WINDOW copies AS (PARTITION BY whole)
)
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posteriors, and the sampling rate and copy count needed to reach the target weights."""
    plan = quality_mixture(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    posteriors = [
        F.col("posteriors")[index].alias(f"p_{domain}")
        for index, domain in enumerate(TARGET_WEIGHTS)
    ]
    return plan.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def quality_mixture(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Plan a mixture the size of the corpus. Labels map to toxic if flagged, otherwise to clean or junk by quality."""
    by_quality = F.when(F.col("quality") == 0, "junk").when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), "clean"
    )
    labelled = labels.select(
        "doc_id",
        F.when(F.col("toxic") == 1, "toxic").otherwise(by_quality).alias("domain"),
    )
    return plan_mixture(
        documents,
        train_domain_classifier(documents, labelled, list(TARGET_WEIGHTS)),
        TARGET_WEIGHTS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining text."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_table(spark, data_dir), window=50).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its cluster at 85% three-word shingle similarity, marking the smallest id as kept."""
    return label_near_duplicates(
        read_table(spark, data_dir), MinHash(shingle_words=3, threshold=0.85)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its exact-duplicate group's size and largest id, marking that id as kept."""
    return label_exact_duplicates(read_table(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact matches of the three main licence names, and all licences detected in it."""
    with_notices = find_notices(read_table(spark, data_dir))
    exact_matches = F.filter(
        "notices",
        lambda notice: notice["phrase"].isin(*LICENSE_NAMES) & (notice["edits"] == 0),
    )
    return with_notices.withColumn("named", exact_matches).select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"),
        _join_sorted_distinct(F.col("named.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
        _format_spans(F.col("notices"), "label").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of them and marking the rest ``held_out``."""
    documents = read_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, learn_lexicon(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    return packing_plan(read_table(spark, data_dir))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences with EOS id 0. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = token_pieces(
        documents,
        tokenizer_file,
        SEQUENCE_LENGTH,
        end_id=0,
        word_by_word=True,
        with_ids=False,
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH)


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def _format_spans(spans: Column, field: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[field], span["start"], span["end"]),
        ),
        ",",
    )
