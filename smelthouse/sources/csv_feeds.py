"""Strict parsing of the CSV feeds: comma-separated, unquoted, with one header line and positional fields.

Spark's CSV reader is too permissive for a raw layer. It silently drops lines of spaces, accepts ``+5`` as a
number and does not report why it rejected a line. Files are therefore read as text, still split across tasks,
and each line is validated and cast using column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from smelthouse.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, table_schema
from smelthouse.storage.scratch import pin

MAX_TEXT_LENGTH = 50

ACCEPTED = "accepted"
REJECTED = "rejected"
LINES_SCHEMA = table_schema(source_file=TEXT, line_text=TEXT)

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Required format for each type. The cast then validates numeric ranges and calendar dates.
_TYPE_PATTERNS = {
    TEXT: "[^,]+",
    INT: _INTEGER_PATTERN,
    BIGINT: _INTEGER_PATTERN,
    DATE: _DATE_PATTERN,
    TIMESTAMP: f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}

# Fast path: values matching these patterns are always valid, so nearly all lines need only one regex match.
_SAFE_DATE_PATTERN = "[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
_SAFE_TYPE_PATTERNS = {
    TEXT: f"[^,]{{1,{MAX_TEXT_LENGTH}}}",
    INT: "-?[0-9]{1,9}",
    BIGINT: "-?[0-9]{1,18}",
    DATE: _SAFE_DATE_PATTERN,
    TIMESTAMP: f"{_SAFE_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}


class ParseResult(NamedTuple):
    """A feed's typed rows, and its rejected lines with their rejection reasons."""

    accepted: DataFrame
    rejected: DataFrame


def extract_data_lines(text_df: DataFrame, source_file: Column) -> DataFrame:
    """Return ``source_file`` and ``line_text`` for each line, excluding headers and empty lines.

    ``text_df`` must come directly from the batch or streaming text reader. The reader provides no line numbers,
    and adding them with a window would require a full shuffle. Since a task reads a file's lines in order, the
    header is identified as the first line of the block at offset 0. A trailing carriage return is stripped;
    any other is kept as part of the value.
    """

    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_block_id = None
        for batch in filter(len, batches):
            block_ids = batch["block"].to_numpy()
            is_block_start = np.append(
                block_ids[0] != last_block_id, block_ids[1:] != block_ids[:-1]
            )
            is_header = is_block_start & (batch["offset"].to_numpy() == 0)
            last_block_id = block_ids[-1]
            lines = batch["line_text"]
            stripped = pc.if_else(
                pc.ends_with(lines, "\r"), pc.utf8_slice_codeunits(lines, 0, -1), lines
            )
            yield pa.record_batch(
                {"source_file": batch["source_file"], "line_text": stripped}
            ).filter(~is_header)

    lines_with_metadata = text_df.select(
        source_file.alias("source_file"),
        F.col("value").alias("line_text"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_block_start").alias("offset"),
    )
    return lines_with_metadata.mapInArrow(skip_headers, LINES_SCHEMA).filter(
        "line_text != ''"
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``line_text`` and parse it into typed columns. Other columns pass through.

    Accepted lines populate the columns of ``schema``, with empty fields as null. Rejected lines keep their
    ``line_text`` instead and get the first applicable ``reason``: ``field_count``, ``bad_value`` or
    ``too_long``. The ``outcome`` column marks each line as accepted or rejected.
    """
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    raw_fields = {
        field.name: F.get("_fields", position) for position, field in enumerate(schema)
    }
    typed_fields = {
        field.name: F.nullif(raw_fields[field.name], F.lit("")).try_cast(field.dataType)
        for field in schema
    }
    validated_df = (
        lines.withColumn("_fields", F.split("line_text", ","))
        .withColumns(typed_fields)
        .withColumn("reason", _rejection_reason(schema, raw_fields))
    )
    is_accepted = F.isnull("reason")
    return validated_df.select(
        *[F.when(is_accepted, F.col(name)).alias(name) for name in schema.names],
        *passthrough_cols,
        F.when(~is_accepted, F.col("line_text")).alias("line_text"),
        "reason",
        F.when(is_accepted, ACCEPTED).otherwise(REJECTED).alias("outcome"),
    )


def split_by_outcome(parsed_df: DataFrame, schema: StructType) -> ParseResult:
    """Split parsed lines into accepted and rejected, materializing them first to avoid reparsing downstream."""
    lines = pin(parsed_df)
    return ParseResult(
        lines.filter(F.col("outcome") == ACCEPTED).select(*schema.names),
        lines.filter(F.col("outcome") == REJECTED).drop(*schema.names, "outcome"),
    )


def _rejection_reason(schema: StructType, raw_fields: Mapping[str, Column]) -> Column:
    bad_value = ~_matches_type_patterns(schema, _TYPE_PATTERNS)
    too_long = F.lit(False)
    for field in schema:
        if field.dataType == TEXT:
            too_long |= F.length(field.name) > MAX_TEXT_LENGTH
        else:
            bad_value |= F.isnull(field.name) & (raw_fields[field.name] != "")
    return (
        F.when(_matches_type_patterns(schema, _SAFE_TYPE_PATTERNS), None)
        .when(F.size("_fields") != len(schema), "field_count")
        .when(bad_value, "bad_value")
        .when(too_long, "too_long")
    )


def _matches_type_patterns(
    schema: StructType, type_patterns: Mapping[DataType, str]
) -> Column:
    """Check that every field in the line is empty or matches the regex for its type in ``type_patterns``."""
    pattern = ",".join(f"(?:{type_patterns[field.dataType]})?" for field in schema)
    return F.col("line_text").rlike(rf"\A{pattern}\z")
