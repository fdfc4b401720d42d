"""Streaming ingestion of text extracts, validated per line since a stream cannot wait for EOF."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketkin.operators.extracts import LINE_KEY, is_data_line, parse_extract_lines
from basketkin.operators.prepare import LINE_COLUMNS
from basketkin.sources.outputs import StagedUpdate
from basketkin.streaming.sinks import updating


def parse_valid_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse each raw extract line independently and return the valid purchase lines."""
    return (
        parse_extract_lines(raw_lines.filter(is_data_line()))
        .filter("good")
        .select(*LINE_COLUMNS)
    )


def load_extracts(raw_lines: DataFrame, output: str) -> DataStreamWriter:
    """Deduplicate data lines, appending valid ones to `lines` and the rest to `quarantine`.

    A line is written only in the first batch that contains it. Unlike `dropDuplicates`, an
    aggregation combines duplicates before the shuffle, so heavy duplication does not cause skew.
    """

    def write_batch(batch_df: DataFrame, update: StagedUpdate, batch_id: int) -> None:
        parsed = parse_extract_lines(batch_df.filter("first_seen = last_seen"))
        update.append(
            "lines", parsed.filter("good").select(*LINE_KEY, *LINE_COLUMNS), batch_id
        )
        update.append(
            "quarantine",
            parsed.filter("NOT good").select(*LINE_KEY, "line_text"),
            batch_id,
        )

    # In a stream this is the batch timestamp, which Spark checkpoints and reuses on retry.
    timestamped = raw_lines.filter(is_data_line()).withColumn(
        "seen", F.current_timestamp()
    )
    deduplicated = timestamped.groupBy(*LINE_KEY).agg(
        F.min("line_text").alias("line_text"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
    return updating(deduplicated, output, write_batch)
