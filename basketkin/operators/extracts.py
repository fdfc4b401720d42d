"""Parse raw text extracts (file_name, line_no, line_text) into typed purchase lines.

Line 1 of a file is its header. Every other line must start with five 64-bit integers, separated by
tabs or another delimiter. Surrounding spaces, extra fields and one trailing carriage return are
allowed.
"""

from __future__ import annotations

import operator
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketkin.operators.prepare import LINE_COLUMNS, LINE_ORDER
from basketkin.operators.relational import preceding_max
from basketkin.sources.scratch import materialize

LINE_KEY = ("file_name", "line_no")

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"


def _escape_delimiter(delimiter: str) -> str:
    if not delimiter or set(delimiter) & set("0123456789+- \r\n"):
        raise ValueError(f"{delimiter!r} cannot stand between integers on a line.")
    return "".join(
        f"\\{char}" if char in string.punctuation else char for char in delimiter
    )


def line_pattern(delimiter: str = "\t") -> str:
    """Return a regex that matches a valid data line, compatible with both Java and RE2."""
    sep = _escape_delimiter(delimiter)
    return rf"\A({_INTEGER_PATTERN}{sep}){{4}}{_INTEGER_PATTERN}({sep}|\r?\z)"


def is_data_line() -> Column:
    return F.col("line_no") != 1


def parse_extract_lines(raw: DataFrame, delimiter: str = "\t") -> DataFrame:
    """Add the `good` flag and the five integer columns, which are all null for an invalid line."""
    text = F.col("line_text")
    split = F.split(text, _escape_delimiter(delimiter), 6)
    fields = raw.withColumn(
        "_fields", F.when(text.rlike(line_pattern(delimiter)), split)
    )
    int_cols = {
        name: F.get("_fields", position).try_cast("bigint")
        for position, name in enumerate(LINE_COLUMNS)
    }
    is_valid = reduce(operator.and_, (F.col(name).isNotNull() for name in LINE_COLUMNS))
    values = [F.when(is_valid, F.col(name)).alias(name) for name in LINE_COLUMNS]
    return fields.withColumns(int_cols).select(
        *raw.columns, is_valid.alias("good"), *values
    )


@dataclass(frozen=True)
class ValidatedExtracts:
    """Validation result: lines from accepted files, quarantined lines and rejected files."""

    lines: DataFrame
    quarantine: DataFrame
    refused_files: DataFrame


def validate_extracts(raw: DataFrame, delimiter: str = "\t") -> ValidatedExtracts:
    """Accept or reject each file as a whole. Redelivered lines are deduplicated."""
    parsed = parse_extract_lines(raw.filter(is_data_line()), delimiter)
    pruned = parsed.withColumn("line_text", F.when(~F.col("good"), F.col("line_text")))
    parsed = materialize(pruned.distinct())
    quarantine = parsed.filter(~F.col("good")).select(*LINE_KEY, "line_text")
    rejected = materialize(
        quarantine.groupBy("file_name").agg(
            F.count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line")
        )
    )
    accepted = parsed.join(rejected, "file_name", "left_anti").select(
        *LINE_KEY, *LINE_COLUMNS
    )
    return ValidatedExtracts(accepted, quarantine, rejected)


def audit_extracts(raw: DataFrame, delimiter: str = "\t") -> DataFrame:
    """Report invalid lines, missing headers and sort order violations per file."""
    parsed = parse_extract_lines(raw.distinct(), delimiter)
    is_valid = is_data_line() & F.col("good")
    is_invalid = is_data_line() & ~F.col("good")
    with_previous = preceding_max(
        parsed.select(*LINE_KEY, "good", F.struct(*LINE_ORDER).alias("sort_key")),
        keys=["file_name"],
        order=["line_no"],
        value=F.when(is_valid, F.struct("line_no", "sort_key")),
        name="previous",
    )
    out_of_order = is_valid & (F.col("sort_key") < F.col("previous.sort_key"))
    return with_previous.groupBy("file_name").agg(
        F.count_if(is_data_line()).alias("data_lines"),
        F.count_if(is_invalid).alias("bad_lines"),
        F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
        F.bool_and(is_data_line() | F.col("good")).alias("header_missing"),
        F.count_if(out_of_order).alias("order_breaks"),
        F.bool_and(~is_invalid).alias("accepted"),
    )
