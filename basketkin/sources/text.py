"""Purchase lines as delimited text: store, product, customer, basket and week, with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketkin.kernels.delimited import parse_files
from basketkin.operators.extracts import line_pattern
from basketkin.operators.prepare import LINE_COLUMNS, sort_lines
from basketkin.sources.outputs import OutputFolder
from basketkin.sources.scratch import materialize

# Spark pads part numbers to five digits; beyond that, file name order would not match row order.
MAX_FILES = 100_000


def write_lines_tsv(lines: DataFrame, path: str, separator: str = "\t") -> int:
    """Export lines to `<path>/lines`, overwriting any previous export, and return the row count.

    Read in file name order, the rows are sorted by customer, basket and product.
    """
    tables = {"lines": sort_lines(lines.select(*LINE_COLUMNS), MAX_FILES)}
    folder = OutputFolder(lines.sparkSession, path)
    return folder.write(tables, format="csv", sep=separator, header=True)["lines"]


def resolve_export_path(spark: SparkSession, path: str) -> str:
    """Return the data folder of the export at `path`, or `path` itself for external files."""
    folder = OutputFolder(spark, path)
    if "lines" not in folder.tables:
        return folder.path
    if not folder.has("lines"):
        raise FileNotFoundError(f"The export in {path} was not finished.")
    return f"{folder.path}/lines"


def files_checksum(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and mtimes of exported or external files without reading them."""
    listing = spark.read.format("binaryFile").load(resolve_export_path(spark, path))
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_lines_tsv(spark: SparkSession, path: str, separator: str = "\t") -> DataFrame:
    """Read exported or external files by column position, ignoring fields after the fifth.

    Each file's header line is skipped. After that, a blank line or a missing, empty or non-integer
    field fails the job rather than silently dropping data from the model. Spark's CSV reader would
    skip blank lines, so the files are scanned as plain text.
    """
    columns = LINE_COLUMNS
    pattern = line_pattern(separator)
    raw = spark.read.text(resolve_export_path(spark, path)).select(
        F.col("_metadata.file_path").alias("file"),
        (F.col("_metadata.file_block_start") == 0).alias("opens_file"),
        F.col("value").alias("line"),
    )
    schema = ", ".join(f"{name} bigint" for name in columns)
    return raw.mapInArrow(
        lambda batches: parse_files(batches, columns, separator, pattern), schema
    )


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all lines under a folder as `file_name`, `line_no` and `line_text`.

    LF is the only line separator. Large files are read in splits, and the window that numbers the
    lines runs only over per-split statistics.
    """
    raw = spark.read.text(str(folder), lineSep="\n", recursiveFileLookup=True)
    lines = materialize(
        raw.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    split_key = ["file_name", "split"]
    stats = lines.groupBy(split_key).agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = materialize(
        stats.select(*split_key, (last_line_no - F.col("last")).alias("shift"))
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return lines.join(offsets, split_key).select("file_name", line_no, "line_text")
