"""Jobs that run the three pipeline stages, individually or end to end."""

from __future__ import annotations

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketkin.operators.counts import count_model, tag_model
from basketkin.operators.extracts import ValidatedExtracts, validate_extracts
from basketkin.operators.prepare import LINE_COLUMNS, at_grain, order_lines
from basketkin.operators.relational import union_all
from basketkin.operators.scoring import MEASURES, score_model, score_pairs
from basketkin.plans.count_run import CountRun
from basketkin.plans.inputs import Retailer
from basketkin.plans.run import ModelRun, write_scores
from basketkin.session import create_sized_session
from basketkin.settings import (
    Limits,
    LineColumns,
    ModelSettings,
    ModelTag,
    SalesColumns,
)
from basketkin.sources import files
from basketkin.sources.models import (
    load_counts,
    load_scores,
    register_counts,
    save_counts,
)
from basketkin.sources.outputs import OutputFolder
from basketkin.sources.scratch import scratch_scope
from basketkin.sources.text import read_lines_tsv, read_raw_lines, write_lines_tsv

logger = logging.getLogger(__name__)

ORDER_COLUMNS = SalesColumns(
    store="l_suppkey",
    product="l_partkey",
    customer="o_custkey",
    basket="l_orderkey",
    date="o_orderdate",
)


def build_purchase_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
    delimiter: str = "\t",
) -> DataFrame:
    """Stage 1: export a year of known customers' purchase lines as sorted text and read it back."""
    retailer = Retailer(spark, data_dir, settings)
    output = retailer.output(output)
    with scratch_scope():
        rows_written = write_lines_tsv(retailer.purchase_lines, output, delimiter)
    logger.info("Exported %d purchase lines to %s", rows_written, output)
    return read_lines_tsv(spark, output, delimiter)


def _write_validated_extracts(
    validated: ValidatedExtracts, output: str, **tables: DataFrame
) -> None:
    """Write tables derived from extracts, plus the quarantined lines and list of rejected files."""
    error_tables = {
        "quarantine": validated.quarantine,
        "refused_files": validated.refused_files,
    }
    row_counts = OutputFolder(validated.lines.sparkSession, output).write(
        tables | error_tables
    )
    if row_counts["refused_files"]:
        logger.warning(
            "Refused %d files; see %s/refused_files",
            row_counts["refused_files"],
            output,
        )


def read_purchase_files(
    spark: SparkSession, data_dir: str, output: str | None = None, delimiter: str = "\t"
) -> DataFrame:
    """Load text extracts into a typed table, rejecting any file that contains a malformed line.

    Writes `lines`, `quarantine` (the malformed lines) and `refused_files`.
    """
    retailer = Retailer(spark, data_dir)
    output = retailer.output(output)
    with scratch_scope():
        validated = validate_extracts(retailer.table("purchase_files"), delimiter)
        _write_validated_extracts(validated, output, lines=validated.lines)
    return OutputFolder(spark, output).read("lines")


def _count_extracts(
    raw_lines: DataFrame, output: str, tag: ModelTag, delimiter: str
) -> None:
    validated = validate_extracts(raw_lines, delimiter)
    _write_validated_extracts(
        validated, output, **tag_model(count_model(validated.lines), tag).tables()
    )


def count_model_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tag: ModelTag = ModelTag(1, "files"),
    delimiter: str = "\t",
) -> DataFrame:
    """Stage 2: aggregate the accepted extracts into three count tables and return the pairs.

    The tables are written to `<output>/totals`, `products` and `pairs`, and registered in this
    session as the views `counted_totals`, `counted_products` and `counted_pairs`.
    """
    retailer = Retailer(spark, data_dir)
    output = retailer.output(output)
    with scratch_scope():
        _count_extracts(retailer.table("purchase_files"), output, tag, delimiter)
    stored_counts = load_counts(spark, output)
    register_counts(stored_counts)
    return stored_counts.pairs


def count_in_passes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    passes: int = 4,
    delimiter: str = "\t",
    tag: ModelTag = ModelTag(1, "files"),
) -> DataFrame:
    """Stage 2 for very large text inputs: count pairs in passes; rerun to resume if interrupted.

    `data_dir` contains a stage 1 export or files in the same format. A malformed line fails the job.
    With n passes, shuffle data on disk at any time is about 1 / n of that of a single-pass count.
    """
    output = Retailer(spark, data_dir).output(output)
    run = CountRun(spark, str(data_dir), output, passes, delimiter, tag)
    run.execute()
    return run.pairs()


def score_stored_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Stage 3: score the stored counts of every model and write a single scores table.

    `data_dir` is a warehouse, or the folder to which a counting job wrote its three tables.
    """
    retailer = Retailer(spark, data_dir)
    output = retailer.output(output)
    write_scores(retailer.stored_counts(), output, limits)
    return load_scores(spark, output)


def score_purchase_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tag: ModelTag = ModelTag(1, "files"),
    limits: Limits = Limits(),
    format: str = "text",
    columns: LineColumns = LineColumns(),
    delimiter: str = "\t",
) -> DataFrame:
    """Run stages 2 and 3 on prepared purchase lines, from text files or a five-column table.

    `data_dir` points directly to the lines. Text files with a malformed or blank line are rejected
    and recorded in `refused_files` and `quarantine`. For any other `format`, such as Parquet,
    `columns` names the key columns and a null key raises an error. `<output>/totals`, `products`,
    `pairs` and `scores` are plain Parquet tables that are overwritten on each run.
    """
    output = Retailer(spark, data_dir).output(output)
    session = create_sized_session(spark, files.size(spark, str(data_dir)))
    with scratch_scope():
        if format == "text":
            _count_extracts(read_raw_lines(session, data_dir), output, tag, delimiter)
        else:
            keys = [
                F.coalesce(key, F.raise_error(f"Null in {key}"))
                for key in astuple(columns)
            ]
            lines = (
                session.read.load(str(data_dir), format)
                .select(keys)
                .toDF(*LINE_COLUMNS)
            )
            save_counts(tag_model(count_model(lines), tag), output, shared=False)
    write_scores(Retailer(spark, output).stored_counts(), output, limits, shared=False)
    return load_scores(spark, output)


def _create_sales_run(
    retailer: Retailer, output: str | None, tag: ModelTag = ModelTag()
) -> ModelRun:
    options = {
        name: value
        for name, value in vars(retailer.settings).items()
        if name != "cutoffs"
    }
    return ModelRun(
        retailer.sales(), retailer.calendar(), retailer.output(output), tag, **options
    )


def score_sales_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tag: ModelTag = ModelTag(1, "sales"),
    settings: ModelSettings = ModelSettings(),
    resume: bool = False,
) -> DataFrame:
    """Run all three stages on raw sales lines and write each pair's similarity and role indexes."""
    run = _create_sales_run(Retailer(spark, data_dir, settings), output, tag)
    run.execute(resume)
    return run.scores().drop("model_id")


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test recovery: simulate a failure during scoring, resume the run and check the outputs.

    Returns each output's row count, a control total, and whether the resumed run reused it.
    """
    run = _create_sales_run(Retailer(spark, data_dir), output)
    run.execute(until="counts")
    # Simulate an interrupted write: only one direction of each pair, not marked as complete.
    partial_scores = score_pairs(run.counts()).select(
        "model_id", "product_a", "product_b", *MEASURES
    )
    scores_folder = OutputFolder(spark, run.path("scores"))
    scores_folder.write({"scores": partial_scores}, complete=False)

    reports = run.execute(resume=True)
    if not all(report.reused for report in run.execute(resume=True).values()):
        raise RuntimeError("Restarting the finished run made one of its outputs again.")
    reused = {
        name: report.reused for report in reports.values() for name in report.rows
    }
    tables = {"lines": run.lines(), **run.counts().tables(), "scores": run.scores()}
    control_columns = {
        "lines": F.col("week_id"),
        "totals": F.col("total_baskets"),
        "products": F.col("customer_count"),
        "pairs": F.col("customers_both"),
        "scores": F.col("similarity_index") + F.col("role_index"),
    }
    return union_all(
        table.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("n_rows"),
            F.zeroifnull(F.sum(control_columns[name])).alias("control_sum"),
            F.lit(reused[name]).alias("reused"),
        )
        for name, table in tables.items()
    )


def score_order_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score brand pairs from order data with no calendar table, treating suppliers as stores."""
    retailer = Retailer(spark, data_dir)
    orders = retailer.table("orders")
    items = retailer.table("lineitem")
    lines = order_lines(orders, items, "o_orderkey", ORDER_COLUMNS)
    brand_lines = at_grain(lines, retailer.table("part"), "p_brand", key="p_partkey")
    scores = score_model(count_model(brand_lines))
    return scores.withColumnsRenamed({"product_a": "brand_a", "product_b": "brand_b"})
