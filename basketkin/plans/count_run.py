"""Stage 2 for large inputs: resumable, multi-pass pair counting.

Each pass counts a subset of the pair matrix's tiles, so it shuffles only that subset, and its
shuffle files are removed when it ends. Completed passes are checkpointed and skipped on restart.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketkin.operators.cooccurrence import cooccurrence
from basketkin.operators.counts import (
    PAIR_TALLIES,
    aggregate_holders,
    holder_totals,
    compute_product_stats,
    with_model_tag,
)
from basketkin.operators.relational import empty_dataframe
from basketkin.operators.tiling import Tiling
from basketkin.session import FREE_SHUFFLE_FILES, clone_session
from basketkin.settings import ModelTag
from basketkin.sources.outputs import OutputFolder, TableMetadata
from basketkin.sources.scratch import scratch_scope
from basketkin.sources.text import files_checksum, read_lines_tsv
from basketkin.sources.warehouse import SCHEMAS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CountRun:
    """Aggregate the delimited text in `source` into the three tagged count tables in `output`.

    Pass n is written to the partition `<output>/pairs/pass_no=<n>`, and `load_counts` rejects the
    table until all passes are complete. The text is read once into the staging table `holders`,
    which is truncated at the end. The run restarts from scratch if the settings or the input
    files' names, sizes or modification times change.
    """

    spark: SparkSession
    source: str
    output: str
    passes: int = 4
    delimiter: str = "\t"
    tag: ModelTag = ModelTag()

    def __post_init__(self) -> None:
        if self.passes < 1:
            raise ValueError("A count needs at least one pass.")

    def execute(self, until: int | None = None) -> list[int]:
        """Run the pending passes, through pass `until` if given, and return their numbers."""
        folder = OutputFolder(
            clone_session(self.spark, FREE_SHUFFLE_FILES), self.output
        )
        settings = {
            "passes": self.passes,
            "delimiter": self.delimiter,
            **asdict(self.tag),
        }
        fingerprint = settings | {"source": files_checksum(self.spark, self.source)}
        if (
            "pairs" not in folder.tables
            or folder.tables["pairs"].details.get("recipe") != fingerprint
        ):
            self._start(folder, fingerprint)
        metadata = folder.tables["pairs"]
        last_pass = self.passes if until is None else min(until, self.passes)
        pending_passes = list(range(metadata.details["finished"] + 1, last_pass + 1))
        for pass_no in pending_passes:
            tiling = Tiling(**metadata.details["tiling"]).part(pass_no - 1, self.passes)
            pairs = cooccurrence(folder.read("holders"), PAIR_TALLIES, plan=tiling)
            with folder.replacing({"pairs": metadata}, complete=pass_no == self.passes):
                self.write_pass(with_model_tag(pairs, self.tag), pass_no)
                metadata.details["finished"] = pass_no
            logger.info("Finished pass %d of %d", pass_no, self.passes)
        if pending_passes and metadata.complete:
            folder.write(
                {
                    "holders": empty_dataframe(
                        folder.spark, folder.read("holders").schema
                    )
                }
            )
        return pending_passes

    def write_pass(self, pairs: DataFrame, pass_no: int) -> None:
        """Write one pass's partition, overwriting any output from an earlier attempt."""
        pairs.write.parquet(f"{self.output}/pairs/pass_no={pass_no}", "overwrite")

    def pairs(self) -> DataFrame:
        """Read the completed pair table, including the `pass_no` partition column."""
        schema_ddl = OutputFolder(self.spark, self.output).read("pairs").schema.toDDL()
        return self.spark.read.schema(f"{schema_ddl}, pass_no int").parquet(
            f"{self.output}/pairs"
        )

    def _start(self, folder: OutputFolder, fingerprint: dict[str, Any]) -> None:
        """Write all tables except the pairs, and pin the tiling so any cluster can resume the run."""
        spark = folder.spark
        pairs_schema = StructType.fromDDL(SCHEMAS["model_pairs"])
        metadata = TableMetadata(pairs_schema.json())
        with folder.replacing({"pairs": metadata}, complete=False), scratch_scope():
            empty_writer = (
                empty_dataframe(spark, pairs_schema)
                .withColumn("pass_no", F.lit(0))
                .write
            )
            empty_writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            empty_writer.option("partitionOverwriteMode", "static")
            empty_writer.parquet(f"{self.output}/pairs", "overwrite", "pass_no")
            lines = read_lines_tsv(spark, self.source, self.delimiter)
            holders = folder.save("holders", aggregate_holders(lines))
            products, workload = compute_product_stats(holders)
            tables = {"totals": holder_totals(holders), "products": products}
            folder.write(
                {name: with_model_tag(df, self.tag) for name, df in tables.items()}
            )
            tiling = Tiling.fit(
                workload, spark.sparkContext.defaultParallelism, self.passes
            )
            metadata.details = {
                "recipe": fingerprint,
                "tiling": asdict(tiling),
                "finished": 0,
            }
