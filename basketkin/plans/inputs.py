"""Input datasets shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketkin.operators.counts import BY_MODEL, CountModel, count_baskets, count_model
from basketkin.operators.prepare import (
    AggregatedBaskets,
    ResolvedSales,
    attach_week,
    basket_lines,
    gather_baskets,
    scan_sales,
    resolve_sales,
    week_span,
)
from basketkin.operators.ranging import delisted_products
from basketkin.operators.scoring import score_model, score_pairs
from basketkin.session import UNSORTED_BUCKETS, create_sized_session
from basketkin.settings import ModelSettings, SalesColumns, WeekWindow
from basketkin.sources import files
from basketkin.sources.models import COUNT_TABLES, load_counts
from basketkin.sources.outputs import OutputFolder
from basketkin.sources.scratch import materialize, scratch_folder
from basketkin.sources.warehouse import Warehouse

GRAINS = {
    "brand": "brand_name",
    "section": "section_name",
    "category": "category_name",
    "department": "department_name",
}


@dataclass(frozen=True)
class Retailer(Warehouse):
    """A warehouse with accessors for the model year's sales and the stored models."""

    settings: ModelSettings = ModelSettings()

    def output(self, output_dir: str | None) -> str:
        return str(output_dir) if output_dir else scratch_folder(self.spark, "output")

    def dated_sales(self, keep: Sequence[str] = ()) -> DataFrame:
        columns = self.settings.columns
        return attach_week(
            scan_sales(self.sales(), columns, keep), self.calendar(), columns
        )

    @cached_property
    def session(self) -> SparkSession:
        """The session for processing sales lines, with parallelism scaled to the input size."""
        input_size = files.size(self.spark, self.path("store_sales"))
        return create_sized_session(self.spark, input_size, UNSORTED_BUCKETS)

    def sales(self, spark: SparkSession | None = None) -> DataFrame:
        """Read the raw sales lines using `spark` if given, otherwise `self.session`."""
        warehouse = Warehouse(spark or self.session, self.folder)
        return warehouse.table(
            "store_sales", declared=self.settings.columns == SalesColumns()
        )

    def calendar(self) -> DataFrame:
        return self.table("date_dim", declared=self.settings.columns == SalesColumns())

    @cached_property
    def settled(self) -> ResolvedSales:
        return resolve_sales(self.dated_sales())

    @cached_property
    def gathered(self) -> AggregatedBaskets:
        return gather_baskets(self.dated_sales())

    @cached_property
    def window(self) -> WeekWindow:
        cached_spans = [
            vars(self)[attr].span
            for attr in ("settled", "gathered")
            if attr in vars(self)
        ]
        span = cached_spans[0] if cached_spans else week_span(self.dated_sales())
        return span.opening(self.settings.skip_weeks, self.settings.weeks)

    @property
    def purchase_lines(self) -> DataFrame:
        """The year's purchase lines, evaluated lazily, for jobs that read them once."""
        return self.settled.within(self.window)

    @cached_property
    def lines(self) -> DataFrame:
        """The year's purchase lines, materialized, for jobs that read them repeatedly."""
        return materialize(self.purchase_lines)

    @property
    def purchases(self) -> DataFrame:
        """The year's deduplicated purchase lines, cheap to reread or use alongside the counts."""
        return basket_lines(self.gathered.within(self.window))

    def year_counts(self, min_customers: int = 1) -> CountModel:
        """Build the year's three count tables from materialized `lines` or a single sales scan."""
        if "lines" in vars(self) and "gathered" not in vars(self):
            return count_model(self.lines, min_customers=min_customers)
        return count_baskets(self.gathered.within(self.window), min_customers)

    def latest_pairs(self) -> DataFrame:
        """Return the latest complete year's scores, with one row per unordered pair."""
        latest_baskets = self.gathered.within(
            self.gathered.span.closing(weeks=self.settings.weeks)
        )
        return score_pairs(count_baskets(latest_baskets), self.settings.limits)

    def year_pairs(self) -> DataFrame:
        """Return the year's scores, with one row per unordered pair."""
        return score_pairs(self.year_counts(), self.settings.limits)

    @cached_property
    def related_counts(self) -> CountModel:
        """The year's counts, excluding pairs that cannot qualify as similar.

        A pair whose shared customer count is at or below the limit either has too little support
        to score or has a higher expected count, and so scores below 100. This applies to most
        pairs, which are pruned within their tile unless the cutoff is below 100.
        """
        limits = self.settings.limits
        cutoffs = self.settings.cutoffs
        min_customers = (
            limits.similarity_customers + 1 if cutoffs.similarity >= 100 else 1
        )
        return self.year_counts(min_customers=max(min_customers, 1))

    def related_scores(self) -> DataFrame:
        """Return the year's scores in both directions, covering at least all similar pairs."""
        return score_model(self.related_counts, self.settings.limits)

    def stored_counts(self) -> CountModel:
        """Load counts from a counting job's output if present, else the warehouse's model tables."""
        if OutputFolder(self.spark, self.folder).tables.keys() >= set(COUNT_TABLES):
            return load_counts(self.spark, self.folder)
        tables = [self.table(f"model_{name}") for name in COUNT_TABLES]
        return CountModel(*tables, by=BY_MODEL)

    def stored_pairs(self) -> DataFrame:
        """Return every stored model's scores, with one row per unordered pair."""
        return score_pairs(self.stored_counts())

    def stored_scores(self) -> DataFrame:
        """Return every stored model's scores, with each pair in both directions."""
        return score_model(self.stored_counts())

    def catalog(self) -> DataFrame:
        return self.table("product_dim")

    def delisted(self) -> DataFrame:
        return delisted_products(self.catalog())
