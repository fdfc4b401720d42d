"""Run configuration: column mappings, week window, support thresholds and cutoffs."""

from __future__ import annotations

from dataclasses import dataclass

WEEKS_PER_YEAR = 52


@dataclass(frozen=True)
class SalesColumns:
    """Column names for the sales and calendar tables. The defaults match TPC-DS."""

    store: str = "ss_store_sk"
    product: str = "ss_item_sk"
    customer: str = "ss_customer_sk"
    basket: str = "ss_ticket_number"
    date: str = "ss_sold_date_sk"
    quantity: str = "ss_quantity"
    price: str = "ss_sales_price"
    loaded_at: str = "ss_loaded_at"
    calendar_key: str = "d_date_sk"
    calendar_day: str = "d_date"
    calendar_week: str = "d_week_seq"


@dataclass(frozen=True)
class LineColumns:
    """Names of the five key columns in a table of prepared purchase lines."""

    store: str = "store_id"
    product: str = "product_id"
    customer: str = "customer_id"
    basket: str = "basket_id"
    week: str = "week_id"


@dataclass(frozen=True)
class WeekWindow:
    """An inclusive range of week numbers. The window is empty if its bounds are unset."""

    start: int | None = None
    end: int | None = None

    @property
    def length(self) -> int:
        return 0 if self.start is None else max(0, self.end - self.start + 1)

    def opening(self, skip_weeks: int = 1, weeks: int = WEEKS_PER_YEAR) -> WeekWindow:
        """Return the `weeks` weeks after the first `skip_weeks`, which are usually incomplete."""
        if self.start is None:
            return self
        return WeekWindow(self.start + skip_weeks, self.start + skip_weeks + weeks - 1)

    def closing(self, skip_weeks: int = 1, weeks: int = WEEKS_PER_YEAR) -> WeekWindow:
        """Return the `weeks` weeks before the last `skip_weeks`, which are usually incomplete."""
        if self.end is None:
            return self
        return WeekWindow(self.end - skip_weeks - weeks + 1, self.end - skip_weeks)


@dataclass(frozen=True)
class ModelTag:
    """Identifies one run's counts so that multiple runs can share the same tables."""

    model_id: int = 1
    model_desc: str | None = None


@dataclass(frozen=True)
class Limits:
    """Support thresholds. Counts at or below these values are too low to score.

    `week_offset` is added to the denominator of the week correction and to the reported week
    count. With 1, two products sold all year get a correction of 52/53; with 0 they get 1.
    """

    similarity_customers: int = 5
    role_customers: int = 5
    role_baskets: int = 10
    week_offset: int = 1


@dataclass(frozen=True)
class Cutoffs:
    """Index values treated as neutral when classifying pairs."""

    similarity: int = 100
    role: int = 100

    def __post_init__(self) -> None:
        if min(self.similarity, self.role) < 0:
            raise ValueError(
                "Cut-offs cannot be negative: negative indexes are reason codes."
            )


@dataclass(frozen=True)
class ModelSettings:
    """All settings for scoring a year of sales and interpreting the scores."""

    columns: SalesColumns = SalesColumns()
    skip_weeks: int = 1
    weeks: int = WEEKS_PER_YEAR
    limits: Limits = Limits()
    cutoffs: Cutoffs = Cutoffs()
