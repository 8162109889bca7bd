"""Business and date filters that define the scope of the preparation job."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple


class DateRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date


@dataclass(frozen=True)
class Scope:
    """Source data filters. The defaults select the main chain's apparel in fiscal 2017.

    Attributes:
        unit_keywords: A business unit is in scope if its name contains one of these.
        group: The merchandise group.
        chain: The store chain.
        store_formats: The store formats whose POS lines are included.
        excluded_divisions: The divisions whose POS lines are excluded.
        receipt_days: The range of receipt dates to include.
        stock_days: The range of week-ending dates to include for inventory positions.
        first_sale_day: The start date for store sales. Member sales start one day later.
        fiscal_year: Sales are included from this year's first week. Inventory alone marks a product
            as offered only within this year.
        count_master_repeats: Whether a POS line counts once per matching master row, as in a plain
            join. Disable it to count duplicate master rows once.
    """

    unit_keywords: tuple[str, ...] = ("APPAREL", "TOOL", "HOME")
    group: int = 803
    chain: str = "S"
    store_formats: tuple[str, ...] = ("A", "B", "C", "D", "M")
    excluded_divisions: tuple[int, ...] = (0, 79)
    receipt_days: DateRange = DateRange(date(2017, 1, 29), date(2018, 1, 27))
    stock_days: DateRange = DateRange(date(2017, 2, 5), date(2018, 2, 3))
    first_sale_day: date = date(2017, 1, 1)
    fiscal_year: int = 2017
    count_master_repeats: bool = True


DEFAULT_SCOPE = Scope()
