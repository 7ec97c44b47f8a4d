"""Calendar months, represented as month-end dates, and ranges of months."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from turnpoint.functions.literals import literal


def month_end(year: int, month: int) -> date:
    """Return the last day of a month."""
    return date(year, month, calendar.monthrange(year, month)[1])


def parse_month(text: str) -> date:
    """Parse YYYY-MM or YYYY-MM-DD into a month-end date."""
    year, month = text.split("-")[:2]
    return month_end(int(year), int(month))


def month_ordinal(column: str = "month") -> str:
    """Return a month index in which consecutive months differ by one."""
    return f"(year({column}) * 12 + month({column}))"


@dataclass(frozen=True)
class Period:
    """An inclusive range of months from ``first`` to ``last``. ``None`` means unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a range such as '2018-01:2022-12'; either bound may be omitted."""
        first, last = (
            parse_month(bound) if bound else None for bound in text.split(":")
        )
        return cls(first, last)

    @classmethod
    def of_year(cls, year: int) -> Period:
        """Return the period covering one calendar year."""
        return cls(month_end(year, 1), month_end(year, 12))

    def holds(self, column: str = "month") -> str:
        """Return a SQL predicate that checks whether a month-end column is within the period."""
        bounds = [(">=", self.first), ("<=", self.last)]
        conditions = [
            f"{column} {operator} {literal(bound)}"
            for operator, bound in bounds
            if bound
        ]
        return f"({' AND '.join(conditions) or 'true'})"

    def __str__(self) -> str:
        return ":".join(
            f"{bound:%Y-%m}" if bound else "" for bound in (self.first, self.last)
        )


ALL_MONTHS = Period()
