"""Line catalog: metadata that controls how reports label, nest, hide and audit statement lines."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, fields
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.chart import (
    COST_CATEGORIES,
    LEAVES,
    LINES,
    SUBTOTALS,
    UNITS,
    VIEWS,
    validate_choices,
)
from marginbook.functions.literals import array_literal

HEADLINE_TYPES = ("kpi", "category", "total")
UNDRILLABLE_LINES = (UNITS, "fee")

_REVENUE_LINES = ("revenue_ex_fee", "fee", "revenue")
_PROFIT_LINES = (
    "gross_profit",
    "gross_profit_ex_vat",
    "unlevered_profit",
    "contribution_margin",
)
_NON_TEXT_FIELDS = {"line_no": "int", "pending": "boolean"}


@dataclass(frozen=True)
class CatalogLine:
    """One row of the ``statement_lines`` table."""

    line: str
    line_no: int
    line_label: str
    parent_line: str | None
    line_type: str
    expected_sign: str
    only_view: str | None
    pending: bool


class LineCatalog:
    """A full or filtered collection of statement lines, in statement order.

    The catalog has only one entry per line in the chart of accounts, so it is held in memory.
    Reports use it to select columns before a job runs, and inline it as literals to avoid a join.
    Its column expressions expect columns named ``line`` and ``view``.
    """

    def __init__(self, entries: Iterable[CatalogLine]):
        self._entries = tuple(sorted(entries, key=lambda entry: entry.line_no))

    @classmethod
    def standard(cls) -> Self:
        """Build the default catalog from the chart of accounts, with no pending lines."""
        return cls(
            _build_standard_entry(line, line_no)
            for line_no, line in enumerate(LINES, start=1)
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load a catalog from a table, which must have exactly one row per statement line."""
        rows = df.select(*(field.name for field in fields(CatalogLine))).take(
            len(LINES) + 1
        )
        if sorted(row.line for row in rows) != sorted(LINES):
            raise ValueError(
                "the line catalog must have exactly one row for each statement line"
            )
        return cls.from_records(row.asDict() for row in rows)

    @classmethod
    def from_records(cls, records: Iterable[Mapping[str, Any]]) -> Self:
        """Build a catalog from records in the format returned by :meth:`to_records`."""
        return cls(CatalogLine(**record) for record in records)

    def to_records(self) -> list[dict[str, Any]]:
        """Return the entries as JSON-serialisable dictionaries."""
        return [asdict(entry) for entry in self]

    def __iter__(self) -> Iterator[CatalogLine]:
        return iter(self._entries)

    @property
    def names(self) -> list[str]:
        """The line names, in statement order."""
        return [entry.line for entry in self]

    def where(self, predicate: Callable[[CatalogLine], bool]) -> Self:
        """Filter to the entries that satisfy ``predicate``."""
        return type(self)(filter(predicate, self))

    def only(self, *lines: str) -> Self:
        """Filter to the given lines, raising an error if any is not in the catalog."""
        validate_choices("line", lines, self.names)
        return self.where(lambda entry: entry.line in lines)

    def headline(self) -> Self:
        """Filter to the lines shown in region comparisons."""
        return self.where(lambda entry: entry.line_type in HEADLINE_TYPES)

    def pending(self) -> Self:
        """Filter to the lines whose definition is awaiting approval from accounting."""
        return self.where(lambda entry: entry.pending)

    def drillable(self) -> Self:
        """Filter to the lines that can be traced to deals, and so are audited for wrong signs."""
        return self.where(
            lambda entry: not entry.pending and entry.line not in UNDRILLABLE_LINES
        )

    def expecting(self, *signs: str) -> Self:
        """Filter to the lines whose expected sign is one of ``signs``."""
        return self.where(lambda entry: entry.expected_sign in signs)

    def signed(self) -> Self:
        """Filter to cost and income lines, whose signs can be validated."""
        return self.expecting("cost", "income")

    def shown_in(self, view: str) -> Self:
        """Filter to the lines visible in ``view``."""
        return self.where(lambda entry: entry.only_view in (None, view))

    def details_by_ancestor(self, view: str) -> dict[str, list[str]]:
        """Map each ancestor line to all of its descendant detail lines visible in ``view``."""
        parents = {entry.line: entry.parent_line for entry in self}
        details = defaultdict(list)
        for detail in (
            self.shown_in(view).where(lambda entry: entry.line_type == "detail").names
        ):
            ancestor = parents[detail]
            while ancestor in parents and detail not in details[ancestor]:
                details[ancestor].append(detail)
                ancestor = parents[ancestor]
        return dict(details)

    def has_line(self) -> Column:
        """Return a boolean column that is true when the row's line is in this catalog."""
        return F.col("line").isin(self.names)

    def is_shown(self) -> Column:
        """Return a boolean column that is true when the row's line is visible in its view."""
        is_visible = F.lit(True)
        for view in sorted({entry.only_view for entry in self} - {None}):
            exclusive_lines = [entry.line for entry in self if entry.only_view == view]
            is_visible &= (F.col("view") == view) | ~F.col("line").isin(exclusive_lines)
        return is_visible

    def attribute(self, field: str) -> Column:
        """Look up a catalog field for the row's line, as a column aliased to ``field``."""
        dtype = _NON_TEXT_FIELDS.get(field, "string")
        values = array_literal((getattr(entry, field) for entry in self), dtype)
        return F.map_from_arrays(array_literal(self.names), values)[
            F.col("line")
        ].alias(field)


def _build_standard_entry(line: str, line_no: int) -> CatalogLine:
    """Build the default catalog entry for a line.

    Only lines under a cost category are nested. They are visible in the views where their parent
    subtotal includes them.
    """
    parent, only_view = _find_cost_parent(line), None
    if parent:
        line_type = "detail" if line in LEAVES else "group"
        views = [view for view in VIEWS if line in SUBTOTALS[parent].plus[view]]
        only_view = views[0] if len(views) == 1 else None
    elif line in (*COST_CATEGORIES, "direct_costs"):
        line_type = "category"
    else:
        line_type = "total" if line in (*_PROFIT_LINES, "revenue") else "kpi"
    signs = (
        {UNITS: "count"}
        | dict.fromkeys(_REVENUE_LINES, "income")
        | dict.fromkeys(_PROFIT_LINES, "net")
    )
    label = line.replace("_", " ").capitalize()
    sign = signs.get(line, "cost")
    return CatalogLine(
        line, line_no, label, parent, line_type, sign, only_view, pending=False
    )


def _find_cost_parent(line: str) -> str | None:
    """Return the line's parent subtotal if it is a cost category or is nested under one."""
    for name, subtotal in SUBTOTALS.items():
        if line in subtotal.members(VIEWS) and (
            name in COST_CATEGORIES or _find_cost_parent(name)
        ):
            return name
    return None
