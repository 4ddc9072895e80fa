"""Chart of accounts: defines how each statement line is calculated in each view.

A line is the count of homes, a leaf read from tracker columns, or a subtotal of other lines.
Costs are negated at the leaf, so subtotals are plain sums. That makes subtotals linear: they can
be computed after the leaves are aggregated rather than per deal.

See :mod:`marginbook.catalog` for how lines are labelled, nested and hidden in reports.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from marginbook.errors import UnknownChoiceError

ACCOUNTING = "accounting"
SYNTHETIC = "synthetic"
VIEWS = (ACCOUNTING, SYNTHETIC)

UNITS = "units"


@dataclass(frozen=True)
class Leaf:
    """A line that coalesces the amounts in its source columns, defaulting to zero.

    ``columns`` maps each column, in priority order, to the only view that reads it, or to ``None``
    if both do. Only the last column for each view is required to exist in the tracker.
    """

    name: str
    columns: dict[str, str | None]
    is_cost: bool = True

    def columns_in(self, view: str) -> list[str]:
        """Return the source columns for ``view``, in priority order."""
        return [
            column
            for column, only_view in self.columns.items()
            if only_view in (None, view)
        ]


@dataclass(frozen=True)
class Subtotal:
    """A line that sums the ``plus`` lines for a view and subtracts the ``minus`` lines."""

    name: str
    plus: dict[str, tuple[str, ...]]
    minus: tuple[str, ...] = ()

    def members(self, views: Iterable[str]) -> list[str]:
        """Return the lines this subtotal directly depends on in any of ``views``."""
        return sorted(
            {*self.minus, *(line for view in views for line in self.plus[view])}
        )


def _column_leaf(name: str, column: str, is_cost: bool = True) -> Leaf:
    return Leaf(name, {column: None}, is_cost)


def _accounting_leaf(name: str) -> Leaf:
    return _column_leaf(name, f"{name}_acc")


def _estimated_leaf(name: str) -> Leaf:
    return _column_leaf(name, f"{name}_est")


def _leaf_with_fallback(name: str) -> Leaf:
    return Leaf(name, {f"{name}_est": SYNTHETIC, f"{name}_acc": None})


def _leaf_without_fallback(name: str) -> Leaf:
    return Leaf(name, {f"{name}_est": SYNTHETIC, f"{name}_acc": ACCOUNTING})


def _subtotal(name: str, *plus: str, minus: tuple[str, ...] = ()) -> Subtotal:
    return Subtotal(name, dict.fromkeys(VIEWS, plus), minus)


def _group_with_subtotal(name: str, *leaves: Leaf) -> tuple[Leaf | Subtotal, ...]:
    return (*leaves, _subtotal(name, *(leaf.name for leaf in leaves)))


_MONEY_LINES = (
    _column_leaf("revenue_ex_fee", "sale_price_ex_fee", is_cost=False),
    _subtotal("fee", "revenue", minus=("revenue_ex_fee",)),
    _column_leaf("revenue", "sale_price", is_cost=False),
    _column_leaf("purchase_cost", "buy_price"),
    _subtotal("gross_profit", "revenue", "purchase_cost"),
    _column_leaf("vat", "vat_amount"),
    _subtotal("gross_profit_ex_vat", "gross_profit", "vat"),
    _estimated_leaf("remodel_upgrades"),
    _estimated_leaf("remodel_paint"),
    _estimated_leaf("remodel_repairs"),
    _accounting_leaf("remodel_booked"),
    _accounting_leaf("remodel_prep"),
    _estimated_leaf("remodel_kit"),
    Subtotal(
        "remodeling",
        {
            ACCOUNTING: ("remodel_booked", "remodel_prep"),
            SYNTHETIC: (
                "remodel_upgrades",
                "remodel_paint",
                "remodel_repairs",
                "remodel_prep",
                "remodel_kit",
            ),
        },
    ),
    *_group_with_subtotal(
        "seller_costs",
        _leaf_with_fallback("seller_attorney"),
        _leaf_with_fallback("seller_notary"),
        _leaf_with_fallback("seller_clg"),
        _leaf_with_fallback("seller_mortgage_release"),
        _leaf_with_fallback("seller_certificates"),
        _accounting_leaf("seller_other"),
    ),
    *_group_with_subtotal(
        "buyer_costs",
        _leaf_with_fallback("buyer_file_opening"),
        _leaf_with_fallback("buyer_appraisal"),
        _leaf_with_fallback("buyer_income_tax"),
        _leaf_with_fallback("buyer_loan_registration"),
        _accounting_leaf("buyer_notary"),
        _accounting_leaf("buyer_other"),
    ),
    _subtotal("transaction_costs", "seller_costs", "buyer_costs"),
    *_group_with_subtotal(
        "holding",
        _leaf_with_fallback("holding_admin"),
        _leaf_with_fallback("holding_cleaning"),
        _leaf_with_fallback("holding_utilities"),
        _leaf_with_fallback("holding_property_tax"),
    ),
    *_group_with_subtotal("security", _leaf_without_fallback("alarms")),
    *_group_with_subtotal(
        "external_commissions",
        _leaf_with_fallback("ext_commission_buyer"),
        _accounting_leaf("ext_commission_seller"),
    ),
    *_group_with_subtotal(
        "internal_commissions",
        _leaf_without_fallback("int_commission_buyer"),
        _leaf_without_fallback("int_commission_seller"),
    ),
    _subtotal("commercial", "external_commissions", "internal_commissions"),
    _subtotal(
        "direct_costs",
        "remodeling",
        "transaction_costs",
        "holding",
        "security",
        "commercial",
    ),
    _subtotal("unlevered_profit", "gross_profit_ex_vat", "direct_costs"),
    _accounting_leaf("financing_costs"),
    _subtotal("contribution_margin", "unlevered_profit", "financing_costs"),
)

LEAVES = {line.name: line for line in _MONEY_LINES if isinstance(line, Leaf)}
SUBTOTALS = {line.name: line for line in _MONEY_LINES if isinstance(line, Subtotal)}

#: All line names, in statement order.
LINES = (UNITS, *(line.name for line in _MONEY_LINES))
COST_CATEGORIES = SUBTOTALS["direct_costs"].plus[ACCOUNTING]
#: Costs that fall back to the booked amount in the synthetic view when the estimate is missing.
FALLBACK_COSTS = tuple(
    name for name, leaf in LEAVES.items() if len(leaf.columns_in(SYNTHETIC)) > 1
)
KEY_LINES = (UNITS, "revenue", "direct_costs", "contribution_margin")


def validate_choices(kind: str, values: Iterable[str], allowed: Iterable[str]) -> None:
    """Raise :class:`UnknownChoiceError` if any of ``values`` is not in ``allowed``."""
    unknown = sorted(set(values) - set(allowed))
    if unknown:
        raise UnknownChoiceError(
            f"unknown {kind} {unknown}; choose from {list(allowed)}"
        )


def get_line_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns that are statement lines, in statement order."""
    column_names = set(columns)
    return [line for line in LINES if line in column_names]


def get_leaves(line: str, view: str) -> list[Leaf]:
    """Recursively collect the leaves that are summed into ``line`` in ``view``."""
    if line in LEAVES:
        return [LEAVES[line]]
    return [
        leaf
        for member in SUBTOTALS[line].plus[view]
        for leaf in get_leaves(member, view)
    ]


def resolve_line_dependencies(
    lines: Sequence[str], views: Sequence[str]
) -> tuple[list[str], list[Subtotal]]:
    """Return the minimal set of *blocks* and the subtotals needed to derive ``lines`` from them.

    A block is a line computed directly from the deals: either a leaf, or a subtotal whose members
    are not needed individually. Subtotals are in topological order, each after its members.
    """
    validate_choices("line", lines, LINES)
    validate_choices("view", views, VIEWS)

    def is_block(name: str) -> bool:
        if name in LEAVES:
            return True
        members = SUBTOTALS[name].members(views)
        return not SUBTOTALS[name].minus and all(
            m not in lines and is_block(m) for m in members
        )

    dependencies: dict[str, list[str]] = {}
    stack = [line for line in lines if line != UNITS]
    while stack:
        name = stack.pop()
        dependencies[name] = [] if is_block(name) else SUBTOTALS[name].members(views)
        stack += [member for member in dependencies[name] if member not in dependencies]
    sorted_lines = list(TopologicalSorter(dependencies).static_order())
    blocks = get_line_columns(name for name in sorted_lines if not dependencies[name])
    return blocks, [SUBTOTALS[name] for name in sorted_lines if dependencies[name]]
