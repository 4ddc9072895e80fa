"""Apply the chart of accounts to compute statement lines per deal or per group.

Requested lines are split into *blocks* (see :func:`marginbook.chart.resolve_line_dependencies`).
Only blocks are computed from the deals and aggregated; the remaining subtotals are derived last.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.chart import (
    LEAVES,
    LINES,
    SUBTOTALS,
    UNITS,
    VIEWS,
    Leaf,
    resolve_line_dependencies,
    get_leaves,
    get_line_columns,
)
from marginbook.functions.money import (
    CELL_VALUE_TYPE,
    DEAL_VALUE_TYPE,
    add_fixed_point_sql,
    amount_sql,
    merge_sums_sql,
    split_sum_to_amount_sql,
    sum_fixed_point_sql,
    fixed_point_sql,
)
from marginbook.sources.tables import require_columns

FACT_KEY = ("entity_id", "region", "month")

_SHARED_COLUMNS = {
    column
    for leaf in LEAVES.values()
    for column, view in leaf.columns.items()
    if view is None
}


def deal_lines(
    deals: DataFrame,
    keep: Sequence[str],
    lines: Sequence[str] = LINES,
    views: Sequence[str] = VIEWS,
) -> DataFrame:
    """Return one row per view and deal: ``view``, ``keep`` columns and lines rounded to cents."""
    blocks, _ = resolve_line_dependencies(lines, views)
    # A single leaf is fastest to read as a decimal; multi-leaf blocks sum fastest as integers.
    leaves = [block for block in blocks if block in LEAVES]
    dtypes = _source_columns(deals, leaves, views)
    amount_exprs = {name: amount_sql(name, dtype) for name, dtype in dtypes.items()}
    converted, column_exprs = _convert_shared(deals, amount_exprs, "amount")
    deals_by_view, block_terms = _block_terms(
        converted, [block for block in blocks if block not in leaves], views
    )
    block_values = deals_by_view.selectExpr(
        "view",
        *keep,
        f"1L AS {UNITS}",
        *(
            f"{_leaf_sql(LEAVES[leaf], views, column_exprs)} AS {leaf}"
            for leaf in leaves
        ),
        *(
            f"{add_fixed_point_sql(*terms)} AS {block}"
            for block, terms in block_terms.items()
        ),
    )
    return _with_subtotals(block_values, keep, lines, views, DEAL_VALUE_TYPE)


def sum_blocks(
    deals: DataFrame,
    by: Sequence[str],
    lines: Sequence[str] = LINES,
    views: Sequence[str] = VIEWS,
) -> DataFrame:
    """Compute ``units`` and exact sums of the blocks required by ``lines``, per view and group.

    Deals are scanned once for all views. Block sums can be stored and rolled up with
    :func:`aggregate_block_sums` before :func:`finalize_lines` converts them to the same ``lines``.
    """
    deals_by_view, block_terms = _block_terms(
        deals, resolve_line_dependencies(lines, views)[0], views
    )
    sums = (
        F.expr(f"{sum_fixed_point_sql(*terms)} AS {block}")
        for block, terms in block_terms.items()
    )
    return deals_by_view.groupBy("view", *by).agg(F.count("*").alias(UNITS), *sums)


def aggregate_block_sums(
    block_sums: DataFrame,
    by: Sequence[str],
    *measures: Column,
    factor: str | None = None,
) -> DataFrame:
    """Roll up block sums to a coarser grain, optionally weighted by the ``factor`` column."""
    blocks = (block for block in get_line_columns(block_sums.columns) if block != UNITS)
    return block_sums.groupBy("view", *by).agg(
        F.expr(f"sum({UNITS} * {factor or 1}) AS {UNITS}"),
        *(F.expr(f"{merge_sums_sql(block, factor)} AS {block}") for block in blocks),
        *measures,
    )


def finalize_lines(
    block_sums: DataFrame,
    keep: Sequence[str],
    lines: Sequence[str] = LINES,
    views: Sequence[str] = VIEWS,
) -> DataFrame:
    """Convert block sums to ``view``, the ``keep`` columns and the lines, rounded to cents."""
    amount_exprs = (
        f"{split_sum_to_amount_sql(block)} AS {block}"
        for block in resolve_line_dependencies(lines, views)[0]
    )
    block_values = block_sums.selectExpr("view", *keep, UNITS, *amount_exprs)
    return _with_subtotals(block_values, keep, lines, views, CELL_VALUE_TYPE)


def sum_lines(
    deals: DataFrame,
    by: Sequence[str],
    lines: Sequence[str] = LINES,
    views: Sequence[str] = VIEWS,
) -> DataFrame:
    """Build a statement grouped by any deal columns, summing exactly before rounding to cents."""
    return finalize_lines(sum_blocks(deals, by, lines, views), by, lines, views)


def unpivot_lines(
    df: DataFrame,
    keep: Sequence[str],
    lines: Sequence[str] | None = None,
    value: str = "value",
) -> DataFrame:
    """Unpivot line columns (all by default) into rows of ``keep`` columns, ``line`` and a value."""
    lines = get_line_columns(df.columns) if lines is None else lines
    values_sql = (
        f"array({', '.join(lines)})"
        if lines
        else f"CAST(array() AS array<{CELL_VALUE_TYPE}>)"
    )
    # Unlike DataFrame.unpivot, a generator preserves the input partitioning.
    exploded = df.selectExpr(*keep, f"posexplode({values_sql}) AS (_position, {value})")
    return exploded.selectExpr(
        *keep, f"get({_string_array_sql(lines)}, _position) AS line", value
    )


def require_line_columns(deals: DataFrame) -> None:
    """Raise an error listing any columns required by a line but missing from ``deals``."""
    _source_columns(deals, list(LEAVES), VIEWS)


def _source_columns(
    deals: DataFrame, blocks: Sequence[str], views: Sequence[str]
) -> dict[str, str]:
    """Validate source columns and return their types. Older extracts may lack some estimates."""
    fallback_chains = [
        leaf.columns_in(view)
        for block, view in product(blocks, views)
        for leaf in get_leaves(block, view)
    ]
    require_columns(deals, (chain[-1] for chain in fallback_chains))
    candidate_columns = set().union(*fallback_chains)
    return {name: dtype for name, dtype in deals.dtypes if name in candidate_columns}


def _convert_shared(
    deals: DataFrame, conversions: Mapping[str, str], prefix: str
) -> tuple[DataFrame, dict[str, str]]:
    """Convert columns shared by both views once per deal, and return the SQL to read each column.

    View-specific conversions are deferred, which also keeps the generated scan loop small enough
    for JIT compilation.
    """
    aliases = {
        name: f"_{prefix}_{name}" for name in conversions if name in _SHARED_COLUMNS
    }
    shared_exprs = (
        f"{conversions[name]} AS {alias}" for name, alias in aliases.items()
    )
    return deals.selectExpr("*", *shared_exprs), {**conversions, **aliases}


def _string_array_sql(names: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(repr, names))}) AS array<string>)"


def _block_terms(
    deals: DataFrame, blocks: Sequence[str], views: Sequence[str]
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return deals exploded by ``view`` and each block's leaf SQL in fixed point (scale 4).

    Strings are expensive to convert, so they are converted once per deal. Doubles are converted
    inline in the sum, where Spark generates methods small enough for the JIT compiler.
    """
    dtypes = _source_columns(deals, blocks, views)
    fixed_point_exprs = {
        name: fixed_point_sql(name, dtype) for name, dtype in dtypes.items()
    }
    expensive_exprs = {
        name: sql for name, sql in fixed_point_exprs.items() if dtypes[name] != "double"
    }
    converted, column_exprs = _convert_shared(deals, expensive_exprs, "ticks")

    def generate_terms(block: str) -> Iterator[str]:
        views_by_leaf = defaultdict(list)
        for view in views:
            for leaf in get_leaves(block, view):
                views_by_leaf[leaf.name].append(view)
        for name, leaf_views in views_by_leaf.items():
            sql = _leaf_sql(LEAVES[name], views, fixed_point_exprs | column_exprs)
            yield (
                sql
                if len(leaf_views) == len(views)
                else f"IF(view = '{leaf_views[0]}', {sql}, 0)"
            )

    view_sql = (
        f"explode({_string_array_sql(views)})" if len(views) > 1 else f"'{views[0]}'"
    )
    deals_by_view = converted.selectExpr("*", f"{view_sql} AS view")
    return deals_by_view, {block: list(generate_terms(block)) for block in blocks}


def _leaf_sql(leaf: Leaf, views: Sequence[str], column_exprs: Mapping[str, str]) -> str:
    """Build SQL for a leaf's signed value in the row's view from the available ``column_exprs``."""
    candidates = [
        (
            f"IF(view = '{only_view}', {column_exprs[column]}, NULL)"
            if only_view and len(views) > 1
            else column_exprs[column]
        )
        for column, only_view in leaf.columns.items()
        if column in column_exprs
    ]
    return f"{'-' if leaf.is_cost else ''}coalesce({', '.join(candidates)}, 0)"


def _with_subtotals(
    block_values: DataFrame,
    keep: Sequence[str],
    lines: Sequence[str],
    views: Sequence[str],
    decimal_type: str,
) -> DataFrame:
    """Compute subtotals from exact block values before rounding every line to cents."""
    formulas = []
    for subtotal in resolve_line_dependencies(lines, views)[1]:
        sums_by_view = {view: " + ".join(subtotal.plus[view]) for view in views}
        sum_sql = sums_by_view[views[0]]
        if len(set(sums_by_view.values())) > 1:
            cases = " ".join(
                f"WHEN '{view}' THEN {sql}" for view, sql in sums_by_view.items()
            )
            sum_sql = f"CASE view {cases} END"
        formulas.append(f"{' - '.join([sum_sql, *subtotal.minus])} AS {subtotal.name}")
    return _round_lines(
        block_values.selectExpr("*", *formulas),
        keep,
        get_line_columns(lines),
        decimal_type,
    )


def _round_lines(
    df: DataFrame, keep: Sequence[str], lines: Sequence[str], decimal_type: str
) -> DataFrame:
    """Cast lines to ``decimal_type``, passing subtotals through a single-row generator.

    The generator blocks predicate pushdown on subtotals. A pushed-down filter would inline the
    whole formula, and Spark would run out of memory inferring a constraint for every subset of
    leaves. It also splits the generated code into two methods small enough for JIT compilation.
    """
    cast_exprs = {line: f"CAST({line} AS {decimal_type}) AS {line}" for line in lines}
    subtotals = [cast_exprs[line] for line in lines if line in SUBTOTALS]
    if subtotals:
        other_lines = (line for line in lines if line not in SUBTOTALS)
        generator = f"inline(array(struct({', '.join(subtotals)})))"
        df = df.selectExpr("view", *keep, *other_lines, generator)
    columns = (cast_exprs[line] if line in LEAVES else line for line in lines)
    return df.selectExpr("view", *keep, *columns)
