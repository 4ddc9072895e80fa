"""Small source tables that cover as many edge cases as the schemas allow.

All data is synthetic, including the corrupted text and malformed JSON. Amounts are sampled from
short lists so that ties, half cents and exactly offsetting values are common.
"""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DateType, DoubleType

from marginbook.chart import LINES
from marginbook.sources.schemas import CHANGES, EXPORT_LINES, TEXT_AMOUNTS, TRACKER
from tests.building import (
    FEED_START,
    Record,
    make_arrow_table,
    make_change,
    make_deletion,
)

BULK_ID = 7
MONTHS = ["2023-02", "2023-12", "2025-02", "2025-03"]
MONTHS += [f"2024-{number:02d}" for number in range(1, 13) if number not in (5, 11)]
SOLD_ROWS_BY_LABEL = {
    "NORTH": 130,
    "SOUTH": 60,
    "Total": 52,
    "AT THRESHOLD": 50,
    "BELOW THRESHOLD": 49,
    "": 55,
    "Other": 3,
    "GUANAJUATO": 2,
    "EDO MEX": 48,
    None: 20,
    "north": 1,
    "NÓRTH ": 2,
}

_COSTS = [None] * 6 + [0.0, 100.0, 100.0, 250.5, 0.005, 1234.56785, 33.3333, 4100.0]
_COSTS += [-0.004, -0.005, -75.0]
_INVALID_AMOUNTS = [math.nan, math.inf, -math.inf, 1e14, -3e20]
_NUMERIC_STRINGS = [None, "0", " 950 ", "1.250E+03", "+.5", "7.", "-20", "0.00495"]
_NUMERIC_STRINGS += ["", "N/A", "1,250.00", "$900", "\t5", "１２", "1e14", "NaN"]
_CATEGORIES = {
    "deal_type": ["loan", "loan", "compra-venta", "Compra-Venta", None],
    "lender": ["IDB", "BBVA", "bbva", "FONDO", None],
    "lender_type": ["bank", "fund", None],
    "fee_flag": ["Si", "No", None],
}


def write_edge_case_tables(output_dir: Path, sample_dir: Path) -> None:
    """Write all six tables, using the test data in ``sample_dir`` for the catalog and schemas."""
    rng = random.Random(11)
    tracker = _make_tracker(rng)
    catalog = pq.read_table(sample_dir / "statement_lines.parquet")
    request_schema = pq.read_schema(sample_dir / "report_requests.parquet")
    term_schema = pq.read_schema(sample_dir / "custom_terms.parquet")
    tables = {
        "deal_tracker": make_arrow_table(tracker, TRACKER),
        "tracker_changes": make_arrow_table(_make_changes(rng, tracker), CHANGES),
        "tracker_export": make_arrow_table(_make_export_lines(rng), EXPORT_LINES),
        "report_requests": pa.Table.from_pylist(_requests(rng), request_schema),
        "statement_lines": pa.Table.from_pylist(
            _make_catalog(catalog.to_pylist()), catalog.schema
        ),
        "custom_terms": pa.Table.from_pylist(_make_terms(), term_schema),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _random_fields(rng: random.Random, choices: dict[str, list]) -> Record:
    return {name: rng.choice(values) for name, values in choices.items()}


def _make_deal(
    rng: random.Random, entity_id: int | None, region: str | None, is_sold: bool
) -> Record:
    sale_date = date.fromisoformat(
        f"{rng.choice(MONTHS)}-{rng.choice([1, 15, 28]):02d}"
    )
    row = _random_fields(rng, _CATEGORIES)
    for field in TRACKER:
        if field.name in TEXT_AMOUNTS:
            row[field.name] = rng.choice(_NUMERIC_STRINGS)
        elif field.dataType == DoubleType():
            row[field.name] = rng.choice(
                _INVALID_AMOUNTS if rng.random() < 0.01 else _COSTS
            )
        elif field.dataType == DateType() and rng.random() < 0.9:
            row[field.name] = sale_date - timedelta(
                days=rng.choice([-3, 0, 30, 89, 90, 365])
            )
    price = rng.choice(
        [None, 0.0, 80_000.0, 80_000.0, 100_000.005, 125_050.0, 160_000.0]
    )
    return row | {
        "entity_id": entity_id,
        "region": region,
        "invoice_date": sale_date if is_sold else None,
        "sale_price": price,
        "sale_price_ex_fee": rng.choice([price, price, 79_000.0, None]),
        "buy_price": rng.choice([None, 60_000.0, 70_000.5, 79_000.0, math.nan]),
        "funding_date": rng.choice([None, date(2025, 6, 30), date(2025, 7, 1)]),
        "holding_days": rng.choice([None, 0, -4, 120, 300]),
    }


def _make_tracker(rng: random.Random) -> list[Record]:
    rows: list[Record] = []
    for label, n_sold in SOLD_ROWS_BY_LABEL.items():
        for i in range(n_sold + 4):
            ids = [1000 + len(rows)] * 4
            if "THRESHOLD" not in (label or ""):
                ids += [None, BULK_ID, rng.randrange(8, 30)]
            rows.append(_make_deal(rng, rng.choice(ids), label, i < n_sold))
    credit_notes = [
        {
            name: -value if isinstance(value, float) else value
            for name, value in row.items()
        }
        for row in rows[:12]
    ]
    reversal = _make_deal(rng, 99, "NORTH", True) | {"holding_admin_acc": -1500.5}
    return [
        *rows,
        *credit_notes,
        *[reversal] * 25,
        _make_deal(rng, 98, "NEVER SOLD", False),
    ]


def _make_changes(rng: random.Random, tracker: list[Record]) -> list[Record]:
    entity_ids = [BULK_ID] * 12 + [*range(8, 14), *range(1000, 1012), 5000, 5001]
    changes = []
    for change_id in range(1, 120):
        entity_id = rng.choice(entity_ids)
        day = rng.randrange(0, 45, 3)
        delay = rng.choice([0, 0, 1 / 24, 0.1, 20])
        row = _make_deal(
            rng, entity_id, rng.choice(["NORTH", "NEW", None]), rng.random() < 0.8
        )
        op = rng.choice(["upsert"] * 4 + ["delete", "DELETE"])
        changes.append(make_change(change_id, day, row, delay, op))
    deleted_id = next(
        row["entity_id"] for row in tracker if row["region"] == "AT THRESHOLD"
    )
    new_month_deal = _make_deal(rng, 6001, "SOUTH", True) | {
        "invoice_date": date(2026, 9, 1)
    }
    return [
        *changes,
        *changes[:10],
        make_deletion(200, 25, deleted_id),
        make_deletion(201, 2, 123456),
        make_change(202, 1, _make_deal(rng, 6000, "BELOW THRESHOLD", True)),
        make_change(203, 30, new_month_deal),
    ]


def _make_export_lines(rng: random.Random) -> list[Record]:
    fields = {
        "entity_id": [1, "17", -4, None, "TMP-17", 2**63, 1.5, ""],
        "region": ["NORTH", " ñ ", None],
        "invoice_date": [
            "2024-02-29",
            "2024-03-01",
            None,
            "2023-02-29",
            "2024-3-1",
            "",
            "1/3/24",
        ],
        "sale_price": [1000, 1000.00005, " 950 ", "1,250.00", "NaN", 1e14, None, True],
        "buy_price": [900.5, "9e2", {"amount": 1}],
        "remarks": ["x" * 3000],
    }
    payloads = [json.dumps(_random_fields(rng, fields)) for _ in range(120)]
    payloads += [
        None,
        "",
        "null",
        "[]",
        "{}",
        "{}",
        "{} {}",
        "{},{}",
        "{}]",
        "id,region",
    ]
    payloads += [
        '{"entity_id": 1',
        '[{"entity_id": 1}]',
        "{'entity_id': 1}",
        '{"entity_id": 1} x',
    ]
    return [
        {
            "record_id": record_id,
            "file_name": f"part-{record_id % 3}.jsonl",
            "payload": payload,
        }
        for record_id, payload in enumerate(payloads)
    ]


def _requests(rng: random.Random) -> list[Record]:
    bounds = [None, "2024-02", "2024-05", "2024-12", "2030-01", "junk", ""]
    choices = {
        "kind": [
            "statement",
            "comparison",
            "cell_drill",
            "period_drill",
            "period_drill",
            "export",
        ],
        "view_name": [None, "accounting", "synthetic", "synthetic", "Synthetic"],
        "region": [None, "Total", "NORTH", "Other", "", "north"],
        "regions": [
            None,
            [],
            ["NORTH"],
            ["SOUTH", None, "Total", "SOUTH", "nowhere"],
            ["", "GUANAJUATO", "Other"],
        ],
        "period_mode": [
            None,
            "all",
            "last_6",
            "full_quarter",
            "year",
            "range",
            "range",
            "ytd",
        ],
        "period_year": [None, 2024, 1999],
        "from_month": bounds,
        "to_month": bounds,
        "changed_bound": [None, "from", "to"],
        "metric": [None, "amount", "share", "per_unit", "ratio"],
        "line": [None, "nothing", "revenue", "holding_admin", "direct_costs"] * 5
        + list(LINES),
        "drill_month": [None, "2024-05", *MONTHS],
    }
    return [
        {
            "request_id": request_id,
            "requested_at": FEED_START,
            **_random_fields(rng, choices),
        }
        for request_id in range(300)
    ]


def _make_catalog(lines: list[Record]) -> list[Record]:
    overrides = {
        "security": {"pending": True},
        "financing_costs": {"only_view": "accounting"},
        "buyer_notary": {"parent_line": None},
        "commercial": {"parent_line": "internal_commissions"},
    }
    return [line | overrides.get(line["line"], {}) for line in lines]


def _make_terms() -> list[Record]:
    terms = [
        *((f"level {depth}", f"level {depth - 1}", -1) for depth in range(12, 0, -1)),
        ("level 0", "revenue", 1),
        ("level 0", "units", 1),
        ("twice", "level 1", 1),
        ("twice", "level 1", 1),
        ("revenue", "revenue", -1),
        ("it's `odd`", "vat", 1),
        ("loop", "loop", 1),
        ("cancelled loop", "loop", 1),
        ("cancelled loop", "loop", -1),
        ("dangling", "Revenue", 1),
        ("above dangling", "dangling", 1),
    ]
    return [
        {"term_id": term_id, "custom_line": line, "term_line": term, "factor": factor}
        for term_id, (line, term, factor) in enumerate(terms)
    ]
