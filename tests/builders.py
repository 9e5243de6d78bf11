"""Builders for small test input tables. All firms, customers and transactions are synthetic."""

from __future__ import annotations

import csv
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tauline.sources import schemas
from tauline.sources.schemas import TableSchema

NAN, INF = math.nan, math.inf
SCHEMAS = {
    value.name: value
    for value in vars(schemas).values()
    if isinstance(value, TableSchema)
}
# Wall-clock times from 02:00 to 03:00 on this day do not exist in the test session's time zone.
DST_TRANSITION_DATE = datetime(2025, 3, 9)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_LEVELS = [
    "",
    "north",
    "South ",
    "Élvarne",
    'it\'s \\ "odd" ${x}`',
    "￮",
    "😀",
    None,
]


def to_arrow(schema: TableSchema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.types.items()}),
    )


def to_frame(spark, schema: TableSchema, rows: list[dict]):
    return spark.createDataFrame(to_arrow(schema, rows), schema.ddl)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: list[dict]) -> str:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Streams ignore hidden files, so writing to one and renaming it prevents partial reads.
    temp_path = table_dir / ".arriving"
    pq.write_table(to_arrow(SCHEMAS[name], rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def write_csv(path: Path, rows: list[dict]) -> str:
    """Write a CSV file with the columns in alphabetical order and return its path."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, sorted(rows[0]))
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_unit_cells(
    unit_id: int,
    outcomes,
    treat_time: int | None = None,
    first_period: int = 1,
    **overrides,
) -> list[dict]:
    """Build the panel cells for one unit, one row per period."""
    defaults = {
        "ever_treated": int(treat_time is not None),
        "region": "North",
        "sector": "Tech",
        "size": 10.0,
        "digital_index": 0.5,
        "productivity_index": 0.1,
        "credit_score": 600.0,
    }
    return [
        {
            "unit_id": unit_id,
            "time": time,
            "outcome": outcome,
            "treat_time": treat_time,
            "event_time": None if treat_time is None else time - treat_time,
            **defaults,
            **overrides,
        }
        for time, outcome in enumerate(outcomes, start=first_period)
    ]


def make_panel(
    n_units: int, seed: int = 0, effect: float = 3.0, regions=("North", "South", "East")
) -> list[dict]:
    """Generate a valid panel whose outcomes are a linear trend plus noise, with ``effect`` added when treated."""
    rng = random.Random(seed)
    cells = []
    for i in range(n_units):
        treat_time = rng.choice([None, None, None, 13, 16, 20])
        intercept, slope = rng.gauss(40, 4), rng.gauss(0.3, 0.05)
        outcomes = [
            intercept
            + slope * time
            + rng.gauss(0, 0.3)
            + (effect if treat_time and time >= treat_time else 0)
            for time in range(1, 25)
        ]
        cells += make_unit_cells(
            1000 + 7 * i,
            outcomes,
            treat_time,
            region=rng.choice(regions),
            sector=rng.choice(["Tech", "Food, Drink", None]),
            size=float(rng.randint(1, 99)),
            digital_index=rng.randint(0, 10) / 10,
            credit_score=intercept * 15,
        )
    return cells


def shift_treated_outcomes(cells: list[dict], offset: float) -> list[dict]:
    """Return the cells with ``offset`` added to every treated outcome."""
    return [
        (
            {**cell, "outcome": cell["outcome"] + offset}
            if cell["time"] >= (cell["treat_time"] or INF)
            else cell
        )
        for cell in cells
    ]


def make_transactions(n_rows: int, seed: int = 0, n_customers: int = 40) -> list[dict]:
    """Generate valid transactions whose fraud probability depends on ``risk_score`` and ``is_foreign``."""
    rng = random.Random(seed)
    rows = []
    for i in range(n_rows):
        ts = DST_TRANSITION_DATE + timedelta(minutes=30 * rng.randint(-400, 400))
        risk_score = round(rng.uniform(0, 100))
        is_foreign = int(rng.random() < 0.2)
        age = rng.randint(18, 90)
        fraud = int(
            rng.random() < 1 / (1 + math.exp(6 - 0.06 * risk_score - 2 * is_foreign))
        )
        merchant_type = rng.choice(["grocery", "fuel", "travel"])
        amount = round(
            rng.expovariate(1 / 20) + age + (200 if merchant_type == "travel" else 0), 2
        )
        rows.append(
            {
                "transaction_id": 5000 + 3 * i,
                "customer_id": rng.randrange(n_customers),
                "ts": ts,
                "age": age,
                "income_band": rng.choice(["low", "mid", "high"]),
                "tenure": rng.randint(0, 200),
                "prior_txn_count": rng.randint(0, 900),
                "amount": amount,
                "merchant_type": merchant_type,
                "channel": rng.choice(["POS", "online", "mobile"]),
                "region": rng.choice(["North", "South"]),
                "hour": ts.hour,
                "day_of_week": ts.weekday(),
                "week": ts.isocalendar().week,
                "is_foreign": is_foreign,
                "card_present": rng.randint(0, 1),
                "high_risk_merchant": 0,
                "is_night": int(ts.hour < 6),
                "is_weekend": int(ts.weekday() >= 5),
                "risk_score": float(risk_score),
                "fraud": fraud,
                "loss_amount": amount * fraud,
            }
        )
    return rows


def _make_edge_case_panel(rng: random.Random) -> list[dict]:
    def make_outcomes() -> list[float]:
        return [rng.gauss(45, 4) for _ in range(24)]

    def make_invalid_unit(unit_id: int, **overrides) -> list[dict]:
        first, *rest = make_unit_cells(unit_id, make_outcomes(), 13)
        return [{**first, **overrides}, *rest]

    cells = make_panel(40, seed=1, regions=["North", "North", *_EDGE_CASE_LEVELS])
    for unit_id, treat_time in {
        -5: 1,
        2: 2,
        3: 0,
        4: -3,
        5: 24,
        6: 25,
        2**62: 27,
    }.items():
        cells += make_unit_cells(unit_id, make_outcomes(), treat_time)
    cells += make_unit_cells(
        7, make_outcomes(), None, ever_treated=1, event_time=999, region="Controls only"
    )
    cells += make_unit_cells(8, make_outcomes(), 13, ever_treated=0, event_time=None)
    cells += make_unit_cells(9, make_outcomes(), 13, event_time=-999)
    cells += [
        {**cell, "digital_index": 0.0 if cell["time"] % 2 else -0.0}
        for cell in make_unit_cells(10, make_outcomes(), 15)
    ]

    invalid_overrides = [
        *({"outcome": value} for value in (None, NAN, INF, -INF)),
        *({"time": value} for value in (0, 2, 25, 65, -(2**31))),
        *({"size": value} for value in (None, NAN, 11.0)),
        *({"region": value} for value in (None, "north")),
        *({"treat_time": value} for value in (None, 14)),
        {"ever_treated": 0},
    ]
    for i, overrides in enumerate(invalid_overrides):
        cells += make_invalid_unit(100 + i, **overrides)
    cells += (
        make_unit_cells(200, make_outcomes())[:23]
        + make_unit_cells(201, make_outcomes(), size=NAN)
        + make_unit_cells(202, [*make_outcomes(), 1.0])
    )
    cells += make_unit_cells(203, make_outcomes()) + make_unit_cells(
        203, make_outcomes(), sector="Other"
    )
    hot_key_cells = make_unit_cells(204, make_outcomes())
    cells += hot_key_cells + hot_key_cells[:1] * 700
    rng.shuffle(cells)
    return cells


def _make_edge_case_transactions(rng: random.Random) -> list[dict]:
    edge_case_values = {
        **dict.fromkeys(
            ["amount", "risk_score", "loss_amount"],
            [None, NAN, INF, -INF, 0.0, -0.0, -12.5],
        ),
        **dict.fromkeys(
            ["income_band", "merchant_type", "channel", "region"],
            [" ", "\tPOS", "  CAFÉ ", *_EDGE_CASE_LEVELS],
        ),
        **dict.fromkeys(["age", "prior_txn_count", "hour", "is_foreign"], [None]),
        "fraud": [None, 2, -1],
    }
    rows = make_transactions(900, seed=2)
    for i, row in enumerate(rows):
        row["tenure"] = None
        if i % 3 == 0:
            row["customer_id"] = -1
        if i % 7 == 0:
            row["ts"] = DST_TRANSITION_DATE + timedelta(
                hours=rng.choice([1, 2.5, 3, 26.5]), microseconds=i % 2
            )
        row.update(
            {
                name: rng.choice(values)
                for name, values in edge_case_values.items()
                if rng.random() < 0.05
            }
        )
    rows += rng.sample(rows, 60) + rows[:1] * 300
    rng.shuffle(rows)
    return rows


def _make_edge_case_revisions(rng: random.Random) -> list[dict]:
    rows = [
        {
            "revision_id": revision_id,
            "unit_id": rng.choice([-5, 7, 100, 204, 1007, 1007, 1007, 999_999]),
            "time": rng.choice([1, 1, 13, 30]),
            "outcome": rng.choice(
                [None, NAN, INF, rng.random(), rng.random(), rng.random()]
            ),
            "revised_at": DST_TRANSITION_DATE
            + timedelta(minutes=30 * rng.randint(3, 7)),
        }
        for revision_id in range(120)
    ]
    return rng.sample(rows + rows[:20], 140)


def _make_edge_case_reports(rng: random.Random, transactions: list[dict]) -> list[dict]:
    microsecond = timedelta(microseconds=1)
    max_delay = timedelta(days=60)
    rows = []
    for report_id in rng.sample(range(900), 300):
        transaction = (
            transactions[0] if report_id % 3 == 0 else rng.choice(transactions)
        )
        rows.append(
            {
                "report_id": report_id,
                "transaction_id": (
                    1 if report_id % 20 == 1 else transaction["transaction_id"]
                ),
                "reported_at": transaction["ts"]
                + rng.choice(
                    [
                        -microsecond,
                        0 * microsecond,
                        max_delay / 7,
                        max_delay,
                        max_delay + microsecond,
                    ]
                ),
                "fraud": rng.randint(0, 1),
                "loss_amount": rng.choice([None, NAN, 0.0, 25.5]),
                "remark": None,
            }
        )
    return rows + rows[:30]


def _make_edge_case_weights(rng: random.Random) -> list[dict]:
    inputs_by_layer = {
        1: [
            "bias",
            "x_1",
            "x_13",
            "x_24",
            "mask_13",
            "size",
            "productivity_index",
            "region_",
            "region_Nowhere",
            "h_1",
        ],
        2: ["bias", "h_1", "h_2", "h_7", "h_01", "h_99", "x_1"],
        3: ["h_1", "h_2", "h_7"],
        4: ["bias", "h_1", "h_2", "h_7"],
        5: ["bias"],
    }
    inputs_by_layer[1] += [f"region_{level}" for level in _EDGE_CASE_LEVELS if level]

    def sample_weight() -> float:
        return rng.choice([NAN, INF]) if rng.random() < 0.1 else rng.gauss(0.3, 1)

    return [
        {"layer": layer, "node": node, "input_name": name, "weight": sample_weight()}
        for layer, names in inputs_by_layer.items()
        for node in ((0, 1, 2, 13, 24, 25) if layer == 4 else (1, 2, 7))
        for name in names
    ]


def _make_edge_case_losses(rng: random.Random) -> list[dict]:
    loss_curves = {
        1: [0.5] * 15,
        2: [1 / epoch for epoch in range(1, 60)],
        3: [NAN] * 12,
        4: [0.9, 0.4, None, INF, *[0.4] * 7, 0.3, *[0.35] * 10, 0.01],
        5: [0.7],
        6: [NAN, 2e30, 1e30, 1e-30, 5e-31, 6e-31],
        7: [rng.random() for _ in range(80)],
    }
    rows = [
        {
            "fit_id": fit_id,
            "epoch": 3 * epoch,
            "batch_no": batch_no,
            "batch_units": batch_units,
            "loss": loss and loss * scale,
        }
        for fit_id, curve in loss_curves.items()
        for epoch, loss in enumerate(curve, start=1)
        for batch_no, (batch_units, scale) in enumerate(
            [(32, 0.7), (32, 1.1), (5, 1.2)], start=1
        )
    ]
    return rng.sample(rows + rows[::9], len(rows + rows[::9]))


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, NaN, infinities, ties, duplicates, hot keys, extreme IDs and special characters."""
    rng = random.Random(7)
    transactions = _make_edge_case_transactions(rng)
    new_units = [
        make_unit_cells(
            unit_id,
            [0.0],
            region=region,
            size=rng.choice([None, NAN, INF, 5.0]),
            productivity_index=0.6,
        )[0]
        for unit_id, region in enumerate(["Unseen", *_EDGE_CASE_LEVELS])
    ]
    return {
        "panel_cells": _make_edge_case_panel(rng),
        "panel_revisions": _make_edge_case_revisions(rng),
        "new_units": new_units + new_units[:3],
        "network_weights": _make_edge_case_weights(rng),
        "batch_losses": _make_edge_case_losses(rng),
        "card_transactions": transactions,
        "fraud_reports": _make_edge_case_reports(rng, transactions),
    }
