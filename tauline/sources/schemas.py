"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Upstream writers often use a compatible type, such as a different integer width; these are cast on read.
_INTEGERS = ("tinyint", "smallint", "int", "bigint")
_CONVERTIBLE = {
    "int": _INTEGERS,
    "bigint": _INTEGERS,
    "double": ("float", *_INTEGERS),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


@dataclass(frozen=True)
class TableSchema:
    """A table's name, Spark column types and required (non-nullable) columns."""

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast them to their types. Raises :class:`SchemaError` on a mismatch."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.types.items()
            if actual_types.get(name) not in (dtype, *_CONVERTIBLE.get(dtype, ()))
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


PANEL_CELLS = TableSchema(
    "panel_cells",
    {
        "unit_id": "bigint",
        "time": "int",
        "outcome": "double",
        "ever_treated": "int",
        "treat_time": "int",
        "event_time": "int",
        "region": "string",
        "sector": "string",
        "size": "double",
        "digital_index": "double",
        "productivity_index": "double",
        "credit_score": "double",
    },
    required=("unit_id", "time", "ever_treated"),
)

PANEL_REVISIONS = TableSchema(
    "panel_revisions",
    {
        "revision_id": "bigint",
        "unit_id": "bigint",
        "time": "int",
        "outcome": "double",
        "revised_at": "timestamp_ntz",
    },
    required=("revision_id", "unit_id", "time", "revised_at"),
)

NEW_UNITS = TableSchema(
    "new_units",
    {
        "unit_id": "bigint",
        "region": "string",
        "sector": "string",
        "size": "double",
        "digital_index": "double",
        "productivity_index": "double",
        "credit_score": "double",
    },
    required=("unit_id",),
)

NETWORK_WEIGHTS = TableSchema(
    "network_weights",
    {"layer": "int", "node": "int", "input_name": "string", "weight": "double"},
    required=("layer", "node", "input_name", "weight"),
)

BATCH_LOSSES = TableSchema(
    "batch_losses",
    {
        "fit_id": "bigint",
        "epoch": "int",
        "batch_no": "int",
        "batch_units": "int",
        "loss": "double",
    },
    required=("fit_id", "epoch", "batch_no", "batch_units"),
)

CARD_TRANSACTIONS = TableSchema(
    "card_transactions",
    {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        "ts": "timestamp_ntz",
        "age": "int",
        "income_band": "string",
        "tenure": "int",
        "prior_txn_count": "int",
        "amount": "double",
        "merchant_type": "string",
        "channel": "string",
        "region": "string",
        "hour": "int",
        "day_of_week": "int",
        "week": "int",
        "is_foreign": "int",
        "card_present": "int",
        "high_risk_merchant": "int",
        "is_night": "int",
        "is_weekend": "int",
        "risk_score": "double",
        "fraud": "int",
        "loss_amount": "double",
    },
    required=("transaction_id", "customer_id", "ts"),
)

FRAUD_REPORTS = TableSchema(
    "fraud_reports",
    {
        "report_id": "bigint",
        "transaction_id": "bigint",
        "reported_at": "timestamp_ntz",
        "fraud": "int",
        "loss_amount": "double",
        "remark": "string",
    },
    required=("report_id", "transaction_id", "reported_at", "fraud"),
)

_LINE_TYPES = {"file_id": "bigint", "line_no": "int", "line_text": "string"}
PANEL_CSV_LINES = TableSchema(
    "panel_csv_lines", _LINE_TYPES, required=tuple(_LINE_TYPES)
)
TRANSACTION_CSV_LINES = TableSchema(
    "transaction_csv_lines", _LINE_TYPES, required=tuple(_LINE_TYPES)
)
