"""A persisted outcome table that supports upserting revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tauline.functions.sql import to_aliased_columns
from tauline.functions.values import finite_or_null, is_finite
from tauline.operators.keyed_table import KeyedTable
from tauline.operators.reshape import latest_per_key
from tauline.storage.location import Location

_SCHEMA = "unit_id bigint, time int, outcome double, revision_id bigint, revised_at timestamp_ntz"
_CELL_KEY = ["unit_id", "time"]
_VERSION_COLUMNS = ["revised_at", "revision_id"]


class OutcomeTable:
    """Source outcomes with the latest valid revision applied to each cell."""

    def __init__(self, location: Location):
        self._table = KeyedTable(location, _SCHEMA, _CELL_KEY, _VERSION_COLUMNS)

    def load(self, cells: DataFrame) -> None:
        """Load the source rows without deduplicating them. Previously revised cells keep their revision."""
        unrevised_columns = to_aliased_columns(
            outcome=finite_or_null("outcome"),
            revision_id="bigint(NULL)",
            revised_at="CAST(NULL AS TIMESTAMP_NTZ)",
        )
        self._table.load(cells.select(*_CELL_KEY, *unrevised_columns))

    def revise(self, revisions: DataFrame) -> None:
        """Upsert revisions with a finite outcome. Batches may overlap, be replayed or arrive out of order."""
        valid_revisions = revisions.filter(is_finite("outcome")).select(
            *_CELL_KEY, "outcome", "revision_id", "revised_at"
        )
        self._table.merge(latest_per_key(valid_revisions, _CELL_KEY, _VERSION_COLUMNS))

    def read(self) -> DataFrame:
        """Return ``unit_id, time, outcome, revision_id``; ``revision_id`` is null for unrevised cells."""
        return self._table.read().select(*_CELL_KEY, "outcome", "revision_id")
