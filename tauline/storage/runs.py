"""An append-only table that compacts batches into a bounded number of runs to limit read amplification."""

from __future__ import annotations

from itertools import count
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tauline.storage.location import Location
from tauline.storage.tables import BatchTable

MAX_RUNS = 6


def get_run_end_batch_ids(n_batches: int) -> list[int]:
    """Return the last batch ID of each run after ``n_batches`` batches have been appended.

    Run sizes are binomial coefficients (Bentley and Saxe, 1980). Appending a batch only compacts
    the newest runs, and each row is rewritten about ``n_batches ** (1 / MAX_RUNS)`` times in total.
    """
    end_offsets = [0]
    for order in range(MAX_RUNS, 0, -1):
        if remaining := n_batches - end_offsets[-1]:
            end_offsets.append(
                end_offsets[-1]
                + next(
                    comb(n, order)
                    for n in count(order)
                    if comb(n + 1, order) > remaining
                )
            )
    return [offset - 1 for offset in end_offsets[1:]]


class RunTable:
    """Stores batches 0, 1, 2, ... in at most ``MAX_RUNS`` runs, sorting compacted runs by the SQL ``order``.

    The run layout depends only on the batch ID, so appends are idempotent.
    """

    def __init__(self, location: Location, schema: str, order: str):
        self._runs = BatchTable(location, schema)
        self._order = order

    def read_before(self, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``."""
        return self._runs.read(get_run_end_batch_ids(batch_id))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as a new run, compacting into it any runs that it supersedes."""
        if superseded_run_ids := set(get_run_end_batch_ids(batch_id)) - set(
            get_run_end_batch_ids(batch_id + 1)
        ):
            order = expr(self._order)
            rows = (
                rows.unionByName(self._runs.read(superseded_run_ids))
                .repartitionByRange(order)
                .sortWithinPartitions(order)
            )
        self._runs.write(rows, batch_id)
