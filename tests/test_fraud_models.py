"""Test the transaction models against NumPy reference fits and on held-out rows."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from tauline.plans import transactions
from tauline.sources.parquet import read_table
from tauline.sources.schemas import CARD_TRANSACTIONS
from tauline.storage.tables import read_published
from tests.comparing import to_pandas


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_invalid_rows_are_quarantined_with_a_reason(spark, awkward_dir, output):
    clean_df = transactions.transaction_clean(spark, awkward_dir, output.path)
    quarantine = to_pandas(read_published(output / "quarantine"), "transaction_id")
    assert clean_df.count() + len(quarantine) == 900
    assert quarantine.reason.str.contains("amount").equals(
        ~np.isfinite(quarantine.amount)
    )
    assert quarantine.reason.str.contains("label").equals(
        ~quarantine.fraud.isin([0, 1])
    )
