"""Test CSV ingestion. All malformed lines here are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import math
import random
from datetime import datetime

import pytest

from tauline.plans.panel import panel_csv_load
from tauline.plans.transactions import transaction_csv_load
from tauline.sources import schemas
from tauline.sources.schemas import TableSchema
from tests import builders
from tests.comparing import assert_same_rows

SAMPLE = TableSchema(
    "sample",
    {
        "id": "bigint",
        "n": "int",
        "x": "double",
        "label": "string",
        "ts": "timestamp_ntz",
    },
    required=("id",),
)
HEADER = "id,n,x,label,ts"
LONG_TEXT = 'say "a, b" ' * 20_000

VALID_LINES = {
    "1,13.0,1e3,plain,2025-03-09 02:30:00": (
        1,
        13,
        1000.0,
        "plain",
        datetime(2025, 3, 9, 2, 30),
    ),
    '9007199254740993.0,-2e1,.5,"a, ""b""",': (
        9007199254740993,
        -20,
        0.5,
        'a, "b"',
        None,
    ),
    '"3",NA,"NaN","",null': (3, None, None, None, None),
    "+4,1500e-2,-7., Na ,nan": (4, 15, -7.0, " Na ", None),
    "5,0e5,0,NULL,": (5, 0, 0.0, "NULL", None),
    '6,,,"{}",'.format(LONG_TEXT.replace('"', '""')): (6, None, None, LONG_TEXT, None),
}

MALFORMED_LINES = {
    "": "wrong number of fields",
    "1,2,3,a": "wrong number of fields",
    "1,2,3,a,,": "wrong number of fields",
    '1,2,3,"open,': "broken quoting",
    '1,2,3,in"side,': "broken quoting",
    '1,2,3,"closed"early,': "broken quoting",
    HEADER: "id is not a valid bigint",
    "NA,2,3,a,": "id is missing",
    "9223372036854775808,2,3,a,": "id is not a valid bigint",
    **{
        f"1,{text},3,a,": "n is not a valid int"
        for text in ("13.5", " 13", "2147483648", "1e-50", "1e99", "0x1F")
    },
    f"1,13.{'0' * 60}1,3,a,": "n is not a valid int",
    "1,1e-999999999,3,a,": "n is not a valid int",
    **{
        f"1,2,{text},a,": "x is not a valid double"
        for text in ("1e999", "inf", "1.5d", "1.2.3", '"1,5"', "3 ", "-")
    },
    **{
        f"1,2,3,a,{text}": "ts is not a valid timestamp_ntz"
        for text in (
            "2025-02-30 00:00:00",
            "2025-01-06",
            "2025-01-06T00:00:34",
            "2025-01-06 24:00:00",
        )
    },
}


def test_panel_csv_round_trips(spark, tmp_path):
    cells = builders.make_panel(5)
    loaded_df = panel_csv_load(
        spark, builders.write_csv(tmp_path / "panel.csv", cells)
    ).drop("file_id", "line_no")
    assert_same_rows(
        loaded_df, builders.to_arrow(schemas.PANEL_CELLS, cells), tolerance=0
    )
