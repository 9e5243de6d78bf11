"""Tests that streaming results match batch results regardless of micro-batching, arrival order or restarts."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from tauline.operators import keyed_table
from tauline.plans import streams, streams_sql
from tauline.sources.parquet import read_table, table_path
from tauline.sources.schemas import CARD_TRANSACTIONS, FRAUD_REPORTS, PANEL_CELLS
from tauline.storage import runs, tables
from tauline.streaming.matching import match_streams
from tauline.streaming.panel import track_period_effects
from tauline.streaming.runner import read_stream
from tests import builders
from tests.comparing import assert_same_rows, run_sql
from tests.interrupting import spy_on_calls

N_DELIVERIES = 3


def write_input_part(input_dir, source_dir: str, part: int) -> str:
    """Write every third row, so duplicates, late rows and the two sides of a join land in different files."""
    for name in ("panel_cells", "card_transactions", "fraud_reports"):
        builders.append_table_file(
            input_dir, name, builders.read_rows(source_dir, name)[part::N_DELIVERIES]
        )
    return str(input_dir)


def run_with_simulated_crash(
    spark, job, source_dir, input_dir, output, monkeypatch, writer
):
    """Run the job after each input part, crashing after the second batch is written but before Spark commits it."""
    job(spark, write_input_part(input_dir, source_dir, 0), output.path)
    spy_on_calls(monkeypatch, writer, "commit_rows", stop_at=1)
    with pytest.raises(StreamingQueryException):
        job(spark, write_input_part(input_dir, source_dir, 1), output.path)
    return job(spark, write_input_part(input_dir, source_dir, 2), output.path)


@pytest.mark.parametrize(
    ("job", "writer"),
    [
        (streams.stream_fraud_rate_hourly, keyed_table),
        (streams.stream_customer_profile, keyed_table),
        (streams.stream_panel_completeness, keyed_table),
        (streams.stream_period_effects, keyed_table),
        (streams.stream_report_matching, tables),
    ],
)
def test_stream_output_is_exactly_once_after_restart(
    spark, awkward_dir, tmp_path, output, monkeypatch, job, writer
):
    result = run_with_simulated_crash(
        spark, job, awkward_dir, tmp_path, output, monkeypatch, writer
    )
    assert_same_rows(
        result, run_sql(awkward_dir, getattr(streams_sql, job.__name__.upper()))
    )


@pytest.mark.parametrize("first", ["card_transactions", "fraud_reports"])
def test_matching_includes_max_delay_boundary_in_either_arrival_order(
    spark, tmp_path, output, first
):
    (transaction,) = builders.make_transactions(1)
    report = {
        **transaction,
        "report_id": 1,
        "reported_at": transaction["ts"] + timedelta(days=60),
    }
    for is_first in (True, False):
        for name, row in {
            "card_transactions": transaction,
            "fraud_reports": report,
        }.items():
            builders.append_table_file(
                tmp_path, name, [row] if (name == first) == is_first else []
            )
        matches = streams.stream_report_matching(spark, str(tmp_path), output.path)
    assert [row.delay_seconds for row in matches.collect()] == [60 * 86_400]


def test_matching_reads_bounded_number_of_folders(
    spark, awkward_dir, tmp_path, output, monkeypatch
):
    def make_stream(schema):
        rows = builders.read_rows(awkward_dir, schema.name)
        for part in range(10):
            builders.append_table_file(tmp_path, schema.name, rows[part::10])
        return read_stream(
            spark, table_path(tmp_path, schema), schema, files_per_batch=1
        )

    monkeypatch.setattr(runs, "MAX_RUNS", 2)
    read_calls = spy_on_calls(monkeypatch, runs.RunTable, "read_before")
    matches = match_streams(
        make_stream(CARD_TRANSACTIONS), make_stream(FRAUD_REPORTS), output
    ).finish()
    assert_same_rows(matches, run_sql(awkward_dir, streams_sql.STREAM_REPORT_MATCHING))
    files_per_read = [
        table.read_before(batch_id).inputFiles() for table, batch_id in list(read_calls)
    ]
    assert [
        len({file.rpartition("/")[0] for file in files}) for files in files_per_read
    ] == [1, 2, 1, 2, 2, 1, 2, 2, 2]


@pytest.mark.parametrize("is_large", [False, True])
def test_matching_deduplicates_each_batch_only_once(
    spark, awkward_dir, tmp_path, output, request, is_large
):
    if is_large:
        request.getfixturevalue("large_data_plans")
    for part in range(N_DELIVERIES):
        write_input_part(tmp_path, awkward_dir, part)
    schemas = (CARD_TRANSACTIONS, FRAUD_REPORTS)
    job = match_streams(
        *(
            read_stream(spark, table_path(tmp_path, schema), schema, 1)
            for schema in schemas
        ),
        output,
    )
    assert_same_rows(
        job.finish(), run_sql(awkward_dir, streams_sql.STREAM_REPORT_MATCHING)
    )
    # Spark counts a new state key again each time its micro-batch is recomputed.
    new_key_counts = [
        progress.stateOperators[0].numRowsUpdated
        for progress in job.query.recentProgress
    ]
    assert len(new_key_counts) == N_DELIVERIES
    assert sum(new_key_counts) == sum(
        read_table(spark, awkward_dir, schema).distinct().count() for schema in schemas
    )


def test_matching_handles_nulls_duplicate_ids_and_empty_batches(
    spark, tmp_path, output
):
    # Synthetic transactions and reports, some of them deliberately invalid.
    early, late, null_ts, null_id = builders.make_transactions(4)
    late = {**late, "customer_id": None}
    null_id = {**null_id, "transaction_id": None}

    def make_report(report_id: int, txn: dict, **overrides) -> dict:
        return {
            **txn,
            "report_id": report_id,
            "reported_at": txn["ts"] + timedelta(seconds=report_id),
            **overrides,
        }

    batches = [
        (
            [early, null_id],
            [
                make_report(1, early),
                make_report(2, late),
                make_report(3, null_id),
                make_report(4, early, reported_at=None),
            ],
        ),
        ([], []),
        (
            [late, {**null_ts, "ts": None}, {**early, "customer_id": -1}],
            [make_report(5, null_ts), make_report(6, early)],
        ),
        ([late], [make_report(2, late), make_report(7, late)]),
    ]
    for transactions, reports in batches:
        builders.append_table_file(tmp_path, "card_transactions", transactions)
        builders.append_table_file(tmp_path, "fraud_reports", reports)
        matches = streams.stream_report_matching(spark, str(tmp_path), output.path)
    actual = sorted(
        map(
            tuple, matches.select("report_id", "customer_id", "delay_seconds").collect()
        )
    )
    assert actual == [
        (1, early["customer_id"], 1.0),
        (2, None, 2.0),
        (6, early["customer_id"], 6.0),
        (7, None, 7.0),
    ]


def test_running_job_updates_result_as_data_arrives(
    spark, awkward_dir, tmp_path, output
):
    original_conf = spark.conf.getAll
    data_dir = write_input_part(tmp_path, awkward_dir, 0)
    stream_df = read_stream(
        spark, table_path(data_dir, PANEL_CELLS), PANEL_CELLS, files_per_batch=1
    )
    job = track_period_effects(stream_df, output, interval="100 milliseconds")
    try:
        for part in (1, 2):
            write_input_part(tmp_path, awkward_dir, part)
            job.query.processAllAvailable()
            assert_same_rows(
                job.result(), run_sql(data_dir, streams_sql.STREAM_PERIOD_EFFECTS)
            )
    finally:
        job.query.stop()
    assert spark.conf.getAll == original_conf
