"""Tests that stored results stay consistent across failures and reruns."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tauline.functions.sql import create_local_df
from tauline.operators.keyed_table import KeyedTable
from tauline.operators.panel.revisions import OutcomeTable
from tauline.operators.transactions.verdicts import LabelTable
from tauline.plans import panel, panel_sql, transactions, transactions_sql
from tauline.sources import schemas
from tauline.sources.parquet import read_table
from tauline.storage import runs, scratch
from tauline.storage.fingerprint import fingerprint
from tauline.storage.scratch import materialize, get_scratch_root
from tauline.storage.tables import (
    BatchTable,
    iter_commits,
    publish,
    read_published,
    list_superseded_folders,
)
from tests import builders
from tests.comparing import assert_same_rows, run_sql


def make_failing_frame(spark):
    return spark.range(4).selectExpr(
        "if(id = 3, raise_error('stopped'), id) AS id", "id AS version"
    )


def test_publish_replaces_content_atomically(spark, output):
    publish(spark.range(3), output)
    with pytest.raises(SparkRuntimeException):
        publish(make_failing_frame(spark), output)
    assert read_published(output).count() == 3
    publish(spark.range(5), output)
    assert read_published(output).count() == 5
    assert list_superseded_folders(output) == [
        output / "000002-snapshot",
        output / "000001-snapshot",
    ]


def test_publish_preserves_unrelated_files(spark, output):
    notes = Path(output.path, "notes.txt")
    notes.parent.mkdir()
    notes.write_text("keep")
    publish(spark.range(1), output)
    publish(spark.range(2), output)
    assert notes.read_text() == "keep"


def test_batch_writes_are_idempotent(spark, output):
    table = BatchTable(output, "id bigint")
    assert table.read().count() == 0
    for batch_id in (0, 1, 1):
        table.write(spark.range(10 * batch_id, 10 * batch_id + 2), batch_id)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 10, 11]


def test_merge_keeps_highest_version_across_compactions_and_failures(spark, output):
    schema = "id bigint, version bigint"
    table = KeyedTable(output, schema, ["id"], ["version"], max_pending=2)
    table.load(
        create_local_df(spark, schema, [(1, None), (1, None), (2, None), (2, None)])
    )
    for change in [(1, 5), (3, 1), (1, 4)]:
        table.merge(create_local_df(spark, schema, [change]))
    with pytest.raises(SparkRuntimeException):
        table.merge(make_failing_frame(spark))
    assert [commit.label for commit in iter_commits(output)] == [
        "changes",
        "snapshot",
        "changes",
        "changes",
        "snapshot",
    ]
    assert_same_rows(
        table.read(),
        create_local_df(spark, schema, [(1, 5), (2, None), (2, None), (3, 1)]),
    )


def test_reload_preserves_merged_changes(spark, output):
    schema = "id bigint, version bigint"
    table = KeyedTable(output, schema, ["id"], ["version"])
    table.load(create_local_df(spark, schema, [(1, None), (2, None)]))
    table.merge(create_local_df(spark, schema, [(1, 5)]))
    table.load(create_local_df(spark, schema, [(1, None), (2, None), (3, None)]))
    assert_same_rows(
        table.read(), create_local_df(spark, schema, [(1, 5), (2, None), (3, None)])
    )


def make_out_of_order_batches(spark, data_dir: str, schema) -> list:
    rows = builders.read_rows(data_dir, schema.name)
    random.Random(3).shuffle(rows)
    return [builders.to_frame(spark, schema, rows[start::2]) for start in (1, 0, 1)]


def test_revision_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, output
):
    table = OutcomeTable(output)
    table.load(read_table(spark, awkward_dir, schemas.PANEL_CELLS))
    for batch in make_out_of_order_batches(spark, awkward_dir, schemas.PANEL_REVISIONS):
        table.revise(batch)
    assert_same_rows(
        table.read(), run_sql(awkward_dir, panel_sql.PANEL_REVISION_UPSERT)
    )


def test_report_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, output
):
    table = LabelTable(output)
    table.load(read_table(spark, awkward_dir, schemas.CARD_TRANSACTIONS))
    for batch in make_out_of_order_batches(spark, awkward_dir, schemas.FRAUD_REPORTS):
        assert_same_rows(
            table.apply(batch).select(*batch.columns),
            batch.filter("transaction_id = 1"),
        )
    assert_same_rows(
        table.read(), run_sql(awkward_dir, transactions_sql.FRAUD_REPORT_MERGE)
    )


@pytest.mark.parametrize(
    "job", [panel.panel_revision_upsert, transactions.transaction_clean]
)
def test_rerun_to_same_output_is_idempotent(spark, awkward_dir, output, job):
    first_result = job(spark, awkward_dir, output.path).toArrow()
    assert_same_rows(job(spark, awkward_dir, output.path), first_result)


def test_fingerprint_depends_on_content_and_settings_but_not_row_order(spark):
    def hash_rows(rows, *settings) -> str:
        return fingerprint(
            create_local_df(spark, "a string, b string", rows), *settings
        )

    rows = [("x", None), ("y", "z")]
    assert hash_rows(rows) == hash_rows(rows[::-1])
    assert (
        len(
            {
                hash_rows(rows),
                hash_rows(rows, 1),
                hash_rows(rows[:1]),
                hash_rows([(None, "x"), ("y", "z")]),
            }
        )
        == 4
    )


def test_materialize_writes_under_scratch_root(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_scratch_root(spark).path.removeprefix("file:") in file_path


def test_scratch_root_defaults_to_warehouse_dir(spark, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "never.set")
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert get_scratch_root(spark).path.startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    assert get_scratch_root(spark).path == checkpoint_dirs[1]


def test_compaction_bounds_run_count_and_merges_only_latest_runs():
    batches_written = 0
    for n_batches in range(1, 3_000):
        *retained_ends, latest_end = runs.get_run_end_batch_ids(n_batches)
        assert len(retained_ends) < runs.MAX_RUNS and latest_end == n_batches - 1
        assert (
            retained_ends
            == runs.get_run_end_batch_ids(n_batches - 1)[: len(retained_ends)]
        )
        batches_written += latest_end - max(retained_ends, default=-1)
    assert batches_written < 10 * 3_000


def test_conform_rejects_schema_mismatch(spark):
    with pytest.raises(
        schemas.SchemaError,
        match="unit_id should be bigint but is string; time should be int",
    ):
        schemas.PANEL_CELLS.conform(create_local_df(spark, "unit_id string"))


def test_conform_casts_numeric_types_of_different_width(spark):
    logs = create_local_df(
        spark,
        "note string, loss float, fit_id int, epoch bigint, batch_no smallint, batch_units int",
    )
    assert dict(schemas.BATCH_LOSSES.conform(logs).dtypes) == schemas.BATCH_LOSSES.types
