"""Tests for panel operators on a hand-computed five-unit example, and for panel job outputs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tauline.functions.sql import create_local_df
from tauline.operators import encoding
from tauline.operators.panel import effects
from tauline.operators.panel.baseline import baseline_cells
from tauline.operators.panel.features import (
    PanelFeatures,
    PeriodScales,
    assemble_features,
    join_replicate_scales,
)
from tauline.operators.panel.spec import PanelSpec
from tauline.operators.panel.validation import (
    InvalidPanelError,
    check_units,
    build_valid_units,
)
from tauline.operators.resampling import ClusterResampler, add_percentile_intervals
from tauline.plans.counterfactuals import scored_panel_refresh
from tauline.plans.panel import panel_sorted_write, panel_validate
from tauline.sources.parquet import read_table
from tauline.sources.schemas import PANEL_CELLS
from tauline.storage.scratch import materialize
from tauline.storage.tables import get_current_folder, read_published
from tests import builders
from tests.comparing import assert_same_rows

YEARLY_PANEL_SPEC = PanelSpec(n_periods=4, first_period=2001)


def feature_names(features: PanelFeatures, units) -> list[str]:
    return [row.feature for row in sorted(features.names(units.sparkSession).collect())]


@pytest.fixture(scope="module")
def units(spark):
    firms = [
        (1, [10, 11, 12, 14], None, "East", "Retail"),
        (2, [10, 11, 15, 20], None, "South", "Tech"),
        (3, [10, 15, 17, 22], 2003, "North", "Tech"),
        (4, [10, 15, 18, 26], 2004, "North", "Retail"),
        (5, [10, 14, 17, 20], 2002, "South", "Tech"),
    ]
    cells = []
    for unit_id, outcomes, treat_time, region, sector in firms:
        static = {
            "region": region,
            "sector": sector,
            "size": 10.0 * unit_id,
            "digital_index": unit_id / 5,
        }
        cells += builders.make_unit_cells(
            unit_id, outcomes, treat_time, YEARLY_PANEL_SPEC.first_period, **static
        )
    return materialize(
        build_valid_units(
            builders.to_frame(spark, PANEL_CELLS, cells), YEARLY_PANEL_SPEC
        )
    )


def test_features_mask_treated_outcomes(units):
    features = PanelFeatures.fit(units, YEARLY_PANEL_SPEC)
    assert features.periods.mu == approx([10, 13, 15, 17])
    assert features.periods.sigma == approx([1, 2, 6**0.5, 3])
    unit_row = features.transform(units).filter("unit_id = 3").first()
    assert unit_row.features == approx(
        [0, 1, 0, 0, 1, 1, 0, 0, 0, 1, 0, 0, 1, 0, 0, 0, 0]
    )
    assert unit_row.targets == approx([0, 1, 2 / 6**0.5, 5 / 3])
    assert feature_names(features, units)[6:10] == [
        "mask_2003",
        "mask_2004",
        "region_East",
        "region_North",
    ]


def test_effect_report_averages_cells_and_assigns_median_ties_to_low_group(units):
    cells = baseline_cells(
        effects.with_median_split(units, YEARLY_PANEL_SPEC), YEARLY_PANEL_SPEC
    )
    report = effects.effect_report(
        cells, effects.report_dimensions(YEARLY_PANEL_SPEC), YEARLY_PANEL_SPEC
    ).collect()
    assert {(row.dimension, row.level): row.att for row in report} == approx(
        {
            ("overall", "all"): 22 / 6,
            ("event_time", "0"): 4,
            ("event_time", "1"): 3.5,
            ("event_time", "2"): 3,
            ("region", "North"): 16 / 3,
            ("region", "South"): 2,
            ("sector", "Retail"): 9,
            ("sector", "Tech"): 2.6,
            ("digital", "high"): 3.75,
            ("digital", "low"): 3.5,
        }
    )


def test_only_units_strictly_above_median_are_high_responders(units):
    labels = effects.effect_labels(baseline_cells(units, YEARLY_PANEL_SPEC)).select(
        "unit_id", "tau_i", "h_i"
    )
    assert sorted(map(tuple, labels.collect())) == [(3, 3.5, 0), (4, 9, 1), (5, 2, 0)]


def test_unit_sampled_twice_is_counted_twice(units):
    resampled_df = ClusterResampler(units, "unit_id").resample(range(1))
    assert [row.unit_id for row in resampled_df.orderBy("boot_unit").collect()] == [
        5,
        3,
        2,
        1,
        3,
    ]
    assert effects.average_effects(
        baseline_cells(resampled_df, YEARLY_PANEL_SPEC), []
    ).first().att == approx(3.5)


def test_feature_positions_are_stable_when_replicate_lacks_a_level(units):
    fitted = PanelFeatures.fit(units, YEARLY_PANEL_SPEC)
    resampled_df = ClusterResampler(units, "unit_id").resample()
    scaled_df = join_replicate_scales(
        resampled_df, PeriodScales.fit_per_replicate(resampled_df, YEARLY_PANEL_SPEC)
    )
    rows = assemble_features(scaled_df, fitted.encoder, YEARLY_PANEL_SPEC).collect()
    east_index = feature_names(fitted, units).index("region_East")
    assert len({row.replicate for row in rows if row.region == "East"}) < 50
    assert all(
        len(row.features) == fitted.size
        and row.features[east_index] == (row.region == "East")
        for row in rows
    )


def test_percentile_intervals_interpolate_between_replicates(spark):
    point_df = create_local_df(spark, "name string", [("drawn",), ("never drawn",)])
    replicates = spark.range(1, 51).selectExpr(
        "'drawn' AS name", "double(id) AS estimate"
    )
    sampled, unsampled = sorted(
        add_percentile_intervals(
            point_df, replicates, ["name"], "estimate", 0.95
        ).collect()
    )
    assert sampled[1:] == approx((50, 2.225, 48.775))
    assert unsampled[1:] == (0, None, None)


def test_validation_detects_missing_period_in_long_panel(spark):
    weekly_spec = PanelSpec(n_periods=70, first_period=-2)
    complete, incomplete = (
        builders.make_unit_cells(unit_id, [1.0] * 70, first_period=-2)
        for unit_id in (1, 2)
    )
    incomplete[68] = incomplete[0]
    cells = builders.to_frame(spark, PANEL_CELLS, complete + incomplete)
    assert [row.unit_id for row in build_valid_units(cells, weekly_spec).collect()] == [
        1
    ]
    checks = check_units(cells, weekly_spec).collect()
    assert sorted((row.n_periods, row.valid) for row in checks) == [
        (69, False),
        (70, True),
    ]


def test_in_memory_and_stored_levels_produce_same_encoding(spark, units, monkeypatch):
    in_memory = PanelFeatures.fit(units, YEARLY_PANEL_SPEC)
    monkeypatch.setattr(encoding, "LISTED_LEVELS", 4)
    stored = PanelFeatures.fit(units, YEARLY_PANEL_SPEC)
    assert in_memory.encoder.levels.stored is None and not stored.encoder.levels.listed
    assert_same_rows(stored.names(spark), in_memory.names(spark))
    vectors = (
        dict(fitted.transform(units).select("unit_id", "features").collect())
        for fitted in (in_memory, stored)
    )
    assert next(vectors) == next(vectors)


def test_validation_accepts_or_quarantines_each_row_exactly_once(
    spark, awkward_dir, output
):
    checks = panel_validate(spark, awkward_dir, output.path)
    accepted = read_published(output / "accepted")
    quarantine = read_published(output / "quarantine")
    assert_same_rows(
        accepted.unionByName(quarantine.drop("faults")),
        read_table(spark, awkward_dir, PANEL_CELLS),
    )
    assert_same_rows(
        accepted.select("unit_id").distinct(), checks.filter("valid").select("unit_id")
    )
    assert (
        quarantine.filter("unit_id = 203").first().faults
        == "repeated periods; varying static columns"
    )


def test_strict_validation_fails_before_writing(spark, awkward_dir, output):
    with pytest.raises(
        InvalidPanelError, match=r"22 invalid units, among them 100 \(missing values\)"
    ):
        panel_validate(spark, awkward_dir, output.path, strict=True)
    assert not output.exists()


@pytest.mark.usefixtures("large_data_plans")
def test_sorted_write_is_globally_ordered_across_files(spark, awkward_dir, output):
    panel_sorted_write(spark, awkward_dir, output.path)
    files = sorted(Path(get_current_folder(output / "panel").path).glob("*.parquet"))
    indexes = [
        index
        for file in files
        for index in pq.read_table(file)["row_index"].to_pylist()
    ]
    assert len(files) > 1
    assert indexes == list(range(len(indexes)))
    assert_same_rows(
        read_published(output / "panel").drop("row_index"),
        read_table(spark, awkward_dir, PANEL_CELLS),
    )


def test_prediction_refresh_adds_no_extra_rows_or_columns(spark, awkward_dir, output):
    scored_panel_refresh(spark, awkward_dir, output.path)
    scored_df = read_published(output / "scored_panel")
    assert scored_df.columns == [*PANEL_CELLS.columns, "pred0", "treated_post", "tau"]
    assert_same_rows(
        scored_df.select(*PANEL_CELLS.columns),
        read_table(spark, awkward_dir, PANEL_CELLS),
    )
