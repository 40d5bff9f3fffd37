"""Test sketch-based season coverage estimates against exact counts."""

import pytest

from shotspark.plans.shots.reports import approx_season_coverage
from tests.leagues import bucket, write_league


def test_estimates_are_accurate_beyond_sketch_size_and_ignore_duplicates(
    spark, tmp_path
):
    rows = [bucket(n, player_id=n, game_id=n // 2) for n in range(40_000)]
    rows += [bucket(-1, source_file="a.csv", player_id=1, game_id=None)]
    rows += [bucket(-2, source_file="a.csv", player_id=-5, u10_ft_fg2a=0)]
    players = [
        {"line_no": n, "player_id": n, "player_name": "Ann Ode"} for n in range(10_000)
    ]

    def get_coverage(dir_name, buckets):
        input_dir = write_league(
            tmp_path / dir_name, shot_buckets=buckets, players=players
        )
        return {
            row.year: row[2:]
            for row in approx_season_coverage(spark, input_dir).collect()
        }

    baseline = get_coverage("once", rows)
    duplicated = get_coverage("twice", rows + rows[::-1])
    assert baseline[None] == (1, 0, 1, 0) and (
        baseline[2024][0],
        duplicated[2024][0],
    ) == (40_000, 80_000)
    assert baseline[2024][1:] == pytest.approx((20_000, 40_000, 30_000), rel=0.03)
    assert duplicated[2024][1:] == baseline[2024][1:]
