"""Tests that games played is a join key only for ambiguous names. All names are fictional."""

import pytest

from shotspark.operators.joins import BROADCAST_BYTES_CONF_KEY, DEFAULT_BROADCAST_BYTES
from shotspark.plans.shots.linking import link_season_player_ids
from tests.comparing import assert_rows
from tests.leagues import write_league
from tests.task_metrics import recorded_tasks


def write_season_tables(folder, seasons, averages):
    season_columns = "row_id", "player", "year", "g"
    average_columns = "player_id", "player_name", "season", "games_played"
    return write_league(
        folder / "league",
        player_seasons=[dict(zip(season_columns, row, strict=True)) for row in seasons],
        season_averages=[
            dict(zip(average_columns, row, strict=True), row_id=i)
            for i, row in enumerate(averages)
        ],
    )


def test_unambiguous_names_are_not_grouped_by_games_played(spark, tmp_path):
    ids = range(500)
    seasons = [(i, f"Ann {i}", 2024, 50) for i in ids]
    league_dir = write_season_tables(
        tmp_path, seasons, [(i, f"ANN {i}", 2023, 60) for i in ids]
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        links_df = link_season_player_ids(spark, league_dir)
    assert_rows(
        links_df.select("row_id", "candidates", "player_id"), [(i, 1, i) for i in ids]
    )
    assert sum(task.rows_shuffled for task in tasks) < 3 * len(ids)


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, -1])
def test_handles_ambiguous_names_nulls_and_duplicates(
    spark, configured, tmp_path, broadcast_bytes
):
    averages = [
        *[(1, "Bo Ré", 2023, 10)] * 2,
        (2, "bo re*", 2023, 20),
        (3, "BORE", 2023, 20),
        (4, "Bo Re", 2023, None),
        (None, "Bo Re", 2023, 10),
        (5, "Bo Re", 2022, 70),
        (6, "Bo Re", None, 10),
        (7, " *", 2023, 10),
        (8, None, 2023, 10),
    ]
    cases = [
        *[((1, "Bo Re", 2024, 10), (4, 1))] * 2,
        ((2, "bo ré", 2024, 20), (4, None)),
        ((3, "Bo Re", 2024, 30), (4, None)),
        ((4, "Bo Re", 2024, None), (4, None)),
        *[((5, "Bo Re", 2023, None), (1, 5))] * 2,
        ((6, "Bo Re", None, 10), (0, None)),
        ((7, "", 2024, 10), (0, None)),
        ((8, None, 2024, 10), (0, None)),
    ]
    league_dir = write_season_tables(
        tmp_path, [season for season, _ in cases], averages
    )
    with configured({BROADCAST_BYTES_CONF_KEY: str(broadcast_bytes)}):
        links_df = link_season_player_ids(spark, league_dir)
    expected = [(*season[:3], *link) for season, link in cases]
    assert_rows(
        links_df.select("row_id", "player", "year", "candidates", "player_id"), expected
    )
