"""DuckDB reference queries used to test the final output of streaming jobs with exact results."""

from shotspark import league
from shotspark.plans.deliveries.sql import PARSED
from shotspark.plans.seasons.sql import unpivot_features
from shotspark.plans.shots.sql import (
    LATEST_BUCKET_ROWS,
    MAKE_RATE_COLUMNS,
    SHOT_CTES,
    for_each_label,
    season_columns,
    build_shot_ctes,
)

STREAM_SHOT_FILES = f"""
WITH {PARSED}, {build_shot_ctes("accepted")}
SELECT file_path, {season_columns("file_path")},
       (SELECT count(*) FROM accepted WHERE source_file = f.file_path) AS accepted_rows,
       (SELECT count(reason) FROM records r WHERE r.file_path = f.file_path) AS rejected_lines,
       (SELECT count(*) FROM shots WHERE source_file = f.file_path) AS shots
FROM files f"""

STREAM_MERGED_SHOTS = f"""
WITH {SHOT_CTES}
SELECT row_id, attempt_type, result, shot_no, year, season_type, team, opponent, player, player_id,
       game_id, period AS quarter, {for_each_label("{name}_value AS {name}")}
FROM shots WHERE season_type <> 'Unknown'"""

STREAM_MISSING_NAME_IDS = f"""
WITH {SHOT_CTES}
SELECT DISTINCT player_id,
       if(player_id IN (SELECT player_id FROM players), 'null_name', 'unlisted') AS reason
FROM shots WHERE player_id IS NOT NULL AND player IS NULL"""

STREAM_WEEKLY_MAKE_RATES = f"""
WITH {SHOT_CTES}
SELECT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start, attempt_type,
       {MAKE_RATE_COLUMNS},
       count(*) FILTER (list_count([{for_each_label("{name}_value")}]) < 4) AS uncoded_shots
FROM shots GROUP BY ALL"""

STREAM_CORRECTED_GAME_TOTALS = f"""
WITH newest AS ({LATEST_BUCKET_ROWS}), {build_shot_ctes("newest")}
SELECT game_id, player_id, count(DISTINCT row_id) AS buckets, sum(made + missed)::BIGINT AS shots,
       sum(made)::BIGINT AS makes, sum(made * if(attempt_type = 3, 3, 2))::BIGINT AS points
FROM pairs WHERE game_id IS NOT NULL AND player_id IS NOT NULL AND period IS NOT NULL
GROUP BY ALL"""

STREAM_FEATURE_MOMENTS = f"""
SELECT feature, count(*) AS n, avg(x) AS mean, var_pop(x) AS variance, min(x) AS min_value,
       max(x) AS max_value, var_pop(x) > 0.1 AS kept
FROM ({unpivot_features(league.CANDIDATE_FEATURES)}) WHERE x IS NOT NULL GROUP BY feature"""
