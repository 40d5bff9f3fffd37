"""DuckDB reference queries for testing the jobs that don't parse HTML."""

from shotspark import league
from shotspark.plans.shots.sql import SHOT_CTES

MISSING_NAME_IDS = f"""
WITH {SHOT_CTES}
SELECT player_id, '{league.PROFILE_URL}' || player_id AS url, count(*) AS shots,
       count(DISTINCT source_file) AS files
FROM shots WHERE player_id IS NOT NULL AND player IS NULL GROUP BY player_id"""

MISSING_NAME_COUNTS = f"""
WITH {SHOT_CTES}
SELECT if(grouping(season_type) = 1, 'all', 'season') AS scope, year, season_type,
       count(DISTINCT player_id) AS shooters,
       count(DISTINCT player_id) FILTER (player IS NULL) AS unnamed_shooters,
       count(*) FILTER (player IS NULL) AS unnamed_shots
FROM shots WHERE player_id IS NOT NULL GROUP BY GROUPING SETS ((year, season_type), ())"""
