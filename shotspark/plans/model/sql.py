"""DuckDB reference queries for testing the jobs that don't train a model."""

from shotspark import league
from shotspark.plans.shots.sql import (
    LABEL_COLUMNS_SQL,
    POSITIONED_CTES,
    SHOT_CTES,
    for_each_label,
)


def _min_max_scale(expr: str, name: str) -> str:
    low = f"min({expr}) OVER ()"
    high = f"max({expr}) OVER ()"
    return f"coalesce(({expr} - {low}) / nullif({high} - {low}, 0), 0) AS {name}_scaled"


SHOT_MODEL_MATRIX = f"""
WITH {POSITIONED_CTES}
SELECT row_id, attempt_type, result, shot_no, season_row_id, {_min_max_scale("period", "period")},
       {", ".join(_min_max_scale(f"{name}_value", name) for name in league.LABEL_COLUMNS)},
       {_min_max_scale("attempt_type", "attempt_type")},
       pos = 'PG' AS pos_pg, pos = 'SG' AS pos_sg, pos = 'SF' AS pos_sf, pos = 'PF' AS pos_pf,
       pos NOT IN ('PG', 'SG', 'SF', 'PF') AS pos_c, result = 'Make' AS made
FROM positioned
WHERE pos IS NOT NULL AND period IS NOT NULL
  AND {" AND ".join(f"{name}_value IS NOT NULL" for name in league.LABEL_COLUMNS)}"""

ENCODE_FEATURES_BY_TYPE = rf"""
WITH {POSITIONED_CTES},
    inputs AS (
        SELECT struct_pack(row_id, attempt_type, result, shot_no, season_row_id) AS shot, pos,
               period::VARCHAR AS quarter, attempt_type::VARCHAR AS attempt_type,
               {for_each_label("coalesce({code}, {name}) AS {name}")}
        FROM positioned),
    cells AS (
        SELECT *, count(*) OVER (PARTITION BY shot) = 7 AS complete,
               TRY_CAST(cell AS DOUBLE) AS x,
               name <> 'pos' AND bool_and(
                   regexp_full_match(cell, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?'))
                   OVER (PARTITION BY name) AS is_numeric
        FROM inputs UNPIVOT (cell FOR name IN (pos, quarter, attempt_type, {LABEL_COLUMNS_SQL}))),
    features AS (
        SELECT shot, if(is_numeric, name, name || '_' || cell) AS feature,
               if(is_numeric, (x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0),
                  (cell > min(cell) OVER w)::DOUBLE) AS value
        FROM cells WHERE complete WINDOW w AS (PARTITION BY name))
SELECT shot.*, feature, value FROM (
    SELECT * FROM features WHERE value <> 0 AND feature <> 'pos_C'
    UNION ALL
    SELECT shot, 'pos_C', 1 FROM features GROUP BY shot
    HAVING count_if(value = 1 AND feature IN ('pos_PG', 'pos_SG', 'pos_SF', 'pos_PF')) = 0)"""

_BASELINE_CELLS = f"""
    {SHOT_CTES},
    votes AS (
        SELECT season_type, result AS actual,
               if(avg(hit) FILTER (season_type = 'Reg Season')
                      OVER (PARTITION BY attempt_type, close_def_dist) > 0.5,
                  'Make', 'Miss') AS predicted
        FROM shots),
    cells AS (
        SELECT actual, predicted, count(*) FILTER (season_type = 'Playoffs') AS shots
        FROM (VALUES ('Miss', 'Miss'), ('Miss', 'Make'), ('Make', 'Miss'), ('Make', 'Make'))
             AS grid(actual, predicted)
        LEFT JOIN votes USING (actual, predicted) GROUP BY ALL)"""

BASELINE_CONFUSION_MATRIX = f"""
WITH {_BASELINE_CELLS}
SELECT *, shots / greatest(sum(shots) OVER (PARTITION BY actual), 1) AS share FROM cells"""

BASELINE_CLASSIFICATION_REPORT = f"""
WITH {_BASELINE_CELLS},
    rates AS (
        SELECT actual AS label, shots AS hits, sum(shots) OVER (PARTITION BY actual) AS n,
               shots / greatest(sum(shots) OVER (PARTITION BY predicted), 1) AS p,
               shots / greatest(sum(shots) OVER (PARTITION BY actual), 1) AS r
        FROM cells QUALIFY actual = predicted),
    classes AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f FROM rates)
SELECT label, p AS "precision", r AS recall, f AS f1, n::BIGINT AS support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(n), 1), sum(n)::BIGINT FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
       sum(f * n) / greatest(sum(n), 1), sum(n)::BIGINT
FROM classes"""
