"""The end-to-end study pipeline as a single restartable job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shotspark.functions.values import alias_columns
from shotspark.operators.columns import union_by_name
from shotspark.plans.model.evaluation import write_evaluation
from shotspark.plans.model.matrix import build_matrix_from_merged_shots
from shotspark.plans.names.recovery import (
    DEFAULT_RETRY_POLICY,
    load_logged_pages,
    write_recovered_names,
)
from shotspark.plans.seasons.archetypes import player_archetypes, read_archetypes
from shotspark.plans.seasons.segments import season_segments
from shotspark.plans.shots.cleaning import (
    quarter_table,
    recode_shots,
    stored_merged,
    stored_quarters,
    stored_shots,
)
from shotspark.plans.shots.counts import expand_shots
from shotspark.plans.shots.positions import select_season_positions
from shotspark.plans.stages import input_fingerprint, run_stage, run_concurrently
from shotspark.sources.tables import table_path
from shotspark.storage import join_path, resolve_output_folder


def full_study_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run cleaning, name recovery, both clusterings and the shot model; return stage row counts.

    Each stage reads the persisted output of its upstream stages and validates the columns::

        quarters -> shots -> names
                          -> merged -> model
                         archetypes ->
        segments

    Independent stages run concurrently. Rerun with the same ``output_dir`` to resume after an
    interruption: completed stages are skipped. Partially written stages are rebuilt, as is
    everything downstream of an input table whose files have changed.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    quarters, shots, merged = (
        get_table(output_dir)
        for get_table in (stored_quarters, stored_shots, stored_merged)
    )
    names_dir, segments_dir, archetypes_dir, model_dir = (
        join_path(output_dir, name)
        for name in ("names", "segments", "archetypes", "model")
    )
    write_quarters, write_segments, write_archetypes = (
        partial(job, spark, input_dir, output_dir)
        for job in (quarter_table, season_segments, player_archetypes)
    )

    def write_shots() -> None:
        shots.write(expand_shots(quarters.read_checked(spark), labelled=True))

    def write_merged() -> None:
        merged.write(recode_shots(shots.read_checked(spark)))

    def write_names() -> None:
        unnamed_shots = shots.read_checked(spark).filter(
            "player IS NULL AND player_id IS NOT NULL"
        )
        player_ids = unnamed_shots.select("player_id").distinct()
        write_recovered_names(
            player_ids,
            load_logged_pages(spark, input_dir),
            DEFAULT_RETRY_POLICY,
            names_dir,
        )

    def write_model() -> None:
        positions = select_season_positions(read_archetypes(spark, output_dir))
        write_evaluation(
            build_matrix_from_merged_shots(merged.read_checked(spark), positions),
            model_dir,
        )

    def fingerprint_tables(*table_names: str) -> list[str]:
        return [
            input_fingerprint(spark.read.parquet(table_path(input_dir, name)))
            for name in table_names
        ]

    def run_cleaning_stages() -> tuple[str, str]:
        fingerprints = fingerprint_tables("shot_buckets", "teams", "players")
        quarters_run_id = run_stage(
            spark, quarters.path, write_quarters, after=fingerprints
        )
        shots_run_id = run_stage(
            spark, shots.path, write_shots, after=[quarters_run_id]
        )
        return shots_run_id, run_stage(
            spark, merged.path, write_merged, after=[shots_run_id]
        )

    (shots_run_id, merged_run_id), archetypes_run_id, _ = run_concurrently(
        spark,
        run_cleaning_stages,
        lambda: run_stage(
            spark,
            archetypes_dir,
            write_archetypes,
            after=fingerprint_tables("player_seasons"),
        ),
        lambda: run_stage(
            spark,
            segments_dir,
            write_segments,
            after=fingerprint_tables("season_averages"),
        ),
    )
    run_concurrently(
        spark,
        lambda: run_stage(
            spark,
            names_dir,
            write_names,
            after=[shots_run_id, *fingerprint_tables("player_pages")],
        ),
        lambda: run_stage(
            spark, model_dir, write_model, after=[merged_run_id, archetypes_run_id]
        ),
    )

    outputs = {
        "quarter_table": quarters.read(spark),
        "shot_log": shots.read(spark),
        "merged_shots": merged.read(spark),
        "recover_player_names": spark.read.parquet(join_path(names_dir, "recovered")),
        "season_segments": spark.read.parquet(join_path(segments_dir, "rows")),
        "player_archetypes": read_archetypes(spark, output_dir),
        "shot_outcome_model": spark.read.parquet(join_path(model_dir, "predictions")),
    }
    return union_by_name(
        df.agg(*alias_columns(stage=stage, output_rows=count("*")))
        for stage, df in outputs.items()
    )


JOBS = (full_study_run,)
