"""A five-stage pipeline that turns raw documents into token files for training.

Each stage is a function of a Spark session, the previous stage's output and the input folder.
:func:`run` checkpoints every stage's result as Parquet, so a restart resumes after the last
completed stage. If a stage's input files or settings change, it and all downstream stages rerun.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The stages handle nulls, empty or long texts and empty tables the same way as their underlying
operators. The first four pass any extra columns through.
"""

import argparse
from functools import partial
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shotspark.llm.contamination import ContaminationRule, decontaminate
from shotspark.llm.corpus import read_corpus_table
from shotspark.llm.mixing import MixSettings
from shotspark.llm.near_duplicates import drop_near_duplicates
from shotspark.llm.quality import MIN_SCORE, QualityClassifier
from shotspark.llm.queries import write_and_checksum_tokens, fit_mixture
from shotspark.llm.sketches import Similarity
from shotspark.llm.token_files import TokenLayout, tokenizer_path
from shotspark.plans.stages import input_fingerprint, run_stage
from shotspark.session import build_session
from shotspark.storage import (
    free_shuffle_files,
    join_path,
    resolve_output_folder,
    scratch_scope,
    write_table,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on ``labels``; keep all if there are no labels.

    Null text is scored as an empty string. Duplicate rows are kept or dropped together.
    """
    return QualityClassifier.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).accepted(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Texts with no words and rows with no id are always kept. Rows that share an id are deduplicated.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words fall within ``benchmark`` passages.

    Texts with no words are kept. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so that each language's share is proportional to the square root of its token count.

    The total token count is preserved. A row with a null ``lang`` is assigned by its text like any
    other, and duplicate rows are counted individually.
    """
    return fit_mixture(docs).sample(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids to Arrow files and return its location and checksum.

    Upsampled rows are written once per copy. Null text yields only the end-of-sequence id.
    """
    return write_and_checksum_tokens(docs, output_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("token_ids", write_tokens),
]


def _stage_dependencies(spark: SparkSession, sf_dir: str, stage: str) -> list[str]:
    """Return the input fingerprints and settings a stage depends on, besides its upstream stage."""
    if stage == "token_ids":
        return [
            sha256(Path(tokenizer_path()).read_bytes()).hexdigest(),
            repr(TokenLayout()),
        ]
    tables, settings = {
        "quality": (["documents", "labels"], MIN_SCORE),
        "near_duplicates": ([], Similarity()),
        "decontamination": (["benchmark"], ContaminationRule()),
        "mixing": ([], MixSettings()),
    }[stage]
    fingerprints = (
        input_fingerprint(read_corpus_table(spark, sf_dir, name)) for name in tables
    )
    return [*fingerprints, repr(settings)]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's result.

    Each stage writes to its own folder under ``output_dir``; token files go to ``tokens``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    upstream = []
    for name, stage in STAGES:
        stage_dir, deps = join_path(output_dir, name), upstream + _stage_dependencies(
            spark, sf_dir, name
        )
        options = {"output_dir": output_dir} if stage is write_tokens else {}
        compute = partial(stage, spark, docs, sf_dir, **options)
        with scratch_scope(spark):
            upstream = [
                run_stage(
                    spark, stage_dir, lambda: write_table(compute(), stage_dir), deps
                )
            ]
        free_shuffle_files(spark)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="the folder that the stages write to")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output).show()
