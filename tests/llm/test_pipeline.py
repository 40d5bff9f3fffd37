from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from shotspark.storage import write_table
from tests.llm.corpora import random_text, table, replace_words

QUESTION = random_text("question", 30)


def write_inputs(spark, folder, documents, labels, benchmark):
    tables = {
        "documents": table(spark, documents, "doc_id bigint, text string, lang string"),
        "labels": table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": table(spark, benchmark, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return tables["documents"].columns


def test_stages_run_in_sequence_and_rerun_only_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    clean = [(n, random_text(n, 100 + n), "aa") for n in range(180)]
    clean += [
        (n, random_text(n, n - 80, 300).replace("w", "z"), "zz")
        for n in range(180, 200)
    ]
    edge_cases = [
        (200, None, None),
        (201, "", "aa"),
        (202, random_text(202, 400), None),
        (None, "an id", "aa"),
    ]
    spam = [(n, f"{random_text(n, 1)}!!! " * (n - 280), "aa") for n in range(300, 340)]
    duplicates = [
        (400, clean[0][1], "aa"),
        (401, replace_words(clean[99][1], [50]), "aa"),
    ]
    contaminated = [(500, f"{random_text(500, 100)} {QUESTION}", "aa")]
    labels = [(row[0], 1) for row in clean[::2] + edge_cases] + [
        (row[0], 0) for row in spam[::2]
    ]
    documents = [*clean, clean[5], *edge_cases, *spam, *duplicates, *contaminated]
    columns = write_inputs(spark, tmp_path, documents, labels, [(1, QUESTION)])

    token_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    def count_stage_ids(stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.columns == columns
        return count_ids(stage_df.collect())

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_stage_ids("quality") == count_ids(documents) - count_ids(spam)
    assert count_stage_ids("near_duplicates") == count_ids(
        clean + edge_cases + contaminated
    )
    assert count_stage_ids("decontamination") == count_ids(clean + edge_cases)
    mixed_counts = count_stage_ids("mixing")
    assert (
        all(mixed_counts[n] >= 2 for n in range(180, 200))
        and 120 < len(mixed_counts) < 200
    )
    assert count_ids(token_rows) == mixed_counts

    monkeypatch.setattr(
        corpus_pipeline, "write_table", lambda *_: pytest.fail("a stage ran again")
    )
    assert (
        count_ids(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
        )
        == mixed_counts
    )

    def write_table_spy(df, folder):
        rerun_stages.append(Path(folder).name)
        return write_table(df, folder)

    rerun_stages = []
    benchmark_df = table(spark, [(1, clean[7][1])], "item_id bigint, text string")
    write_table(benchmark_df, str(tmp_path / "benchmark.parquet"))
    monkeypatch.setattr(corpus_pipeline, "write_table", write_table_spy)
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert rerun_stages == ["decontamination", "mixing", "token_ids"]
    assert count_stage_ids("decontamination") == count_ids(
        clean + edge_cases + contaminated
    ) - count_ids([clean[7]])


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
