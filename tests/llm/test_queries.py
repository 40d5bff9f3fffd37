"""Test the queries on the sample corpus against reference SQL, HTML markup or held-out labels."""

import html
import re
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shotspark.llm import queries, sql
from shotspark.llm.corpus import read_corpus_table
from shotspark.llm.token_files import tokenizer_path
from tests.comparing import assert_rows, assert_same_table

WORD_PATTERN = rb"[a-z0-9\x80-\xff]+"


@pytest.fixture(scope="module")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "exact_duplicate_groups",
        "near_duplicate_components",
        "benchmark_contamination",
        "fill_in_middle_digests",
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(sql, name.upper())))
    assert_same_table(
        getattr(queries, name)(spark, corpus_dir)[expected.column_names], expected
    )


def test_predicts_held_out_languages(spark, corpus_dir):
    predictions_df = queries.predicted_languages(spark, corpus_dir).where("held_out")
    rows = predictions_df.join(read_corpus_table(spark, corpus_dir), "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows) > 200
    assert all(0 <= row.score <= 1 for row in rows)


def test_predicts_held_out_quality_labels(spark, corpus_dir):
    scores_df = queries.quality_scores(spark, corpus_dir).where("held_out")
    rows = scores_df.join(
        read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    ).collect()
    for quality in (0, 1):
        predictions = [row.predicted for row in rows if row.quality == quality]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 5


def test_page_texts_extracts_only_article_text(spark, corpus_dir):
    expected = []
    for page in read_corpus_table(spark, corpus_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in article.split("<p>"))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_texts(spark, corpus_dir).drop("n_shared"), expected)


def test_contamination_reports_longest_match_offsets(spark, corpus_dir):
    def load_words_by_id(table_name, id_col):
        rows = read_corpus_table(spark, corpus_dir, table_name).collect()
        return {
            str(row[id_col]): re.findall(WORD_PATTERN, row.text.encode().lower())
            for row in rows
        }

    docs = load_words_by_id("documents", "doc_id")
    items = load_words_by_id("benchmark", "item_id")
    contaminated_rows = (
        queries.benchmark_contamination(spark, corpus_dir).where("n_hit > 0").collect()
    )
    for row in contaminated_rows:
        matched_words = docs[str(row.doc_id)][row.longest_start :][: row.longest]
        assert (
            matched_words
            and matched_words == items[row.item_id][row.item_start :][: row.longest]
        )
    assert contaminated_rows


def test_mixture_rates_preserve_token_count_and_upsample_rare_domains(
    spark, corpus_dir
):
    rates = queries.mixture_rates(spark, corpus_dir).toPandas()
    assert (rates.rate * rates.n_tokens).sum() == pytest.approx(
        rates.n_tokens.sum(), rel=1e-3
    )
    by_domain = rates.groupby("domain").agg({"n_tokens": "sum", "rate": "median"})
    assert by_domain.sort_values("n_tokens").rate.is_monotonic_decreasing


def test_stored_token_ids_match_tokenizer(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    start = 0
    expected = []
    for doc in sorted(read_corpus_table(spark, corpus_dir).collect()):
        ids = np.array([*tokenizer.encode(doc.text or "").ids, 0], "<u4")
        expected.append((doc.doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_token_ids(spark, corpus_dir), expected)
