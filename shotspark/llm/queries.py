"""Queries that run each operator on its full table, given a session and an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, sha2, struct, transform

from shotspark.functions.values import alias_columns
from shotspark.llm.chat import (
    to_reply_chains,
    audit_conversations,
    format_conversations,
)
from shotspark.llm.contamination import find_contamination
from shotspark.llm.corpus import select_document_texts, in_fold, read_corpus_table
from shotspark.llm.domains import DomainClassifier
from shotspark.llm.exact_duplicates import find_exact_duplicates
from shotspark.llm.fill_in_middle import InfillSettings, fill_in_middle, restore_text
from shotspark.llm.language import LanguageProfiles
from shotspark.llm.main_text import extract_main_text
from shotspark.llm.manifest import Manifest
from shotspark.llm.merkle_forest import flatten_proof
from shotspark.llm.mixing import MixSettings, Mixture
from shotspark.llm.near_duplicates import near_duplicates
from shotspark.llm.quality import MIN_SCORE, QualityClassifier
from shotspark.llm.repeated_spans import remove_repeated_spans
from shotspark.llm.sentence_pieces import SentencePieces
from shotspark.llm.sketches import Similarity
from shotspark.llm.token_files import (
    read_token_files,
    tokenizer_path,
    write_token_files,
)
from shotspark.storage import join_path, resolve_output_folder, write_table


def fit_mixture(
    docs: DataFrame, domain: str = "lang", settings: MixSettings = MixSettings()
) -> Mixture:
    """Train a domain classifier on the ``domain`` label column and fit the sampling rates."""
    return Mixture.fit(docs, DomainClassifier.fit(docs, domain), settings)


def mixture_rates(
    spark: SparkSession,
    input_dir: str,
    domain: str = "lang",
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return each document's most likely domain, sampling rate and copy count in the mixture."""
    rates = fit_mixture(read_corpus_table(spark, input_dir), domain, settings).rates()
    posterior = array_max("posteriors").alias("posterior")
    return rates.select("doc_id", "n_tokens", "domain", posterior, "rate", "copies")


def predicted_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained with a 25% holdout."""
    docs = read_corpus_table(spark, input_dir)
    held_out = in_fold(2, 4)
    prediction = LanguageProfiles.fit(docs.filter(~held_out)).identify()
    predicted = docs.select(
        "doc_id", *alias_columns(held_out=held_out, guess=prediction)
    )
    return predicted.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def write_and_audit_chats(
    conversations: DataFrame,
    output_dir: str | None = None,
    turns_per_part: int | None = 1_024,
) -> DataFrame:
    """Write conversations to ``formatted_chats``, parse them back and return their digests.

    Conversations can be arbitrarily long, so they are stored in parts. The digests cover whole
    conversations and do not depend on ``turns_per_part``.
    """
    path = join_path(
        resolve_output_folder(conversations.sparkSession, output_dir), "formatted_chats"
    )
    formatted = format_conversations(
        to_reply_chains(conversations), turns_per_part=turns_per_part
    )
    formatted = write_table(formatted, path)
    return (
        audit_conversations(formatted)
        .drop("branch")
        .withColumnRenamed("tree_id", "conv_id")
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 0.85 similarity on three-word shingles."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return near_duplicates(read_corpus_table(spark, input_dir), similarity)


def removed_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated spans of 100+ bytes; return per-document counts and the output digest."""
    return remove_repeated_spans(read_corpus_table(spark, input_dir)).selectExpr(
        *("doc_id", "n_bytes", "n_bytes - length(kept) AS n_removed"),
        *("bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's matched word count, matched benchmark items and contamination flag.

    Also includes the ``longest`` verbatim match, its item id, and its start offset in both texts.
    """
    docs, items = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    fields = "longest", "longest_start", "item_id", "item_start"
    best_match = array_max(
        transform("matches", lambda m: struct(*(m[f].alias(f) for f in fields)))
    )
    contamination = find_contamination(docs, items).withColumn("best", best_match)
    return contamination.selectExpr(
        *("doc_id", "n_words", "n_hit", "bigint(size(item_ids)) AS n_items"),
        *(
            "sha2(array_join(item_ids, ','), 256) AS items_sha256",
            "contaminated",
            "best.*",
        ),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's main text, length in code points and count of blocks on other pages."""
    texts = extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared"
    )


def write_and_checksum_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token ids to ``tokens`` and return each document's offset, length and checksum."""
    folder = join_path(resolve_output_folder(docs.sparkSession, output_dir), "tokens")
    write_token_files(docs, folder, tokenizer_file or tokenizer_path())
    return read_token_files(docs.sparkSession, folder).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def stored_token_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`write_and_checksum_tokens` on all documents."""
    return write_and_checksum_tokens(read_corpus_table(spark, input_dir), output_dir)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, using a model trained with 20% of the labels held out."""
    docs = read_corpus_table(spark, input_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, input_dir, "labels").filter(~held_out)
    score = QualityClassifier.fit(docs, labels).score()
    scored = docs.select("doc_id", *alias_columns(held_out=held_out, score=score))
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is the one to keep."""
    groups = find_exact_duplicates(
        read_corpus_table(spark, input_dir), keep_largest=True
    )
    return groups.withColumnRenamed("digest", "text_sha256")


def sentence_piece_digests(
    spark: SparkSession, input_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    tokenizer = SentencePieces.load(model_file or tokenizer_path("piece_bpe_32k.model"))
    texts = select_document_texts(read_corpus_table(spark, input_dir))
    return texts.withColumn("coded", tokenizer.round_trip("text")).selectExpr(
        *("doc_id", "bigint(size(coded.ids)) AS n_tokens"),
        "sha2(concat_ws(',', CAST(coded.ids AS array<string>)), 256) AS ids_sha256",
        "sha2(coded.text, 256) AS decoded_sha256",
    )


def fill_in_middle_digests(
    spark: SparkSession, input_dir: str, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Return each document's infill split and digests of the example and the restored text."""
    restored = restore_text(marks=settings.sentinels)
    return fill_in_middle(read_corpus_table(spark, input_dir), settings).select(
        *("doc_id", col("n_units").alias("n"), "form", "prefix_chars", "middle_chars"),
        *alias_columns(
            output_sha256=sha2("output", 256), restored_sha256=sha2(restored, 256)
        ),
    )


def audit_corpus_copy(
    original: DataFrame, copy: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write a ``manifest`` of the original documents and verify each row of a copy against it."""
    folder = join_path(
        resolve_output_folder(original.sparkSession, output_dir), "manifest"
    )
    manifest = Manifest.write(original, folder)
    digests = alias_columns(
        root=manifest.root, proof_sha256=sha2(flatten_proof("proof"), 256)
    )
    verification = manifest.verify(copy)
    return verification.select(
        "doc_id", "leaf", "subroot", *digests, "folded_root", "verified"
    )
