"""Tests for the Merkle tree corpus manifest. All documents and edits are synthetic."""

import pytest
from pyspark.sql import Row

from shotspark.llm.manifest import EMPTY_ROOT, Manifest
from shotspark.llm.merkle_forest import TreeShape
from shotspark.llm.queries import audit_corpus_copy
from tests.comparing import assert_rows, get_physical_plan
from tests.llm import plain_merkle as plain
from tests.llm.corpora import random_text, table

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# Sizes straddle sibling group and subtree boundaries; names sort differently in UTF-8 and UTF-16.
SOURCE_SIZES = {
    None: 3,
    "": 1,
    "+": 16,
    "a": 17,
    "B": 256,
    "￮": 257,
    "😀": 2,
    "large": 1_100,
}


def make_corpus(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (n * 37 % 9_973 - 50, source, "en", n, f"É {n}")
        for n, source in enumerate(sources)
    ]


def to_docs_df(spark, rows):
    conflicting_names = {"run": "tree", "data": "node", "start": "position"}
    return table(spark, rows, SCHEMA).withColumnsRenamed(conflicting_names)


def to_proof_rows(entries):
    return [
        (*row[:2], plain.leaf(row), subroot, [Row(left=a, right=b) for a, b in proof])
        for row, subroot, proof in entries
    ]


@pytest.mark.parametrize(
    ("shape", "stored"), [(TreeShape(), [0, 2, 4]), (TreeShape(2, 3), [0, 3, 6, 9, 12])]
)
def test_proofs_from_stored_levels_match_full_tree_reference(
    spark, tmp_path, shape, stored
):
    rows = make_corpus(SOURCE_SIZES | {f"s{n}": 1 for n in range(12)})
    rows += [(None, "a", None, None, None), (7, "s1", "", 0, "")]
    rows += [(8, "s1", "-", -1, random_text(1, 10**5))]
    root, entries = plain.manifest(rows, shape.fanout)
    Manifest.write(to_docs_df(spark, rows), str(tmp_path), shape=shape)
    manifest = Manifest.read(spark, str(tmp_path))

    assert manifest.root == root
    assert (
        sorted(int(f.name[6:]) for f in tmp_path.glob("*/documents/level-*")) == stored
    )
    assert_rows(manifest.subroots(), {(row[1], subroot) for row, subroot, _ in entries})
    assert_rows(manifest.proofs(), to_proof_rows(entries))


def test_verify_handles_modified_unknown_and_duplicate_rows(spark, tmp_path):
    rows = make_corpus({"a": 40, "b": 1}) + [(-99, "a", "en", 1, "copy")] * 1_200
    rows += [
        (-98, "a", "en", 1, "one"),
        (-98, "c", "en", 1, "other"),
        (None, None, None, 1, "?"),
    ]
    manifest = Manifest.write(to_docs_df(spark, rows), str(tmp_path))
    root, entries = plain.manifest(rows)

    changes = {
        rows[3]: (*rows[3][:4], "altered"),
        rows[-2]: (-98, "moved", "en", 1, "other"),
    }
    copy_rows = [changes.get(row, row) for row in rows] + [
        (10**6, "a", "en", 1, "added")
    ]
    expected = [(10**6, None, None, None, None, None, False)]
    for (row, _, proof_steps), proof_row in zip(
        entries, to_proof_rows(entries), strict=True
    ):
        computed_root = plain.fold(plain.leaf(changes.get(row, row)), proof_steps)
        assert (computed_root == root) == (row not in changes)
        expected.append((*proof_row, computed_root, row not in changes))
    assert_rows(manifest.verify(to_docs_df(spark, copy_rows)), expected)

    proofs_df = manifest.proofs(
        spark.createDataFrame([(-98,), (-98,), (10**6,)], "doc_id bigint")
    )
    assert_rows(
        proofs_df, to_proof_rows(entry for entry in entries if entry[0][0] == -98)
    )


def test_excerpt_verifies_sample_using_only_ancestor_subtrees(spark, tmp_path):
    rows = make_corpus({"large": 600} | {f"s{n}": 2 for n in range(20)}) + [
        (None, "s3", "en", 1, "?")
    ]
    root, entries = plain.manifest(rows, 3)
    manifest = Manifest.write(
        to_docs_df(spark, rows), str(tmp_path), shape=TreeShape(3, 2)
    )
    sample_rows = [rows[5], rows[599], rows[-1]]
    copy_df = to_docs_df(
        spark,
        [
            (*sample_rows[0][:4], "altered"),
            *sample_rows[1:],
            (10**6, "a", "en", 1, "new"),
        ],
    )

    excerpt = manifest.excerpt(copy_df)
    assert excerpt.root == root and excerpt.sources.leaves.count() < 21
    assert all(
        level.count() <= 9 * len(sample_rows) for level in excerpt.documents.levels
    )
    expected = [(row[0], row != sample_rows[0]) for row in sample_rows] + [
        (10**6, False)
    ]
    assert_rows(excerpt.verify(copy_df).select("doc_id", "verified"), expected)
    assert_rows(
        manifest.proofs(copy_df),
        to_proof_rows(entry for entry in entries if entry[0] in sample_rows),
    )


def test_amend_matches_full_rebuild_and_reports_changes(spark, tmp_path):
    rows = make_corpus({"a": 300, "b": 20, "gone": 1, "same": 40, None: 2})
    rows += [(None, "a", None, None, None)] + [(-99, "b", "en", 1, "copy")] * 2
    original = Manifest.write(to_docs_df(spark, rows), str(tmp_path))

    edited_row = (*rows[7][:4], "edited")
    moved_row = (rows[8][0], "new", *rows[8][2:])
    upserts = [edited_row, moved_row, rows[9], rows[-1], (10**6, None, "en", 0, "")]
    removed_ids = [rows[320][0], None, edited_row[0], 10**7]
    removed_ids_df = spark.createDataFrame(
        [(id_,) for id_ in removed_ids], "doc_id bigint"
    )
    original.amend(to_docs_df(spark, upserts), str(tmp_path), removed_ids_df)
    amended = Manifest.read(spark, str(tmp_path))

    affected_ids = {*removed_ids, *(row[0] for row in upserts)}
    root, entries = plain.manifest(
        [row for row in rows if row[0] not in affected_ids] + upserts
    )
    assert amended.root == root != original.root
    assert_rows(amended.proofs(), to_proof_rows(entries))
    changes = [
        (edited_row[0], "a", "changed"),
        (moved_row[0], "a", "removed"),
        (moved_row[0], "new", "added"),
    ]
    changes += [
        (-99, "b", "removed"),
        (None, "a", "removed"),
        (removed_ids[0], "gone", "removed"),
    ]
    assert_rows(amended.changes_since(original), [*changes, (10**6, None, "added")])


def test_amend_can_populate_and_empty_manifest_but_rejects_excerpt(spark, tmp_path):
    rows = make_corpus({"a": 3})
    manifest_dir = str(tmp_path)
    docs_df = to_docs_df(spark, rows)
    empty_df = to_docs_df(spark, [])
    empty = Manifest.write(empty_df, manifest_dir)
    populated = empty.amend(docs_df, manifest_dir)
    emptied = populated.amend(empty_df, manifest_dir, removed=docs_df)
    assert populated.root == plain.manifest(rows)[0] and emptied.root == EMPTY_ROOT
    assert emptied.changes_since(empty).isEmpty()
    with pytest.raises(ValueError, match="excerpt"):
        populated.excerpt(docs_df).amend(empty_df, manifest_dir)


def test_single_document_root_equals_leaf_hash(spark):
    row = (1, "a", "en", 2, "hi")
    docs_df = to_docs_df(spark, [row])
    leaf = plain.leaf(row)
    audit_df = audit_corpus_copy(docs_df, docs_df)
    assert_rows(audit_df, [(1, leaf, leaf, leaf, plain.digest(), leaf, True)])
    assert "Python" not in get_physical_plan(
        audit_df
    ) and "Arrow" not in get_physical_plan(audit_df)


def test_empty_manifest_has_empty_root_and_verifies_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Manifest.read(spark, str(tmp_path))
    Manifest.write(to_docs_df(spark, []), str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    assert (
        manifest.root == EMPTY_ROOT
        and manifest.proofs(spark.range(1).toDF("doc_id")).isEmpty()
    )
    result_df = manifest.verify(to_docs_df(spark, [(1, "a", "en", 2, "hi")]))
    assert_rows(result_df.select("doc_id", "verified"), [(1, False)])
