"""A Merkle manifest: one root hash for a corpus, and a short inclusion proof for each document.

Every row is a leaf. The leaves of each source form a tree, ordered by id, and each tree's root (its
``subroot``) is a leaf of a top-level tree, whose root identifies the corpus. Adding a source
therefore leaves all other subroots unchanged. All computation runs in the JVM.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    substr,
    when,
)

from shotspark.functions.values import as_column, alias_columns
from shotspark.llm.merkle_forest import Forest, TreeShape, compute_root_from_proof
from shotspark.operators.dedup import first_per_key
from shotspark.operators.expand import repeat_rows
from shotspark.operators.joins import lookup_join, salted_join
from shotspark.operators.ordering import number_rows
from shotspark.storage import (
    join_path,
    materialize,
    read_text_file,
    scratch_scope,
    write_text_file,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
EMPTY_ROOT = hashlib.sha256().hexdigest()
_METADATA_FILE = "manifest.json"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>`` or ``-`` if null."""
    texts = [as_column(name).cast("string") for name in fields]
    encoded = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def _compute_leaf_digests(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Hash each row. ``tree`` is a non-null key for the source that sorts the null source first."""
    tree = coalesce(concat(lit("+"), col("source").cast("string")), lit(""))
    doc_id = col("doc_id").cast("bigint")
    return docs.select(
        *alias_columns(tree=tree, doc_id=doc_id, node=leaf_digest(fields))
    )


def _add_leaf_positions(digests: DataFrame) -> DataFrame:
    """Add each digest's ``position`` in its tree."""
    return number_rows(
        materialize(digests), ["doc_id", "node"], "position", within=["tree"]
    )


def _distinct_ids(df: DataFrame) -> DataFrame:
    return df.select(col("doc_id").cast("bigint")).distinct()


def _source_from_tree() -> Column:
    return when(col("tree") != "", substr("tree", lit(2))).alias("source")


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: its ``root``, the trees of ``documents`` and the tree of ``sources``."""

    root: str
    fields: Sequence[str]
    documents: Forest
    sources: Forest
    is_excerpt: bool = False

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        fields: Sequence[str] = FIELDS,
        shape: TreeShape = TreeShape(),
    ) -> "Manifest":
        """Build and write the manifest of rows with a ``doc_id``, a ``source`` and the ``fields``.

        Texts of any length are hashed before any shuffle, and other columns are ignored. Rows with
        a null source form the first tree. Within a tree, rows that share an id are ordered by
        digest, null ids sort last, and each duplicate row gets its own leaf. An empty table has the
        root ``EMPTY_ROOT``. Numbering and hashing of a large source are spread over many tasks.

        The trees are written to a new subfolder of ``folder``, then committed by writing a metadata
        file that points to it. Until then, any previous manifest in ``folder`` remains current.
        """
        with scratch_scope(docs.sparkSession):
            return cls._store(
                _add_leaf_positions(_compute_leaf_digests(docs, fields)),
                folder,
                fields,
                shape,
            )

    @classmethod
    def _store(
        cls, leaves: DataFrame, folder: str, fields: Sequence[str], shape: TreeShape
    ) -> "Manifest":
        spark = leaves.sparkSession
        trees_dir = f"trees-{uuid.uuid4().hex}"
        documents = Forest.write(
            leaves, join_path(folder, trees_dir, "documents"), shape
        )

        subroots = documents.roots.selectExpr("'' AS tree", "tree AS child", "node")
        subroots = number_rows(
            subroots, ["child"], "position", at_most=subroots.count()
        )
        sources = Forest.write(subroots, join_path(folder, trees_dir, "sources"), shape)
        root = root_row["node"] if (root_row := sources.roots.first()) else EMPTY_ROOT
        level_counts = {
            "documents": len(documents.levels),
            "sources": len(sources.levels),
        }
        metadata = {
            "root": root,
            "fields": fields,
            "shape": asdict(shape),
            "levels": level_counts,
        }
        write_text_file(
            spark,
            join_path(folder, _METADATA_FILE),
            json.dumps({**metadata, "trees": trees_dir}),
        )
        return cls(root, fields, documents, sources)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load the latest manifest that :meth:`write` committed to the folder."""
        if not (text := read_text_file(spark, join_path(folder, _METADATA_FILE))):
            raise FileNotFoundError(f"there is no finished manifest in {folder}")
        metadata = json.loads(text)
        shape = TreeShape(**metadata["shape"])
        forests = {
            name: Forest.read(
                spark, join_path(folder, metadata["trees"], name), num_levels, shape
            )
            for name, num_levels in metadata["levels"].items()
        }
        return cls(metadata["root"], metadata["fields"], **forests)

    def amend(
        self, docs: DataFrame, folder: str, removed: DataFrame | None = None
    ) -> "Manifest":
        """Write a new manifest that upserts ``docs``, without reading the unchanged texts.

        All leaves whose ``doc_id`` is in ``docs`` or ``removed`` are deleted first; a null id
        matches all rows without an id. Then each row of ``docs`` is inserted as a leaf. The result
        equals that of :meth:`write` on the full new corpus, and may be written to this manifest's
        own folder. Only the sources that lose or gain a leaf are re-sorted.
        """
        self._require_whole()
        with scratch_scope(docs.sparkSession):
            leaves, added = self.documents.leaves, materialize(
                _compute_leaf_digests(docs, self.fields)
            )
            ids = _distinct_ids(added)
            ids = materialize(
                ids if removed is None else ids.union(_distinct_ids(removed))
            )
            trees_with_deletes = self._leaves_of(ids).select("tree")
            affected_trees = materialize(
                trees_with_deletes.union(added.select("tree")).distinct()
            )

            retained = lookup_join(
                leaves.drop("position"), affected_trees, ["tree"], "left_semi"
            )
            retained = lookup_join(
                retained, ids, ["doc_id"], "left_anti", null_safe=True
            )
            unaffected = lookup_join(leaves, affected_trees, ["tree"], "left_anti")
            leaves = unaffected.unionByName(
                _add_leaf_positions(retained.unionByName(added))
            )
            return self._store(leaves, folder, self.fields, self.documents.shape)

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return ``doc_id``, ``source`` and ``change`` for documents that differ from ``previous``.

        Within a source, an id that only gains leaves is ``added``, one that only loses leaves is
        ``removed``, and one that does both is ``changed``. A document that moves between sources
        therefore appears under both. Only the leaves of sources whose subroots differ are compared.
        """
        self._require_whole()
        previous._require_whole()
        if tuple(self.fields) != tuple(previous.fields):
            raise ValueError("manifests of different fields can't be compared")

        def diff_rows(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
            combined = new_df.withColumn("gain", lit(1)).union(
                old_df.withColumn("gain", lit(-1))
            )
            return (
                combined.groupBy(new_df.columns)
                .agg(F.sum("gain").alias("gain"))
                .filter("gain != 0")
            )

        changed_trees = (
            diff_rows(self.documents.roots, previous.documents.roots)
            .select("tree")
            .distinct()
        )
        changed_trees = materialize(changed_trees)
        leaves = (
            m.documents.leaves.select("tree", "doc_id", "node")
            for m in (self, previous)
        )
        deltas = diff_rows(
            *(lookup_join(df, changed_trees, ["tree"], "left_semi") for df in leaves)
        )
        change = when(F.min("gain") > 0, "added").when(F.max("gain") < 0, "removed")
        changes = deltas.groupBy("tree", "doc_id").agg(
            change.otherwise("changed").alias("change")
        )
        return changes.select("doc_id", _source_from_tree(), "change")

    def subroots(self) -> DataFrame:
        """Return each ``source`` and its ``subroot``, for comparing two corpora by source."""
        return self.documents.roots.select(
            _source_from_tree(), col("node").alias("subroot")
        )

    def excerpt(self, ids: DataFrame) -> "Manifest":
        """Prune the manifest to what is needed to prove and verify the given ``doc_id`` values.

        The result has the same root and at most one subtree per stored level and document, so a
        spot check needs little hashing and shuffling regardless of corpus size. A null id matches
        all rows without an id, and unknown ids are ignored.
        """
        documents = self.documents.around(self._leaves_of(ids))
        trees = documents.roots.selectExpr("tree AS child")
        subroots = lookup_join(self.sources.leaves, trees, ["child"], "left_semi")
        sources = self.sources.around(subroots)
        return replace(self, documents=documents, sources=sources, is_excerpt=True)

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``proof`` for each matching leaf.

        Proofs for ``ids`` are built from an :meth:`excerpt`; without ``ids``, every leaf gets one.
        Anyone with the root can check a proof using ``compute_root_from_proof``.
        """
        manifest = (
            self
            if ids is None
            else self.excerpt(ids := materialize(ids.select("doc_id")))
        )
        leaves = manifest.documents.leaves if ids is None else manifest._leaves_of(ids)
        with_proofs = manifest._with_proofs(leaves.withColumnRenamed("node", "leaf"))
        return with_proofs.select(
            "doc_id", _source_from_tree(), "leaf", "subroot", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify the current content of some or all documents against the root.

        Each row gets the columns of :meth:`proofs`, the ``folded_root`` computed from its content
        and that proof, and a ``verified`` flag. Duplicate rows are assigned to their matching
        leaves round-robin. A modified row is checked against the leaf with its id that the fewest
        rows match, with ties going to the first. If no leaf has its id, ``verified`` is false and
        all other columns except ``doc_id`` are null.
        """
        with scratch_scope(docs.sparkSession) as materialize_result:
            matched = materialize_result(
                self._placed(_compute_leaf_digests(docs, self.fields))
            )
        with_roots = self._with_proofs(matched).withColumn(
            "folded_root", compute_root_from_proof("node", "proof")
        )
        return with_roots.select(
            *("doc_id", _source_from_tree(), "leaf", "subroot", "proof", "folded_root"),
            col("folded_root").eqNullSafe(self.root).alias("verified"),
        )

    def _require_whole(self) -> None:
        if self.is_excerpt:
            raise ValueError("this needs a whole manifest, not an excerpt")

    def _leaves_of(self, ids: DataFrame) -> DataFrame:
        ids = _distinct_ids(ids)
        return lookup_join(
            self.documents.leaves, ids, ["doc_id"], "left_semi", null_safe=True
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        subroots = self.sources.with_proofs(self.sources.leaves)
        subroot_proofs = subroots.selectExpr(
            "child AS tree", "node AS subroot", "proof"
        )
        return self.documents.with_proofs(leaves, subroot_proofs)

    def _placed(self, digests: DataFrame) -> DataFrame:
        """Match each digest (``node``) to the ``tree``, ``position`` and ``leaf`` to check it with."""
        combined = self.documents.leaves.unionByName(digests, allowMissingColumns=True)
        counts = alias_columns(
            leaves=count("position"), rows=count_if(col("position").isNull())
        )
        digest_counts = combined.groupBy("tree", "doc_id", "node").agg(
            F.min("position").alias("first"), *counts
        )
        digest_counts = materialize(digest_counts)

        stored = digest_counts.filter("leaves > 0").withColumn("leaf", col("node"))
        fallback_leaves = first_per_key(
            stored.drop("node"), ["doc_id"], ["rows", "tree", "first"]
        )
        unmatched = digest_counts.filter("leaves = 0").select("doc_id", "node", "rows")
        unmatched = salted_join(
            unmatched, fallback_leaves.drop("rows").hint("merge"), ["doc_id"], "left"
        )
        rows = repeat_rows(stored.unionByName(unmatched), "rows", "copy")
        position = col("first") + (col("copy") - 1) % col("leaves")
        return rows.select("doc_id", "node", "tree", position.alias("position"), "leaf")
