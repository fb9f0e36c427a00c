"""Merkle manifest with a single root hash for a corpus and an inclusion proof per document.

Each group of documents (by default, each language) has a Merkle tree with leaves ordered by
document ID. A top-level tree combines these subroots into the root. Digests are lowercase hex
SHA-256, and each parent node is the hash of its children's concatenated hex digests.

Documents are never sorted and their text is never shuffled. Leaf positions come from rank queries
on ID bitmaps. A node's position determines its parent and its slot within that parent, so each
level is a single aggregation with at most `fan_out` rows per key, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    when,
)

from tickframe.llm.bitmap_rank import with_position, with_sorted_position
from tickframe.llm.tables import write_table
from tickframe.operators.reconcile import ADDED, REMOVED, REVISED
from tickframe.sources.tables import from_rows
from tickframe.workspace import new_temp_path, materialize_lookup, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One step per level, from leaf to root: the sibling digests before and after the node.
_PROOF_TYPE = "array<struct<before string, after string>>"
_HEADER_SCHEMA = (
    "root string, fields array<string>, fan_out int, group_levels int, top_levels int"
)
_NODE_KEYS = ["tree", "position"]
# Two manifests are first compared this many levels above their leaves.
_COARSE_LEVELS = 3


@dataclass(frozen=True)
class Manifest:
    """A manifest written by `build_manifest`. `root` is None if the corpus was empty."""

    spark: SparkSession
    path: str
    root: str | None
    fields: Sequence[str]
    fan_out: int
    group_levels: int
    top_levels: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        return cls(
            spark,
            str(path),
            *spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/header").first(),
        )

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `leaf`, `group`, `position`, `subroot`, `root` and `proof` per leaf."""
        return self._with_proofs(self._table("leaves"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of `docs` against the manifest leaf with the same ID.

        Each output row has that leaf's `proofs` columns, the row's own digest (`presented_leaf`),
        the root recomputed from that digest and the proof (`folded_root`), and whether it matches
        the manifest root (`verified`). If several leaves share the ID, the first with a matching
        digest is used, falling back to the first overall. Rows with unknown IDs get nulls and fail
        verification. Rows missing from `docs` are only reported by `audit`.
        """
        doc_key = struct("doc_id").alias("doc")
        leaves = self._table("leaves")
        first_leaf = F.min(struct(*_NODE_KEYS, "leaf"))
        # The checkpoints below let adaptive execution split joins that are skewed by a hot ID.
        by_id_and_digest = leaves.groupBy(
            doc_key, col("leaf").alias("presented_leaf")
        ).agg(first_leaf.alias("equal"))
        by_id = leaves.groupBy(doc_key).agg(first_leaf.alias("namesake"))
        input_leaves = docs.select(
            _doc_id(), leaf_digest(self.fields).alias("presented_leaf")
        )
        joined = (
            input_leaves.select("*", doc_key)
            .join(materialize(by_id), "doc", "left")
            .join(materialize(by_id_and_digest), ["doc", "presented_leaf"], "left")
            .select(
                "doc_id", "presented_leaf", coalesce("equal", "namesake").alias("entry")
            )
            .select("doc_id", "presented_leaf", "entry.*")
        )
        return (
            self._with_proofs(joined)
            .withColumn(
                "folded_root",
                compute_root_from_proof(col("presented_leaf"), col("proof")),
            )
            .withColumn(
                "verified", coalesce(col("folded_root") == col("root"), lit(False))
            )
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return the IDs where `docs` differs from the manifest, or no rows if they match.

        Each row has the `change` type (`removed`, `added` or `revised`) and the counts of unmatched
        leaves (`n_removed`) and unmatched input rows (`n_added`). Duplicates are counted, so an
        extra copy of a row is reported as added. Null IDs are treated as a single ID. If `docs` is
        empty, every ID is reported as removed.
        """
        input_leaves = docs.select(_doc_id(), leaf_digest(self.fields).alias("leaf"))
        return _differences(self._table("leaves"), input_leaves)

    def changes(self, newer: Manifest) -> DataFrame:
        """Return the `audit` result for the corpus of `newer`, without reading either corpus.

        Subtrees with the same digest and position in both manifests are pruned before the shuffle.
        Updates and appended IDs are therefore cheap, while a deletion shifts all later leaves in
        its group.
        """
        if (self.fields, self.fan_out) != (newer.fields, newer.fan_out):
            raise ValueError(
                "only manifests with the same fields and fan-out can be compared"
            )
        if "doc_id" not in self.fields:
            raise ValueError(
                "these digests do not cover the ids, so they cannot vouch for them"
            )
        levels = min(_COARSE_LEVELS, self.group_levels, newer.group_levels)
        old_nodes, new_nodes = (
            manifest._table(f"groups/{levels - 1}") for manifest in (self, newer)
        )
        unmatched = (
            old_nodes.union(new_nodes)
            .groupBy(*_NODE_KEYS, "slots")
            .count()
            .filter("count = 1")
        )
        unmatched = materialize_lookup(unmatched.select(*_NODE_KEYS))

        def get_candidate_leaves(manifest: Manifest) -> DataFrame:
            leaves = manifest._table("leaves").withColumn(
                "position", _parent_position(self.fan_out**levels)
            )
            return leaves.join(unmatched, _NODE_KEYS, "left_semi")

        return _differences(get_candidate_leaves(self), get_candidate_leaves(newer))

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add proofs, built top-down and shared by siblings to avoid shuffling per-leaf proofs."""
        paths = from_rows(
            self.spark, [(0, 0, [])], f"tree int, position long, proof {_PROOF_TYPE}"
        )
        for level in reversed(range(self.top_levels)):
            paths = self._descend(paths, self._table(f"top/{level}"))
        subroots = self._table("subroots").join(paths.drop("tree"), "position")
        paths = subroots.withColumn("position", lit(0).cast("long"))
        for level in reversed(range(1, self.group_levels)):
            paths = self._descend(paths, self._table(f"groups/{level}"))

        siblings = (
            self._table("groups/0")
            .join(paths, _NODE_KEYS)
            .withColumnRenamed("position", "run")
        )
        slot = (col("position") % self.fan_out).cast("int")
        return (
            leaves.withColumn("run", _parent_position(self.fan_out))
            .join(siblings, ["tree", "run"], "left")
            .select(
                *(name for name in leaves.columns if name not in _NODE_KEYS),
                "tree.group",
                "position",
                "subroot",
                lit(self.root).cast("string").alias("root"),
                _extend_proof(slot).alias("proof"),
            )
        )

    def _descend(self, paths: DataFrame, siblings: DataFrame) -> DataFrame:
        """Extend the proofs of one level's nodes to their children."""
        slot = col("slot")
        children = siblings.join(paths, _NODE_KEYS).select(
            "*", posexplode("slots").alias("slot", "node")
        )
        child_columns = {
            "position": col("position") * self.fan_out + slot,
            "proof": _extend_proof(slot),
        }
        return children.withColumns(child_columns).select(*paths.columns)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def build_manifest(
    docs: DataFrame,
    path: str | None = None,
    group: str = "lang",
    fields: Sequence[str] = FIELDS,
    fan_out: int = 8,
) -> Manifest:
    """Write the manifest of `docs` to the new directory `path`, by default in the shared workspace.

    Every `fan_out` consecutive nodes are hashed into one parent, as is any remainder, until a level
    has a single node. Groups are ordered by their UTF-8 bytes, with the null group first.

    Every row becomes a leaf regardless of text length, and null and empty fields hash differently.
    Null IDs sort first, and rows that share an ID (including duplicates) are ordered by digest.
    Columns outside `fields` are not hashed. Empty input produces no leaves and no root.
    """
    if fan_out < 2:
        raise ValueError("a node needs room for at least two children")
    spark = docs.sparkSession
    path = path or new_temp_path(spark, "manifest")

    tree_key = struct(col(group).alias("group")).alias(
        "tree"
    )  # The struct makes joins null-safe
    digests = materialize(
        docs.select(_doc_id(), leaf_digest(fields).alias("leaf"), tree_key)
    )
    leaves = write_table(
        with_position(digests, col("tree"), "doc_id", "leaf"), f"{path}/leaves"
    )
    group_roots, group_levels = _build_tree_levels(
        leaves.select(*_NODE_KEYS, "leaf"), fan_out, f"{path}/groups"
    )

    subroots = group_roots.select("tree", col("node").alias("subroot"))
    subroots = write_table(
        with_sorted_position(subroots, lit(0), "tree"), f"{path}/subroots"
    )
    top_leaves = subroots.select(lit(0), "position", "subroot")
    root_df, top_levels = _build_tree_levels(top_leaves, fan_out, f"{path}/top")

    # Write the header last so that a partially written manifest cannot be loaded.
    header = (
        root_df.agg(F.max("node")).first()[0],
        list(fields),
        fan_out,
        group_levels,
        top_levels,
    )
    write_table(from_rows(spark, [header], _HEADER_SCHEMA), f"{path}/header")
    return Manifest(spark, str(path), *header)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as `<UTF-8 byte length>:<value>`, or `-` if null."""

    def encode_field(name: str) -> Column:
        value = col(name).cast("string")
        return coalesce(concat(octet_length(value), lit(":"), value), lit("-"))

    return sha2(concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without reading the manifest."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(_concat_with_siblings(step, node), 256)
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: _concat_with_siblings(step, lit(""))), ""
        ),
        256,
    )


def _build_tree_levels(
    nodes: DataFrame, fan_out: int, path: str
) -> tuple[DataFrame, int]:
    """Write each level's slot arrays, and return each tree's root `node` and the level count."""
    nodes = nodes.toDF(*_NODE_KEYS, "node")
    max_position = nodes.agg(F.max("position")).first()[0] or 0
    levels = next(count for count in range(1, 65) if max_position < fan_out**count)

    entry = struct((col("position") % fan_out).cast("int"), "node")
    by_slot = map_from_entries(collect_list(entry)).alias("by_slot")
    slots = transform(map_keys("by_slot"), lambda _, slot: col("by_slot")[slot])
    parent = when(_is_root(), col("slots")[0]).otherwise(
        sha2(array_join("slots", ""), 256)
    )
    for level in range(levels):
        siblings = nodes.groupBy(
            "tree", _parent_position(fan_out).alias("position")
        ).agg(by_slot)
        siblings = write_table(
            siblings.select(*_NODE_KEYS, slots.alias("slots")), f"{path}/{level}"
        )
        nodes = siblings.select(*_NODE_KEYS, parent.alias("node"))
    return nodes, levels


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two multisets of leaves by `doc_id`. Duplicates are aggregated before the shuffle."""
    old, new = (
        leaves.select("doc_id", "leaf", lit(sign).alias("surplus"))
        for leaves, sign in ((old, -1), (new, 1))
    )
    delta, zero = col("surplus"), lit(0)
    change = when(col("n_added") == 0, REMOVED).when(col("n_removed") == 0, ADDED)
    return (
        old.union(new)
        .groupBy("doc_id", "leaf")
        .agg(F.sum(delta).alias("surplus"))
        .filter(delta != 0)
        .groupBy("doc_id")
        .agg(
            F.sum(greatest(-delta, zero)).alias("n_removed"),
            F.sum(greatest(delta, zero)).alias("n_added"),
        )
        .select(
            "doc_id", change.otherwise(REVISED).alias("change"), "n_removed", "n_added"
        )
    )


def _is_root() -> Column:
    """Check if `slots` holds its level's only node, which is promoted to higher levels unchanged."""
    return (col("position") == 0) & (size("slots") == 1)


def _extend_proof(slot: Column) -> Column:
    """Build the proof for the child at `slot` from its parent's `proof`."""
    before = array_join(F.slice("slots", 1, slot), "").alias("before")
    after = array_join(F.slice("slots", slot + 2, size("slots")), "").alias("after")
    extended = concat(array(struct(before, after)), "proof")
    return when(_is_root(), col("proof")).otherwise(extended)


def _concat_with_siblings(step: Column, node: Column) -> Column:
    return concat(step.before, node, step.after)


def _parent_position(fan_out: int) -> Column:
    return call_function("div", col("position"), lit(fan_out))


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")
