"""Merkle manifest for a dataset, with an inclusion proof for every row.

Each dataset partition (`part`) has a tree over its rows, and a top tree combines their subroots.
Trees are built level by level. Siblings are read with lag and lead at fixed offsets, masked by the
node's index in its sibling group and the group's size. The parent hash is computed on each group's
first row. Windows cover blocks of complete groups rather than whole partitions, to tolerate skew.

All hashes are SHA-256 in lower-case hex, and that string is the input to subsequent hashes.
"""

from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.literals import create_literal_df
from wickline.llm.skew import with_position
from wickline.settings import require_positive
from wickline.sources.workspace import Workspace

_RUNS_PER_BLOCK = 256
_PROOF_TYPE = "array<struct<left: string, right: string>>"
_METADATA_SCHEMA = {
    "fields": "array<string>",
    "part_column": "string",
    "fan_in": "int",
    "part_levels": "int",
    "top_levels": "int",
}


@dataclass(frozen=True)
class TreeShape:
    """Tree configuration: the columns to hash, the partition column and the branching factor."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    part_column: str = "lang"
    fan_in: int = 8

    def __post_init__(self) -> None:
        require_positive("fan_in less one", self.fan_in - 1)

    def leaf(self) -> Column:
        """Hash the fields, encoding each as `<byte length>:<text>`, or `-` if null."""
        texts = (F.col(name).cast("string") for name in self.fields)
        encoded = (
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        )
        return _sha256_concat(*(F.coalesce(field, F.lit("-")) for field in encoded))


class Manifest:
    """Reader for the Merkle tree levels that `write_manifest` wrote to a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        workspace = Workspace(spark, path)
        fields, part_column, fan_in, *level_counts = workspace.stored(
            "description", _METADATA_SCHEMA
        ).first()
        self.shape = TreeShape(tuple(fields), part_column, fan_in)
        self._parts, self._top = (
            [
                spark.read.parquet(workspace.path(f"{name}/{height}"))
                for height in range(count)
            ]
            for name, count in zip(("parts", "top"), level_counts, strict=True)
        )

    def root(self) -> str | None:
        """Return the dataset's root hash, or None if the dataset is empty."""
        root_row = self._top[-1].first()
        return root_row and root_row.hash

    def subroots(self) -> DataFrame:
        """Return each `part` and its `subroot`, to find partitions that differ between datasets."""
        return self._top[0].selectExpr("below.part", "hash AS subroot")

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, `subroot`, `root` and `proof`.

        A proof has one step per level from the leaf up, holding the concatenated hashes of the
        `left` and `right` siblings. It is assembled only after the last shuffle.
        """
        return self._proven(self._parts[0]).selectExpr(
            "doc_id", "hash AS leaf", "trail.*"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the `proofs` with a `folded_root` recomputed from `docs` and a `verified` flag.

        The join key is `doc_id`, or the leaf hash if the id is null. Rows with the same id must be
        exact duplicates. A row missing from `docs` has a null `folded_root` and fails verification.
        """
        hashed = docs.select("doc_id", self.shape.leaf().alias("hash"))
        current_hashes = hashed.groupBy(_row_name()).agg(
            F.min("hash").alias("presented")
        )
        leaves = (
            self._parts[0].select("*", _row_name()).join(current_hashes, "name", "left")
        )
        computed_root = folded_root(F.col("presented"), F.col("trail.proof")).alias(
            "folded_root"
        )
        proofs = self._proven(leaves).select(
            "doc_id", F.col("hash").alias("leaf"), "trail.*", computed_root
        )
        return proofs.withColumn("verified", F.expr("folded_root <=> root"))

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `leaf` of new rows in `docs` that have no match in the manifest."""
        hashed = docs.select("doc_id", self.shape.leaf().alias("hash")).select(
            "*", _row_name()
        )
        added = hashed.join(
            self._parts[0].select(_row_name()).distinct(), "name", "left_anti"
        )
        return added.selectExpr("doc_id", "hash AS leaf")

    def _proven(self, leaves: DataFrame) -> DataFrame:
        """Add to each leaf its `trail` (subroot, root and proof), propagated down from the root."""
        null_hash = F.lit(None).cast("string")
        empty_proof = F.array().cast(_PROOF_TYPE)
        root_hashes = F.struct(null_hash.alias("subroot"), F.col("hash").alias("root"))
        root = self._top[-1].select(
            "part",
            F.lit(len(self._top) - 1).alias("height"),
            root_hashes.withField("proof", empty_proof).alias("trail"),
        )
        subroots = _propagate_proofs(self._top, root, self.shape.fan_in).select(
            "below.*", F.col("trail").withField("subroot", F.col("hash")).alias("trail")
        )
        return _propagate_proofs(
            [leaves, *self._parts[1:]], subroots, self.shape.fan_in
        )


def write_manifest(
    docs: DataFrame, output_dir: str | None = None, shape: TreeShape = TreeShape()
) -> Manifest:
    """Hash each full row into a leaf and write all tree levels. Document text is not shuffled.

    Within a partition, leaves are sorted by `doc_id` (nulls first), then by hash. Each group of
    `fan_in` nodes, including a partial last group, is hashed into a parent until one node remains.
    A single leaf is its own subroot. Subroots are sorted bytewise by partition value, nulls first.

    Every row becomes a leaf, including duplicates, and null and empty fields hash differently.
    Other columns are ignored. Empty input gives a manifest with no root or proofs.
    """
    workspace = Workspace(docs.sparkSession, output_dir)
    partition_key = F.col(shape.part_column).cast("string").alias("part")
    leaves = docs.select(partition_key, "doc_id", shape.leaf().alias("hash"))
    part_levels = _write_tree_levels(
        workspace,
        "parts",
        with_position(leaves, "part", ["doc_id", "hash"]),
        shape.fan_in,
    )
    subroots_by_level = (
        level.where("size = 1").selectExpr(
            "'' AS part", "hash", f"(part, {n} AS height) AS below"
        )
        for n, level in enumerate(part_levels)
    )
    subroots = with_position(
        reduce(DataFrame.union, subroots_by_level), "part", ["below"]
    )
    top_levels = _write_tree_levels(workspace, "top", subroots, shape.fan_in)
    metadata = [(*astuple(shape), len(part_levels), len(top_levels))]
    workspace.store(
        "description", create_literal_df(workspace.spark, metadata, **_METADATA_SCHEMA)
    )
    return Manifest(workspace.spark, workspace.root)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda acc, step: _sha256_concat(step["left"], acc, step["right"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, ordered by level and then from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return _sha256_concat(F.array_join(siblings, ""))


def _sha256_concat(*cols: Column | str) -> Column:
    return F.sha2(F.concat(*cols), 256)


def _row_name() -> Column:
    return F.coalesce(F.col("doc_id").cast("string"), "hash").alias("name")


def _block_window(fan_in: int) -> WindowSpec:
    """Return a per-block window where a null-hash row sorts just before the node at its position."""
    block = F.expr(f"position div {fan_in * _RUNS_PER_BLOCK}")
    return Window.partitionBy("part", block).orderBy("position", "hash")


def _siblings(fan_in: int) -> dict[str, Column]:
    """Return columns with the concatenated hashes of a node's left and right siblings."""
    window = _block_window(fan_in)
    child_index = F.col("position") % fan_in
    group_size = F.least(F.lit(fan_in), F.col("size") - F.col("position") + child_index)
    offsets = range(1, fan_in)
    left = (
        F.when(child_index >= n, F.lag("hash", n).over(window))
        for n in reversed(offsets)
    )
    right = (
        F.when(child_index + n < group_size, F.lead("hash", n).over(window))
        for n in offsets
    )
    return {"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)}


def _write_tree_levels(
    workspace: Workspace, name: str, leaves: DataFrame, fan_in: int
) -> list[DataFrame]:
    """Write the levels of one tree per partition. Each tree ends at its first single-node level."""
    levels = [workspace.store(f"{name}/0", leaves)]
    max_leaves = levels[0].agg(F.max("size")).first()[0] or 0
    while fan_in ** (len(levels) - 1) < max_leaves:
        children = levels[-1].where("size > 1").withColumns(_siblings(fan_in))
        parents = children.where(F.col("position") % fan_in == 0).select(
            "part",
            F.expr(f"position div {fan_in}").alias("position"),
            F.expr(f"(size - 1) div {fan_in} + 1").alias("size"),
            _sha256_concat("hash", "right").alias("hash"),
        )
        levels.append(workspace.store(f"{name}/{len(levels)}", parents))
    return levels


def _propagate_proofs(
    levels: list[DataFrame], roots: DataFrame, fan_in: int
) -> DataFrame:
    """Return the leaves with their `trail`, propagated from each partition's root at its `height`.

    A parent's `trail` row sorts just before its children, where the sibling masks exclude it. This
    lets one window both find the siblings and forward-fill `trail`, avoiding a join.
    """
    running_window = _block_window(fan_in).rowsBetween(Window.unboundedPreceding, 0)
    parent_trail = F.last("trail", ignorenulls=True).over(running_window)
    extended_proof = F.concat(F.array(F.struct("left", "right")), "trail.proof")
    proof = F.when(F.col("size") > 1, extended_proof).otherwise(F.col("trail.proof"))
    roots = roots.withColumn("position", F.lit(0).cast("bigint"))
    nodes = roots.limit(0)
    for height, level in reversed(list(enumerate(levels))):
        inherited_proofs = (
            df.selectExpr("part", f"position * {fan_in} AS position", "trail")
            for df in (nodes, roots.where(F.col("height") == height))
        )
        nodes = (
            level.unionByName(
                DataFrame.union(*inherited_proofs), allowMissingColumns=True
            )
            .withColumns({**_siblings(fan_in), "trail": parent_trail})
            .where("hash IS NOT NULL")
            .withColumn("trail", F.col("trail").withField("proof", proof))
        )
    return nodes
