"""Build a Merkle manifest: one root hash for the whole corpus and an inclusion proof for each document.

Each language has a tree whose leaves are its documents, and these trees' roots (subroots) are the leaves of a top-level
tree. An internal node is the lowercase hex SHA-256 of up to eight consecutive nodes from the level below.

Instead of one row per node, each aligned block of 512 nodes is stored as one string of fixed-width digests. Hashing its
substrings gives the next three levels, also as strings, and a node's siblings are the substrings on either side of it.
Block roots are grouped into blocks recursively, so a tree needs one aggregation per three levels and no task holds more
than one block of it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.amounts import integer_divide
from tillcast.functions.barriers import optimization_barrier
from tillcast.operators.ranking import ordinal_rank
from tillcast.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_IN = 8

# Tree levels per block. This controls how the work is partitioned and does not affect any digest.
BLOCK_LEVELS = 3

_DIGITS = 64
_RUN_DIGITS = FAN_IN * _DIGITS

# Maps each tree's root (``tree, node``) to ``tree, subroot, root, path``, where the path leads up to the overall root.
_RootProofBuilder = Callable[[DataFrame], DataFrame]


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row. Each field is encoded as ``<UTF-8 byte count>:<value>``, or as ``-`` if it is null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return _hash(*[F.coalesce(field, F.lit("-")) for field in length_prefixed])


def fold(leaf: Column, path: Column) -> Column:
    """Recompute the root hash from a leaf and its proof path."""
    return F.aggregate(
        path, leaf, lambda node, step: _hash(step["left"], node, step["right"])
    )


def concat_siblings(path: Column) -> Column:
    """Concatenate a proof's sibling digests, level by level and from left to right."""
    return F.concat_ws(
        "", F.transform(path, lambda step: F.concat(step["left"], step["right"]))
    )


def _slice_level(level: Column, start: Column, length: Column | int) -> Column:
    """Return a substring of a level. Levels are binary because indexing into a string scans from its start."""
    return F.substring(level, start + 1, length).cast("string")


def _hash_parent_level(level: Column) -> Column:
    starts = F.sequence(F.lit(0), F.length(level) - 1, F.lit(_RUN_DIGITS))
    return F.concat_ws(
        "",
        F.transform(
            starts, lambda start: _hash(_slice_level(level, start, _RUN_DIGITS))
        ),
    ).cast("binary")


def _get_siblings(level: Column, place: Column) -> Column:
    """Return the left and right siblings of the node at index ``place``."""
    start = place * _DIGITS
    left_length = place % FAN_IN * _DIGITS
    left = _slice_level(level, start - left_length, left_length)
    return F.struct(
        left.alias("left"),
        _slice_level(level, start + _DIGITS, _RUN_DIGITS - _DIGITS - left_length).alias(
            "right"
        ),
    )


def _has_parents(level_index: int) -> Column:
    """Check whether the given block level has more than one node across the whole tree."""
    return F.col("width") > FAN_IN**level_index


def _build_subtrees(nodes: DataFrame) -> DataFrame:
    """Return ``tree, block, width``, sorted ``members`` and the levels of each block. The last level is its root."""
    block_id = integer_divide(F.col("place"), F.lit(FAN_IN**BLOCK_LEVELS)).alias(
        "block"
    )
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("place", "node", "member"))
    ).alias("nodes")
    blocks = nodes.groupBy("tree", block_id).agg(
        F.max("width").alias("width"), sorted_nodes
    )
    base_columns = {
        "members": F.col("nodes.member"),
        "level_0": F.concat_ws("", "nodes.node").cast("binary"),
    }
    blocks = blocks.withColumns(base_columns).drop("nodes")
    for level_index in range(BLOCK_LEVELS):
        level = F.col(f"level_{level_index}")
        parent_level = F.when(
            _has_parents(level_index), _hash_parent_level(level)
        ).otherwise(level)
        blocks = blocks.withColumn(f"level_{level_index + 1}", parent_level)
    return materialize(blocks)


def _build_proofs(nodes: DataFrame, root_proof_builder: _RootProofBuilder) -> DataFrame:
    """Build proofs (``member, node, subroot, root, path``) from rows of ``tree, place, width, node, member``.

    ``width`` is the number of input nodes in the tree. Upper-level paths are joined once per block, not per member.
    """
    blocks = _build_subtrees(nodes)
    block_size = FAN_IN**BLOCK_LEVELS
    block_roots = blocks.select(
        "tree",
        F.col("block").alias("place"),
        integer_divide(F.col("width") + block_size - 1, F.lit(block_size)).alias(
            "width"
        ),
        F.col(f"level_{BLOCK_LEVELS}").cast("string").alias("node"),
        F.struct("tree", "block").alias("member"),
    )
    if block_roots.filter(F.col("width") > 1).isEmpty():
        block_proofs = root_proof_builder(
            block_roots.select("tree", "node")
        ).withColumn("block", F.lit(0).cast("bigint"))
    else:
        block_proofs = _build_proofs(block_roots, root_proof_builder).select(
            "member.*", "subroot", "root", "path"
        )

    # Proofs are about 30 times larger than their blocks, so small partitions must not be coalesced.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = blocks.repartition(num_partitions, "tree", "block").join(
        block_proofs, ["tree", "block"]
    )
    ancestor_positions = [
        (F.col("at") / FAN_IN**level_index).cast("int")
        for level_index in range(BLOCK_LEVELS)
    ]
    steps = [
        F.when(_has_parents(i), _get_siblings(F.col(f"level_{i}"), position))
        for i, position in enumerate(ancestor_positions)
    ]
    return joined.select("*", F.posexplode("members").alias("at", "member")).select(
        "member",
        _slice_level(F.col("level_0"), F.col("at") * _DIGITS, _DIGITS).alias("node"),
        "subroot",
        "root",
        F.concat(F.array_compact(F.array(*steps)), "path").alias("path"),
    )


def _assign_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    ranked = ordinal_rank(nodes, order_by, by=["tree"])
    return ranked.selectExpr(
        "tree", "node", "member", "rank - 1 AS place", "group_size AS width"
    )


def _build_root_proof(root: DataFrame) -> DataFrame:
    empty_path = F.array().cast("array<struct<left: string, right: string>>")
    return root.select(
        "tree",
        F.col("node").alias("subroot"),
        F.col("node").alias("root"),
        empty_path.alias("path"),
    )


def _build_subroot_proofs(subroots: DataFrame) -> DataFrame:
    leaves = subroots.select(
        F.lit(0).alias("tree"), "node", F.col("tree").alias("member")
    )
    proofs = _build_proofs(_assign_positions(leaves, ["member"]), _build_root_proof)
    return proofs.select(
        F.col("member").alias("tree"), F.col("node").alias("subroot"), "root", "path"
    )


def _build_entries(
    docs: DataFrame, fields: Sequence[str], group: str, *carried: Column
) -> DataFrame:
    leaves = docs.select(
        # Wrap the language in a struct to make the key null-safe.
        F.struct(F.col(group).alias("name")).alias("tree"),
        leaf_hash(fields).alias("node"),
        F.struct("doc_id", *carried).alias("member"),
        # Duplicate rows are interchangeable, so an arbitrary tiebreaker can spread them across ranges to avoid skew.
        F.monotonically_increasing_id().alias("copy"),
    )
    proofs = _build_proofs(
        _assign_positions(
            materialize(leaves), ["member.doc_id", "node", "member", "copy"]
        ),
        _build_subroot_proofs,
    )
    return proofs.select(
        "member.*", F.col("node").alias("leaf"), "subroot", "root", "path"
    )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang"
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf`` hash, group ``subroot``, ``root`` and proof ``path`` from leaf to root.

    A path has one step per level, holding the ``left`` and ``right`` siblings as strings. A final partial set of
    siblings is hashed as usual, even if it has only one node, but the root of a single-leaf tree is the leaf itself.
    Leaves are sorted by id (nulls first), then by digest; duplicate rows each get a leaf. Groups are sorted bytewise
    (nulls first). Null and empty fields hash differently, columns outside ``fields`` are not hashed, and empty input
    gives empty output. Texts are read only once.
    """
    return _build_entries(docs, fields, group)


def verify_received(
    docs: DataFrame,
    received_columns: Mapping[str, str],
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
) -> DataFrame:
    """Build the manifest of the original rows (see :func:`build_manifest`) and verify each received row against it.

    ``received_columns`` maps a field to the column holding its received value. ``folded_root`` is the root recomputed
    from the received row and the original path, and ``verified`` is true if it matches ``root``.
    """
    entries = _build_entries(
        docs,
        fields,
        group,
        leaf_hash([received_columns.get(name, name) for name in fields]).alias(
            "received"
        ),
    )
    recomputed = entries.select(
        "*",
        optimization_barrier(
            fold(F.col("received"), F.col("path")).alias("folded_root")
        ),
    )
    return recomputed.withColumn(
        "verified", F.col("folded_root") == F.col("root")
    ).drop("received")
