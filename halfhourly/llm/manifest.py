"""A Merkle manifest of a dataset, used to verify any copy of it row by row.

Each row is a leaf. The leaves of a source are sorted by id and hashed into a k-ary Merkle tree,
whose root is the source's *subroot*. The subroots, sorted by source, are hashed into the *root*.
Digests are SHA-256 and are passed to their parents as lowercase hex, exactly one hash block each.

While hashing a parent's children, the intermediate hash state is cached before each child's slot.
Recomputing the root from a candidate leaf resumes those states with the new digest and its right
siblings, so nothing to the left of the path is rehashed.

The trees are partitioned into *tiles* of a few levels, and a task processes one tile at a time.
Tile roots are the input nodes of the next tier, and each tile's path to the root is propagated back
down. Neither a large source nor a large number of sources is ever collected into a single task.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.llm.frames import column_named, with_row_number_by_order, stored
from halfhourly.operators.frames import union_all
from halfhourly.operators.lookup import salted_lookup
from halfhourly.storage.folder import Folder

_TILE_KEY = ["tree", "tile"]
_PROOF_STEPS_TYPE = "array<struct<left: string, right: string>>"
_PROOF_STEP_ARROW_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})
_SETTINGS_FILE = "settings.json"
_DIGESTS_PATTERN = r"\A(?:[0-9a-f]{64})*+\z"


@dataclass(frozen=True)
class ManifestSettings:
    """The ``fields`` hashed into each leaf, and the tree's ``arity`` (children per parent).

    ``tile_levels`` is the height of a tile. It controls task size and does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    tile_levels: int = 7

    def __post_init__(self):
        if self.arity < 2 or self.tile_levels < 1:
            raise ValueError(
                "a parent needs room for two children, and a tile one level"
            )

    @property
    def tile_nodes(self) -> int:
        return self.arity**self.tile_levels


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle commitment: its ordered ``leaves`` and each tile's path to the root."""

    leaves: DataFrame
    tiles: DataFrame
    settings: ManifestSettings

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        settings = ManifestSettings(
            **json.loads(Folder(spark, path).read_text(_SETTINGS_FILE))
        )
        leaves, tiles = (
            spark.read.parquet(f"{path}/{name}") for name in ("leaves", "tiles")
        )
        return cls(leaves, tiles, settings)

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. It is readable only once the write completes."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.tiles.write.parquet(f"{path}/tiles")
        settings_json = json.dumps(asdict(self.settings))
        Folder(self.leaves.sparkSession, path).publish_text(
            _SETTINGS_FILE, settings_json
        )

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty dataset."""
        tile = self.tiles.select("root").first()
        return tile and tile.root


def build(
    documents: DataFrame, settings: ManifestSettings = ManifestSettings()
) -> Manifest:
    """Build a manifest of ``documents``, which need ``doc_id``, ``source`` and ``settings.fields``.

    A leaf encodes each field as ``-`` if it is null and as ``<byte length>:<text>`` otherwise, so
    null and empty values differ. Texts of any length are hashed in full, before any shuffle. Null
    ids and sources sort first, and sources sort by their UTF-8 bytes. Rows with the same id are
    ordered by leaf digest, and each duplicate row gets its own leaf.

    The last parent of a level may have one child, but a single leaf is its own subroot, and a
    single subroot is the root. Empty input gives an empty manifest. Other columns are ignored.
    """
    return _build_from_digests(_compute_digests(documents, settings), settings)


def apply_changes(
    manifest: Manifest, upserts: DataFrame, deletes: DataFrame | None = None
) -> Manifest:
    """Apply upserts and deletes to a manifest, giving the same result as a full ``build``.

    ``upserts`` are inserted and replace all existing rows with the same ids. Existing rows whose
    ``doc_id`` is in ``deletes`` are removed. Unchanged texts are not needed, as the trees are
    rebuilt from the leaves. A null or unknown id matches nothing, and an empty change set
    preserves the root.
    """
    digests = _compute_digests(upserts, manifest.settings)
    changed_ids = union_all(
        df.select("doc_id") for df in (digests, deletes) if df is not None
    )
    unchanged_leaves = manifest.leaves.join(changed_ids.distinct(), "doc_id", "anti")
    return _build_from_digests(
        digests.unionByName(unchanged_leaves.drop("position")), manifest.settings
    )


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each ``doc_id`` that differs between two releases, without reading any text.

    ``change`` is ``added``, ``removed`` or ``changed``, which includes a different source or number
    of duplicates. Only sources whose subroots differ are compared, so an id that occurs in several
    sources is classified using only those that differ. Null ids are treated as a single id.
    """
    if tuple(old.settings.fields) != tuple(new.settings.fields):
        raise ValueError("the two manifests commit to different fields")
    subroots = union_all(
        manifest.tiles.where("tile = 0")["tree", "subroot"] for manifest in (old, new)
    )
    unmatched = subroots.groupBy("tree", "subroot").count().where("count = 1")
    changed_sources = stored(unmatched.select("tree").distinct(), "sources")

    tagged_leaves = (
        manifest.leaves.withColumn("is_new", F.lit(bool(i)))
        for i, manifest in enumerate((old, new))
    )
    # Spark broadcasts the changed sources if there are few, and otherwise splits skewed partitions.
    candidate_leaves = union_all(tagged_leaves).join(changed_sources, "tree", "semi")
    leaf_counts = candidate_leaves.groupBy("doc_id", "node").agg(
        F.expr("count_if(NOT is_new) AS n_old"), F.expr("count_if(is_new) AS n_new")
    )
    change = F.expr("""CASE
        WHEN sum(n_old) = 0 THEN 'added'
        WHEN sum(n_new) = 0 THEN 'removed'
        WHEN bool_or(n_old != n_new) THEN 'changed'
    END AS change""")
    return leaf_counts.groupBy("doc_id").agg(change).where("change IS NOT NULL")


def verify(
    manifest: Manifest, documents: DataFrame, published: str | None = None
) -> DataFrame:
    """Verify a copy of a dataset against its manifest, returning a row per document in either.

    - ``doc_id``, ``leaf``, ``subroot`` and ``root`` come from the manifest.
    - ``proof`` lists the ``left`` and ``right`` siblings along the path from the leaf to the root.
      It is enough to verify this row against the published root.
    - ``folded_root`` is the root recomputed from the copy's row and those siblings.
    - ``verified`` is whether that matches the root. Changes to other rows do not affect it.

    Anyone who can tamper with the copy may also have tampered with a manifest stored alongside it.
    Pass the ``published`` root to verify rows against it without having to trust the manifest.

    A row missing from the copy has no ``folded_root``, and one missing from the manifest has only
    its id; neither is verified. Rows with duplicate or null ids are matched in leaf digest order.
    If both inputs are empty, so is the result. Other columns are ignored.
    """
    claims = documents.select("doc_id", _leaf_digest(manifest.settings).alias("claim"))
    joined = _join_claims(manifest.leaves, stored(claims, "digests"))
    leaf_proofs = _with_proofs(
        joined.where("node IS NOT NULL"), manifest.tiles, manifest.settings
    )
    expected_root = F.col("root") if published is None else F.lit(published)
    return union_all([leaf_proofs, joined.where("node IS NULL")]).select(
        "doc_id",
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        "proof",
        "folded_root",
        F.coalesce(F.col("folded_root") == expected_root, F.lit(False)).alias(
            "verified"
        ),
    )


def has_valid_proof(
    published: str, settings: ManifestSettings = ManifestSettings()
) -> Column:
    """Check whether a row's fields and its ``proof`` from ``verify`` hash to the published root.

    Intended for consumers of a subset or stream of the rows. It needs neither the manifest nor a
    shuffle. A null or malformed proof gives false. Siblings must be complete digests; otherwise a
    committed text containing a digest could be used to forge the parent of an uncommitted row.
    """

    def apply_proof_step(node: Column, step: Column) -> Column:
        left, right = step["left"], step["right"]
        has_valid_siblings = left.rlike(_DIGESTS_PATTERN) & right.rlike(
            _DIGESTS_PATTERN
        )
        return F.when(has_valid_siblings, F.sha2(F.concat(left, node, right), 256))

    return F.coalesce(
        F.aggregate("proof", _leaf_digest(settings), apply_proof_step) == published,
        F.lit(False),
    )


def _compute_digests(documents: DataFrame, settings: ManifestSettings) -> DataFrame:
    tree_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    )
    digests = documents.select(
        tree_key.alias("tree"), "doc_id", _leaf_digest(settings).alias("node")
    )
    return stored(digests, "digests")


def _build_from_digests(digests: DataFrame, settings: ManifestSettings) -> Manifest:
    leaves = _with_positions(digests, "doc_id", "node")
    tiles = _build_tiles(leaves, settings).withColumnRenamed("root", "subroot")

    subroots = tiles.where("tile = 0").selectExpr(
        "tree AS source", "'' AS tree", "subroot AS node"
    )
    subroots = _with_positions(subroots, "source")
    subroot_proofs = _with_proofs(subroots, _build_tiles(subroots, settings), settings)
    tile_paths = salted_lookup(
        tiles, subroot_proofs.selectExpr("source AS tree", "root", "proof"), "tree"
    )
    tile_paths = tile_paths.withColumn("path", F.concat("path", "proof")).drop("proof")
    return Manifest(leaves, stored(tile_paths, "tiles"), settings)


def _leaf_digest(settings: ManifestSettings) -> Column:
    def encode_field(field: str) -> Column:
        value = column_named(field).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    return F.sha2(F.concat(*map(encode_field, settings.fields)), 256)


def _with_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    return stored(
        with_row_number_by_order(nodes, "tree", order_by, "position"), "nodes"
    )


def _join_claims(leaves: DataFrame, claims: DataFrame) -> DataFrame:
    """Full outer join leaves and claims on id and row number, spreading skewed ids across tasks."""
    partition_key = F.struct("doc_id", F.isnull("claim").alias("is_recorded"))
    combined = union_all([leaves, claims]).withColumn("side", partition_key)
    ranked = with_row_number_by_order(
        combined, "side", ["node", "claim", "tree", "position"], "turn"
    )
    manifest_leaf = F.when(F.isnull("claim"), F.struct("tree", "position", "node"))
    pairs = ranked.groupBy("doc_id", "turn").agg(
        F.max(manifest_leaf).alias("leaf"), F.max("claim").alias("claim")
    )
    return stored(pairs.select("doc_id", "leaf.*", "claim"), "claims")


def _group_by_tile(nodes: DataFrame, settings: ManifestSettings) -> DataFrame:
    """Return one row per tile, with up to ``tile_nodes`` ``members`` sorted by position."""
    member = F.struct("position", *nodes.drop("tree", "position").columns)
    tile = F.expr(f"position div {settings.tile_nodes:d} AS tile")
    return nodes.groupBy("tree", tile).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )


def _build_tiles(nodes: DataFrame, settings: ManifestSettings) -> DataFrame:
    """Build tiles recursively, each with an ``is_top`` flag, its tree's ``root`` and a ``path``."""

    @F.arrow_udf("string")
    def compute_tile_root(members: pa.Array, is_top: pa.Array) -> pa.Array:
        tiles = zip(members, is_top.to_pylist(), strict=True)
        return pa.array(
            [
                MerkleTile(digests.values, settings, is_top_tile).top
                for digests, is_top_tile in tiles
            ],
            pa.string(),
        )

    single_tile_trees = (
        nodes.groupBy("tree").count().where(F.col("count") <= settings.tile_nodes)
    )
    tile_roots = (
        _group_by_tile(nodes.select("tree", "position", "node"), settings)
        .join(
            single_tile_trees.selectExpr("tree", "0L AS tile", "true AS is_top"),
            _TILE_KEY,
            "left",
        )
        .fillna({"is_top": False})
        .select(
            *_TILE_KEY,
            "is_top",
            compute_tile_root("members.node", "is_top").alias("node"),
        )
    )
    tile_roots = stored(tile_roots, "tile-tops")
    empty_path = f"CAST(array() AS {_PROOF_STEPS_TYPE}) AS path"
    top_tiles = tile_roots.where("is_top").selectExpr(
        *_TILE_KEY, "is_top", "node AS root", empty_path
    )
    next_tier = tile_roots.where("NOT is_top").selectExpr(
        "tree", "tile AS position", "node"
    )
    if next_tier.isEmpty():
        return top_tiles
    tile_proofs = _with_proofs(next_tier, _build_tiles(next_tier, settings), settings)
    tile_exprs = [
        "tree",
        "position AS tile",
        "false AS is_top",
        "root",
        "proof AS path",
    ]
    return top_tiles.unionByName(
        stored(tile_proofs.selectExpr(*tile_exprs), "tile-paths")
    )


def _with_proofs(
    nodes: DataFrame, tiles: DataFrame, settings: ManifestSettings
) -> DataFrame:
    """Add each node's tile columns, its ``proof``, and the ``folded_root`` of any ``claim``."""
    if "claim" not in nodes.columns:
        nodes = nodes.withColumn("claim", F.lit(None).cast("string"))
    joined = _group_by_tile(nodes, settings).join(tiles.hint("merge"), _TILE_KEY)
    passthrough = joined.select(
        F.inline("members"), *joined.drop("members", "is_top", "path").columns
    )
    schema = ", ".join(
        [
            *map(" ".join, passthrough.dtypes),
            f"proof {_PROOF_STEPS_TYPE}",
            "folded_root string",
        ]
    )
    return joined.mapInArrow(partial(_generate_proofs, settings=settings), schema)


def _generate_proofs(
    batches: Iterable[pa.RecordBatch], settings: ManifestSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_columns = batch.drop_columns(["members", "is_top", "path"])
        for row, member_list in enumerate(batch["members"]):
            members = pa.RecordBatch.from_struct_array(member_list.values)
            tile = MerkleTile(members["node"], settings, batch["is_top"][row].as_py())
            tile.extend(batch["path"][row].as_py())
            repeated = tile_columns.take(np.full(len(members), row))
            yield pa.record_batch(
                [
                    *members.columns,
                    *repeated.columns,
                    tile.proofs(),
                    tile.fold(members["claim"]),
                ],
                [
                    *members.schema.names,
                    *tile_columns.schema.names,
                    "proof",
                    "folded_root",
                ],
            )


class MerkleTile:
    """A Merkle subtree over consecutive nodes, with a cached hash state for each child slot.

    A tree's top tile stops when one node remains. Every other tile has neighbours on all its
    levels, so it is hashed to its full height even if only one node remains.
    """

    def __init__(self, nodes: pa.Array, settings: ManifestSettings, is_top: bool):
        self._states, self._siblings = [], []
        # For each level, the slot index on each node's path to the root.
        self._routes = np.empty((0, len(nodes)), np.int64)
        level, positions = nodes.cast(pa.binary()).to_pylist(), np.arange(len(nodes))
        while len(level) > 1 or not (
            is_top or len(self._routes) == settings.tile_levels
        ):
            self._routes = np.vstack([self._routes, len(self._states) + positions])
            level = [
                self._parent(children) for children in batched(level, settings.arity)
            ]
            positions = positions // settings.arity
        self.top = level[0].decode()

    def extend(self, path: Iterable[dict[str, str]]) -> None:
        """Append the tile's path to the root, adding one slot per ancestor, shared by all nodes."""
        for step in path:
            left = step["left"].encode()
            right = step["right"].encode()
            self._routes = np.insert(
                self._routes, len(self._routes), len(self._states), axis=0
            )
            self._states.append(hashlib.sha256(left))
            self._siblings.append((left, right))

    def proofs(self) -> pa.Array:
        """Return each node's inclusion proof: its siblings at each level."""
        n_levels, n_nodes = self._routes.shape
        steps = pa.array(self._siblings, _PROOF_STEP_ARROW_TYPE).take(
            self._routes.T.ravel()
        )
        return pa.ListArray.from_arrays(np.arange(n_nodes + 1) * n_levels, steps)

    def fold(self, replacements: pa.Array) -> pa.Array:
        """For each node, recompute the root with only that node replaced. Nulls propagate."""
        node_routes = zip(
            replacements.to_pylist(), self._routes.T.tolist(), strict=True
        )
        return pa.array(
            [node and self._climb(node, route) for node, route in node_routes],
            pa.string(),
        )

    def _parent(self, children: Sequence[bytes]) -> bytes:
        state = hashlib.sha256()
        for slot, child in enumerate(children):
            self._states.append(state.copy())
            self._siblings.append(
                (b"".join(children[:slot]), b"".join(children[slot + 1 :]))
            )
            state.update(child)
        return state.hexdigest().encode()

    def _climb(self, node: str, route: list[int]) -> str:
        for slot in route:
            state = self._states[slot].copy()
            state.update(node.encode() + self._siblings[slot][1])
            node = state.hexdigest()
        return node
