import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfhourly.llm import manifest, queries
from halfhourly.llm.manifest import Manifest, ManifestSettings, MerkleTile
from halfhourly.operators.frames import literal_table
from tests.llm import plain_merkle
from tests.llm.corpus import sorted_rows, generate_text, sample_rows
from tests.llm.plain_merkle import FIELDS, SCHEMA, sha


def table(spark, rows):
    conflicting_columns = [
        f"'x' AS {name}" for name in ("tree", "node", "claim", "position", "`a.``b`")
    ]
    return (
        literal_table(spark, rows, SCHEMA)
        .selectExpr("*", *conflicting_columns)
        .repartition(3)
    )


def row(doc_id, source="web", text=None):
    return doc_id, source, "en", 5, text or generate_text(doc_id or 0, 4)


def collect_verification_results(verification_df):
    rows = verification_df.collect()
    return sorted_rows(
        (*result[:4], [*map(tuple, result.proof)], *result[5:]) for result in rows
    )


def test_sample_corpus_matches_reference(spark, small_tables):
    def modify_row(original):
        return (*original[:4], original[4] + "!") if original[0] % 3 == 0 else original

    rows = sample_rows(small_tables, "documents", *FIELDS)
    docs_df = queries.read(spark, small_tables, "documents")
    actual_df = queries.verify_copy(docs_df, table(spark, map(modify_row, rows)))
    expected = plain_merkle.with_proof_digests(plain_merkle.verified(rows, modify_row))
    assert sorted_rows(actual_df) == sorted_rows(expected)


def test_edge_case_rows_in_multi_tier_trees_match_reference(spark, many_blocks):
    sizes = {None: 2, "": 1, "-": 3, "Z": 9, "a": 10, "é": 82, "￿": 4, "𝄞": 28}
    sizes |= {f"host{n}": 1 for n in range(11)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [row(97 * n % 211 - 50, source) for n, source in enumerate(sources)]
    rows += [
        (900, "b", None, None, None),
        (901, "b", "", 0, ""),
        (902, "b", "-", -1, "-"),
    ]
    rows += [
        row(903, "b", generate_text(1, 200_000)),
        row(904, "b"),
        row(904, "b"),
        row(904, "c", "other"),
    ]
    rows += [row(None, "b"), row(None, "b", "no id"), (None,) * 5]

    def modify_row(original):
        return (
            (*original[:2], "xx", *original[3:])
            if (original[0] or 0) % 5 == 1
            else original
        )

    built_manifest = manifest.build(table(spark, rows), ManifestSettings(tile_levels=2))
    actual_df = manifest.verify(built_manifest, table(spark, map(modify_row, rows)))
    assert collect_verification_results(actual_df) == sorted_rows(
        plain_merkle.verified(rows, modify_row)
    )


def test_stored_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [row(n) for n in range(5)]
    manifest.build(table(spark, rows), ManifestSettings(arity=2)).write(
        str(tmp_path / "manifest")
    )
    stored_manifest = Manifest.read(spark, str(tmp_path / "manifest"))
    assert (
        stored_manifest.root() == next(plain_merkle.verified(rows, tuple, arity=2))[3]
    )

    copy_rows = [
        rows[0],
        row(1, text="edited"),
        row(2, "moved"),
        rows[4],
        rows[4],
        row(5),
    ]
    actual_df = manifest.verify(stored_manifest, table(spark, copy_rows))
    status_df = actual_df.selectExpr(
        "doc_id", "verified", "isnull(leaf)", "isnull(folded_root)"
    )
    assert sorted_rows(status_df) == [
        (0, True, False, False),
        (1, False, False, False),
        (2, False, False, False),
        (3, False, False, True),
        (4, False, True, True),
        (4, True, False, False),
        (5, False, True, True),
    ]


def test_forged_manifest_and_copy_fail_against_published_root(spark):
    rows = [row(1, "a"), row(2, "b")]
    copy_df = table(spark, [rows[0], row(2, "b", "edited")])
    original = manifest.build(table(spark, rows))
    rebuilt = manifest.build(copy_df)

    def splice_trees(attr):
        original_df = getattr(original, attr)
        forged_df = getattr(rebuilt, attr)
        return original_df.where("tree = '=a'").unionByName(
            forged_df.where("tree = '=b'")
        )

    forged = Manifest(splice_trees("leaves"), splice_trees("tiles"), ManifestSettings())
    actual_df = manifest.verify(forged, copy_df, published=original.root())
    status_df = actual_df.selectExpr("doc_id", "folded_root = root", "verified")
    assert sorted_rows(status_df) == [(1, True, True), (2, True, False)]


def test_accepts_valid_proofs_and_rejects_invalid_ones_without_manifest(spark):
    non_member = row(99)
    non_member_leaf = plain_merkle.leaf(non_member)
    rows = [(None,) * 5, *map(row, range(1, 7)), row(7, text=non_member_leaf)]
    entries = list(plain_merkle.verified(rows, tuple))
    root = entries[0][3]
    proofs = [entry[4] for entry in entries]
    # Synthetic forgeries. This one does hash to the root, via the row whose text is the leaf hash.
    forged_proof = [("1:73:web2:en1:564:", ""), *proofs[-1]]
    assert plain_merkle.folded(non_member_leaf, forged_proof) == root

    cases = [(*member, proof, True) for member, proof in zip(rows, proofs, strict=True)]
    cases += [
        (*non_member, forged_proof, False),
        (*row(1, text="edited"), proofs[1], False),
    ]
    cases += [
        (*rows[1], proof, False)
        for proof in (None, [], [None], proofs[1][1:], proofs[2])
    ]
    schema = (
        f"{SCHEMA}, proof array<struct<left: string, right: string>>, expected boolean"
    )
    actual_df = literal_table(spark, cases, schema).select(
        "expected", manifest.has_valid_proof(root)
    )
    assert sorted_rows(actual_df) == sorted_rows((case[-1], case[-1]) for case in cases)


def test_single_leaf_is_the_root_and_empty_table_has_no_root(spark):
    leaf = plain_merkle.leaf(row(1))
    single_row_df = table(spark, [row(1)])
    empty_df = table(spark, [])
    actual_df = queries.verify_copy(single_row_df, single_row_df)
    assert sorted_rows(actual_df) == [(1, leaf, leaf, leaf, sha(), leaf, True)]
    empty_manifest = manifest.build(empty_df)
    assert (
        empty_manifest.root() is None
        and manifest.verify(empty_manifest, empty_df).isEmpty()
    )


@settings(deadline=None)
@given(st.integers(1, 90), st.integers(2, 5))
def test_resumed_hash_states_match_hashing_from_scratch(n_nodes, arity):
    nodes, other_nodes = ([sha(str(n), salt) for n in range(n_nodes)] for salt in "ab")
    root, proofs = plain_merkle.build_merkle_tree(nodes, arity)
    tile = MerkleTile(pa.array(nodes), ManifestSettings(arity=arity), is_top=True)
    assert tile.top == root
    assert tile.fold(pa.array(other_nodes)).to_pylist() == [
        *map(plain_merkle.folded, other_nodes, proofs)
    ]
    assert tile.fold(pa.array(nodes)).to_pylist() == [root] * n_nodes


def test_fold_reuses_cached_hash_states(monkeypatch):
    nodes = pa.array([sha(str(n)) for n in range(20)])
    tile = MerkleTile(nodes, ManifestSettings(), is_top=True)
    monkeypatch.delattr(hashlib, "sha256")
    assert set(tile.fold(nodes).to_pylist()) == {tile.top}


def test_applies_incremental_changes_and_reports_them_in_diff(spark):
    archive_rows = [row(n, "archive") for n in range(20, 24)]
    unchanged_rows = [*archive_rows, row(0), row(4), row(None), row(7, None)]
    old = manifest.build(
        table(spark, [*unchanged_rows, row(1), row(2), row(3, "gone"), row(5), row(5)])
    )
    upserts = [
        row(1, text="edited"),
        row(2, "moved"),
        row(5),
        row(6, None),
        (8, *[None] * 4),
    ]
    deletes_df = literal_table(spark, [(3,), (3,), (99,), (None,)], "doc_id long")
    new = manifest.apply_changes(old, table(spark, upserts), deletes_df)

    actual_df = manifest.verify(new, table(spark, unchanged_rows + upserts))
    assert collect_verification_results(actual_df) == sorted_rows(
        plain_merkle.verified(unchanged_rows + upserts, tuple)
    )
    assert dict(manifest.diff_manifests(old, new).collect()) == {
        1: "changed",
        2: "changed",
        3: "removed",
        5: "changed",
        6: "added",
        8: "added",
    }
    assert manifest.diff_manifests(new, new).isEmpty()

    # The diff skips the leaves of subtrees whose roots match.
    pruned = Manifest(
        new.leaves.where("doc_id IS NULL OR doc_id < 20"), new.tiles, new.settings
    )
    assert manifest.diff_manifests(old, pruned).count() == 6
    with pytest.raises(ValueError, match="different fields"):
        manifest.diff_manifests(
            old, Manifest(new.leaves, new.tiles, ManifestSettings(fields=["text"]))
        )


def test_deleting_all_rows_produces_empty_manifest(spark):
    old = manifest.build(table(spark, [row(1)]))
    new = manifest.apply_changes(old, table(spark, []), old.leaves)
    assert new.root() is None
    assert sorted_rows(manifest.diff_manifests(old, new)) == [(1, "removed")]
