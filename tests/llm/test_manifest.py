"""Test the Merkle manifest against a pure-Python reference. All rows are synthetic."""

from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from tallyboard.llm.manifest import Manifest, ManifestSpec, build_manifest
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.plans import build_cluster_like_session, executed_plan

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[dict]]]:
    """Return the root hash and the inclusion proof for each leaf."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for leaf_index, proof in enumerate(proofs):
            siblings, slot = (
                groups[leaf_index // span // fanout],
                leaf_index // span % fanout,
            )
            proof.append(
                dict(
                    before="".join(siblings[:slot]), after="".join(siblings[slot + 1 :])
                )
            )
        nodes, span = [digest(*siblings) for siblings in groups], span * fanout
    return nodes[0], proofs


def build_reference_proofs(rows: list[tuple], fanout: int) -> dict[tuple, tuple]:
    def sort_key(row: tuple) -> tuple:
        source_key = (row[1] is not None, (row[1] or "").encode())
        return source_key, row[0] is not None, row[0] or 0, leaf_of(row)

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[1])
    ]
    trees = [
        build_reference_merkle_tree(list(map(leaf_of, group)), fanout)
        for group in groups
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return {
        (row[1], position): (
            row[0],
            leaf_of(row),
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs, strict=True
        )
        for position, row in enumerate(group)
    }


def collect_proofs(report) -> dict[tuple, tuple]:
    columns = ("doc_id", "leaf", "subroot", "root", "proof")
    return {
        (r["source"], r["position"]): tuple(map(r.get, columns))
        for r in collect_dicts(report)
    }


def test_proofs_match_reference_with_skewed_sources_and_edge_case_rows(spark):
    sizes = {"hot": 730, None: 1, "": 3, "a": 4, "\uffff": 9, "\U0001f600": 10, "Z": 2}
    rows = [
        (7 * n - 20, source, "en", n, f"t{n}")
        for source in sizes
        for n in range(sizes[source])
    ]
    rows += [
        (None, "a", None, None, None),
        (1, "a", "", 0, ""),
        (1, "a", "-", 0, "é" * 2_000_000),
    ]
    rows += [(8, "hot", "en", 4, "t4")] * 400
    documents = build_cluster_like_session(spark).createDataFrame(
        rows[::-1], DOCUMENTS_SCHEMA
    )
    with_collisions = documents.withColumns(
        dict.fromkeys(["leaf", "tree", "position", "turn"], F.lit(0))
    )
    verified = build_manifest(with_collisions, ManifestSpec(fanout=3)).verify(
        with_collisions
    )
    assert collect_proofs(verified) == build_reference_proofs(rows, 3)
    assert collect_sorted_tuples(verified.groupBy("verified").count()) == [
        (True, len(rows))
    ]


def test_stored_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(n or None, "web", "en", 1, "Text") for n in range(18)]
    path = str(tmp_path / "manifest")
    build_manifest(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), path=path)
    manifest = Manifest(spark, path)
    changed = [
        (None, "web", "en", 1, "text"),
        (1, "Web", "en", 1, "Text"),
        (99, "web", "", 0, ""),
    ]
    tampered = spark.createDataFrame(changed + rows[3:], DOCUMENTS_SCHEMA)
    verified = manifest.verify(tampered)
    assert collect_proofs(verified) == build_reference_proofs(rows, 16)
    failed = {
        row["doc_id"]: row for row in collect_dicts(verified) if not row["verified"]
    }
    found_leaves = {doc_id: row["found_leaf"] for doc_id, row in failed.items()}
    assert found_leaves == {None: leaf_of(changed[0]), 1: leaf_of(changed[1]), 2: None}
    leaves = list(map(leaf_of, rows))
    assert manifest.root() == build_reference_merkle_tree(leaves, 16)[0]
    assert (
        failed[None]["folded_root"]
        == build_reference_merkle_tree([found_leaves[None], *leaves[1:]], 16)[0]
    )
    assert collect_sorted_tuples(manifest.unlisted(tampered)) == [
        (row[0], leaf_of(row)) for row in changed
    ]
    assert "Python" not in executed_plan(manifest.proofs())


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None)]], ids=["none", "one"]
)
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, rows):
    manifest = build_manifest(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    leaves = list(map(leaf_of, rows))
    assert [manifest.root()] == (leaves or [None])
    assert list(collect_proofs(manifest.proofs()).values()) == [
        (1, h, h, h, []) for h in leaves
    ]
