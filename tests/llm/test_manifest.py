from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, translate

from ledgersift.llm.manifest import (
    DEFAULT_HASH_FIELDS,
    Manifest,
    build_manifest,
    get_copied_nodes,
    compute_edited_leaves,
    build_proof_report,
)
from ledgersift.llm.tables import read_table
from ledgersift.operators.rows import create_literal_df
from tests.llm.support import (
    assert_no_python_udfs,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows

TABLE = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        levels.append(
            nodes := [sha256_hex(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        )
    return levels


def iter_merkle_path(levels: list[list[str]], index: int):
    for level in levels[:-1]:
        start = index // 16 * 16
        yield level[start:index], level[index + 1 : start + 16]
        index //= 16


def reference_merkle_trees(records: list[tuple]) -> tuple[list, list, list]:
    """Return the rows and in-memory Merkle tree of each source, and the tree over their roots."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(records, key=sort_key), lambda row: row[1])
    ]
    trees = [build_merkle_levels(list(map(leaf_of, group))) for group in source_groups]
    return source_groups, trees, build_merkle_levels([tree[-1][0] for tree in trees])


def reference_proofs(records: list[tuple]) -> Counter:
    (source_groups, trees, top_tree), proofs = (
        reference_merkle_trees(records),
        Counter(),
    )
    for source_index, (group, tree) in enumerate(zip(source_groups, trees)):
        for position, (doc_id, *fields, text) in enumerate(group):
            if text and doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0:
                text = text.encode().lower().decode()
            digest = leaf_of((doc_id, *fields, text))
            siblings = []
            for left, right in [
                *iter_merkle_path(tree, position),
                *iter_merkle_path(top_tree, source_index),
            ]:
                digest = sha256_hex(*left, digest, *right)
                siblings = siblings + left + right
            digests = (
                tree[0][position],
                tree[-1][0],
                top_tree[-1][0],
                sha256_hex(*siblings),
                digest,
            )
            proofs[(doc_id, *digests, digest == top_tree[-1][0])] += 1
    return proofs


def report_with_lowercased_sample(corpus):
    lowercase_edit = {"text": translate("text", ascii_uppercase, ascii_lowercase)}
    sample_df = corpus.filter("crc32(string(doc_id)) % 5 = 0")
    return build_proof_report(corpus, compute_edited_leaves(sample_df, lowercase_edit))


def make_rows_by_source(**sizes: int) -> list[tuple]:
    return [
        (n, source, "en", 3, f"T {n}")
        for source, size in sizes.items()
        for n in range(size)
    ]


EDGE_CASE_ROWS = [
    *[(None,) * 5, (7, None, None, None, ""), (-3, None, "-", 0, None)] * 2,
    *[
        (n, source, "en", 1, "Éa")
        for n in (0, 2, 3)
        for source in ("", "Z", chr(0xFFFF), "😀")
    ],
    *[(2, "twice", "en", 1, text) for text in ("A", "B", "B", "c")],
    (2, "long", "en", 0, generate_text(1, 100_000).title()),
]


@pytest.mark.parametrize(
    "table",
    [
        pytest.param([], id="empty"),
        pytest.param([(2, "only", "en", 1, "One")], id="a lone leaf"),
        pytest.param(
            EDGE_CASE_ROWS + make_rows_by_source(a=1, b=16, c=17, d=256, e=257, f=4097),
            id="odd rows",
        ),
        pytest.param(
            make_rows_by_source(**{f"s{n}": 1 + n % 3 for n in range(257)}),
            id="many sources",
        ),
        pytest.param(make_rows_by_source(hot=65_537, small=300), id="three tiers"),
    ],
)
def test_proofs_match_reference_merkle_tree(spark, table):
    corpus = with_clashing_columns(create_literal_df(spark, table, TABLE)).repartition(
        3
    )
    proofs = report_with_lowercased_sample(corpus)
    assert Counter(map(tuple, proofs.collect())) == reference_proofs(table)
    assert_no_python_udfs(proofs)


def test_sample_corpus_proofs_match_reference_and_detect_tampering(spark, sample_dir):
    records = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=list(DEFAULT_HASH_FIELDS)
    ).to_pylist()
    proofs = report_with_lowercased_sample(
        read_table(spark, sample_dir, "documents")
    ).collect()
    assert Counter(map(tuple, proofs)) == reference_proofs(
        [tuple(row.values()) for row in records]
    )
    assert 0.7 < sum(row.verified for row in proofs) / len(proofs) < 0.9


def test_version_copies_only_nodes_on_edited_path(spark):
    records = make_rows_by_source(a=600, b=5)
    corpus = create_literal_df(spark, records, TABLE)
    edits = compute_edited_leaves(
        corpus.filter("doc_id IN (300, 301)"), {"text": lit("new")}
    )
    copied_nodes = get_copied_nodes(build_manifest(corpus).versions(edits)).collect()

    def compute_root_and_nodes(version: list[tuple]) -> tuple[str, dict]:
        _, trees, top_tree = reference_merkle_trees(version)
        level_pairs = (
            pair for levels in [*trees, top_tree] for pair in zip(levels, levels[1:])
        )
        internal_nodes = (
            (parent, children[16 * n : 16 * n + 16])
            for children, parents in level_pairs
            for n, parent in enumerate(parents)
        )
        return top_tree[-1][0], dict(internal_nodes)

    base_nodes = compute_root_and_nodes(records)[1]
    for doc_id in (300, 301):
        root, nodes = compute_root_and_nodes(
            [(*row[:4], "new") if row[0] == doc_id else row for row in records]
        )
        actual = {
            node.digest: node.children
            for node in copied_nodes
            if node.folded_root == root
        }
        assert actual == {
            digest: children
            for digest, children in nodes.items()
            if digest not in base_nodes
        }
    assert len(copied_nodes) == 2 * 4


def test_saved_manifest_reports_changed_rows(spark, tmp_path):
    records = make_rows_by_source(a=20)
    manifest_dir = str(tmp_path / "manifest")
    build_manifest(create_literal_df(spark, records, TABLE), manifest_dir)
    manifest = Manifest(spark, manifest_dir)
    assert manifest.root == reference_merkle_trees(records)[2][-1][0]
    assert rows(manifest.proofs().select(F.size("path")).distinct()) == [(2,)]
    assert (
        manifest.differences(create_literal_df(spark, records[::-1], TABLE)).count()
        == 0
    )

    modified_df = create_literal_df(
        spark, [*records[2:], records[2], (1, "a", "fr", 3, "T 1")], TABLE
    )
    differences = rows(manifest.differences(modified_df), "doc_id", "surplus")
    assert differences == [(0, -1), (1, -1), (1, 1), (2, 1)]
