"""Tests for Merkle tree fingerprints, similarity and edit detection, using pure-Python reference implementations."""

import hashlib

import pytest
from pyspark.sql.functions import array_except, col, size, when

from eventweir.llm.merkle import (
    compute_fingerprints,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from eventweir.runtime import create_local_dataframe
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.rows import assert_rows_equal

LINES = [f"Paragraph {number}." for number in range(20_000)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_merkle_root(text):
    sections = [""]
    for paragraph in (text or "").split("\n"):
        leaf = sha256(f"paragraph:{paragraph}")
        sections[-1] += leaf
        if paragraph in ("", "\r") or leaf[0] in "01":
            sections.append("")
    return sha256(
        "text:" + "".join(sha256(f"section:{leaves}") for leaves in sections if leaves)
    )


def reference_similarity(left, right):
    left_lines = set(left.split("\n"))
    right_lines = set(right.split("\n"))
    shared, total = (
        sum(len(line) + 1 for line in lines)
        for lines in (left_lines & right_lines, [*left_lines, *right_lines])
    )
    return 1.0 if left == right else 2 * shared / (total + 2)


def make_versions_df(spark, rows):
    texts_df = create_local_dataframe(
        spark, rows, "doc_id long, old string, new string"
    )
    return texts_df.select(
        "doc_id",
        merkle_tree("old").alias("before"),
        merkle_tree("new").alias("after"),
        "old",
    )


def test_roots_are_equal_only_for_equal_texts(spark):
    rows = make_edge_case_rows() + [
        (20, text)
        for text in ("a\nb", "a\n\nb", "a\r\n\r\nb", "b\na", "ab", "a\nb\n", "\n")
    ]
    fingerprints_df = compute_fingerprints(make_documents_df(spark, rows))
    assert_rows_equal(
        fingerprints_df.drop("tree"),
        [(row[0], reference_merkle_root(row[1])) for row in rows],
    )
    assert fingerprints_df.select("fingerprint").distinct().count() == len(
        {row[1] or "" for row in rows}
    )
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )


def test_tree_similarity_measures_paragraph_overlap(spark):
    long_text = "\n".join(LINES)
    pairs = [
        ("", ""),
        ("a", "b"),
        ("a\nb", "b\na"),
        ("long one\nx\nx", "long one\ny"),
        (long_text, long_text[:100_000]),
    ]
    versions_df = make_versions_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    actual = dict(
        versions_df.select(
            "doc_id", tree_similarity(col("before"), col("after"))
        ).collect()
    )
    assert actual == pytest.approx(
        {doc_id: reference_similarity(*pair) for doc_id, pair in enumerate(pairs)}
    )


def test_insertion_changes_only_enclosing_section(spark):
    versions_df = make_versions_df(
        spark, [(1, "\n".join(LINES), "\n".join(["New.", *LINES]))]
    )
    changed_digests = array_except("before.sections.digest", "after.sections.digest")
    n_sections, n_changed = versions_df.select(
        size("before.sections"), size(changed_digests)
    ).first()
    assert n_sections > 2000 and n_changed <= 1


def test_locate_edits_finds_added_and_removed_paragraphs(spark):
    edited_lines = [*LINES[:5], "New.", *LINES[5:900], "Changed.", *LINES[901:-1]]
    rows = [
        (1, "\n".join(LINES), "\n".join(edited_lines)),
        (2, "same", "same"),
        (3, None, ""),
        (4, "a\nb", "b\na"),
    ]
    rows += [(None, "x\ny", "x\ny\nx")] * 2
    expected = [
        (1, "added", 5),
        (1, "removed", 900),
        (1, "added", 901),
        (1, "removed", 19_999),
        (None, "added", 2),
    ]
    assert_rows_equal(
        locate_edits(make_versions_df(spark, rows)).drop("section"), expected
    )


def test_handles_null_tree_and_empty_input(spark):
    versions_df = make_versions_df(spark, [(1, "gone", "kept")])
    deleted_df = versions_df.withColumn(
        "after", when(col("old").isNull(), col("after"))
    )
    assert_rows_equal(locate_edits(deleted_df), [(1, "removed", 0, 0)])
    assert_rows_equal(locate_edits(make_versions_df(spark, [])), [])
    assert_rows_equal(compute_fingerprints(make_documents_df(spark, [])), [])
