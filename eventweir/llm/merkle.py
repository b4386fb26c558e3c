"""Document fingerprints as Merkle trees, in built-in expressions only.

The leaves are a text's paragraphs, which are its lines. A section ends at a blank line, and also after about every
eighth paragraph, chosen by its hash, so that long texts without blank lines have sections too and an inserted
paragraph changes only its own. Every node is a SHA-256 digest, and nothing of the text is left out or normalized:
roots are equal exactly when texts are, and where they differ, the differing branches lead to the edits.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    flatten,
    get,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from eventweir.functions.columns import ColumnOrName

DIGEST_CHARS = 64
# A paragraph whose digest sorts before this ends its section: two first digits in sixteen.
SECTION_BOUNDARY_THRESHOLD = "2"


def merkle_tree(text: ColumnOrName = "text") -> Column:
    """A whole text's tree: its ``root`` and its ``sections``, each with a ``digest`` and its ``paragraphs``.

    A paragraph has a ``digest``, its ``number`` in the text from 0, and ``n_chars``, which counts a line feed. A
    null text has the tree of the empty one, with one empty paragraph.
    """

    def leaf(paragraph: Column, number: Column) -> Column:
        digest = _digest("paragraph", paragraph)
        n_chars = length(paragraph) + 1
        return struct(
            digest.alias("digest"), number.alias("number"), n_chars.alias("n_chars")
        )

    def sections(leaves: Column) -> Column:
        def is_last(paragraph: Column) -> Column:
            is_blank = paragraph.digest.isin(
                _digest("paragraph", lit("")), _digest("paragraph", lit("\r"))
            )
            return (
                is_blank
                | (paragraph.digest < SECTION_BOUNDARY_THRESHOLD)
                | (paragraph.number == size(leaves) - 1)
            )

        def section(before_first: Column, last: Column) -> Column:
            return _branch_node(
                "section",
                F.slice(leaves, before_first + 2, last - before_first),
                "digest",
                "paragraphs",
            )

        def cut_after(lasts: Column) -> Column:
            return transform(
                lasts,
                lambda last, n: section(coalesce(get(lasts, n - 1), lit(-1)), last),
            )

        return _let(F.filter(leaves, is_last).getField("number"), cut_after)

    paragraphs = split(coalesce(text, lit("")), "\n")
    return _branch_node(
        "text", _let(transform(paragraphs, leaf), sections), "root", "sections"
    )


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """For each row: its ``doc_id``, its ``merkle_tree`` as ``tree``, and that tree's root as ``fingerprint``."""
    return docs.select("doc_id", merkle_tree().alias("tree")).withColumn(
        "fingerprint", col("tree.root")
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """The share of two trees' characters that lie in paragraphs which both have, counting a repeated paragraph once.

    Differing roots count as one character each, so the likeness is 1 only for equal texts.
    """

    def leaves(of: Column) -> Column:
        # As text, because arrays of structs are intersected by comparing all pairs.
        spelled = transform(
            flatten(of.sections.paragraphs),
            lambda leaf: concat(leaf.digest, leaf.n_chars),
        )
        return array_distinct(spelled)

    def n_chars(some: Column) -> Column:
        return aggregate(
            some,
            lit(0.0),
            lambda n, leaf: n + substr(leaf, lit(DIGEST_CHARS + 1)).cast("int"),
        )

    def shared(both: Column) -> Column:
        return (
            2
            * n_chars(array_intersect(both[0], both[1]))
            / (n_chars(flatten(both)) + 2)
        )

    return when(tree.root == other.root, 1.0).otherwise(
        _let(array(leaves(tree), leaves(other)), shared)
    )


def locate_edits(versions: DataFrame) -> DataFrame:
    """The paragraphs by which the trees ``before`` and ``after`` of each ``doc_id`` differ.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``) and the numbers of the ``section`` and ``paragraph`` in
    the version that has it. Only unequal roots are opened, and then only the sections that one version lacks. What
    has merely moved is no edit, and of equal paragraphs the last are the surplus. A null tree has no paragraphs.
    Repeated rows are reported once, and different rows of one id each by themselves.
    """
    changed = versions.filter(~col("before.root").eqNullSafe(col("after.root")))
    pair = struct(
        "doc_id", col("before.root").alias("before"), col("after.root").alias("after")
    ).alias("pair")
    sides = create_map(
        lit("removed"), "before.sections", lit("added"), "after.sections"
    )
    trees = changed.select(pair, sides.alias("sides")).dropDuplicates(["pair"])

    both = trees.select("pair", explode("sides").alias("change", "sections"))
    sections = both.select(
        "pair", "change", posexplode("sections").alias("section", "node")
    )
    opened = _unmatched_nodes(sections, "section").withColumn(
        "node", explode("node.paragraphs")
    )
    paragraphs = _unmatched_nodes(
        opened.withColumn("paragraph", col("node.number")), "paragraph"
    )
    return paragraphs.select("pair.doc_id", "change", "section", "paragraph")


def _unmatched_nodes(nodes: DataFrame, order: str) -> DataFrame:
    """The nodes that are left when those of equal digest in a pair's two versions are matched one to one."""
    alike = Window.partitionBy("pair", "digest")
    on_own_side = Window.partitionBy("pair", "digest", "change")
    n_opposite = count("*").over(alike) - count("*").over(on_own_side)
    is_left = row_number().over(on_own_side.orderBy(order)) > n_opposite
    return (
        nodes.withColumn("digest", col("node.digest"))
        .withColumn("is_left", is_left)
        .filter("is_left")
    )


def _branch_node(
    level: str, children: Column, digest_name: str, children_name: str
) -> Column:
    def node(own: Column) -> Column:
        return struct(
            _digest(level, array_join(own.digest, "")).alias(digest_name),
            own.alias(children_name),
        )

    return _let(children, node)


def _digest(level: str, content: Column) -> Column:
    """The level is hashed in, so that no paragraph can pass for a section."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, rather than for every element that a lambda in ``use`` visits."""
    return transform(array(value), use)[0]
