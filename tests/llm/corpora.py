"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from eventweir.runtime import create_local_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "size label score digest row_key document node fingerprint shard slot place draw length lot tree".split()


def generate_text(seed, n_words=80):
    """Generate sentences of random pseudo-words, separated by spaces or newlines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(["ta", "ren", "mo", "il", "ku", "sa", "é", "vo"], k=3))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_edge_case_rows():
    """Return (``doc_id``, ``text``, ``source``) rows with nulls, empty and very long texts, ties and duplicates."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, "One", "b"),
        (5, "ÉCOLE 😀 中文 x\x00y <|endoftext|> it's", "b"),
        (6, generate_text(6, 40_000), "c"),
        (7, generate_text(7), "a"),
        (7, generate_text(7), "a"),
        (8, generate_text(7), None),
        (9, generate_text(9), "b"),
        (9, generate_text(10), "b"),
        (None, generate_text(11), "c"),
        (None, generate_text(9), "c"),
        (None, None, None),
        (-(2**63), generate_text(12), ""),
    ]


def make_documents_df(spark, rows):
    """Build a DataFrame of ``doc_id``, ``text`` and optional ``source``, plus columns with edge-case names and types."""
    df = create_local_dataframe(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return df.withColumns(
        {"a.b": create_map(lit(1), lit(2))}
        | dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra"))
    )


def make_labels_df(spark, pairs):
    return create_local_dataframe(spark, pairs, "doc_id long, label int")


def read_corpus_table(corpus_dir, name):
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def find_reachable_nodes(n_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    return components


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)
