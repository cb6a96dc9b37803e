"""Helpers for building small test corpora and computing expected results by brute force."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wearmart.operators.frames import create_literal_df
from wearmart.schemas import LONG, TEXT, nullable_fields

DOCUMENTS = StructType(nullable_fields(doc_id=LONG, text=TEXT, source=TEXT))

_SYLLABLES = (
    "an be co da er fi go he in ju ka lo mi no or pe qu re st th un ve wa zé".split()
)


def generate_words(count, seed):
    """Generate synthetic words, with short words recurring often as in natural text."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(word_count, seed):
    return " ".join(generate_words(word_count, seed))


# Nulls in every column, blank and very long texts, a duplicate row and an ID with two texts.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (None, generate_prose(40, "no id"), "b"),
    (5, generate_prose(60, "twice"), "b"),
    (5, generate_prose(60, "twice"), "b"),
    (6, generate_prose(30, "one"), None),
    (6, generate_prose(30, "other"), "a"),
    (-7, "\ufeffÄ \U0001f9be\x00 中文 x\r\n", "a"),
    (2**62, generate_prose(60_000, "long"), "b"),
    (None, None, None),
]


def make_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, source])`` rows. Source defaults to ``web``."""
    return create_literal_df(spark, [(*row, "web")[:3] for row in rows], DOCUMENTS)


def numbered(spark, texts):
    return make_documents_df(spark, enumerate(texts))


def with_conflicting_columns(docs, names):
    """Add columns whose names could collide with those an operator uses."""
    return docs.withColumns(
        {name: lit("mine") for name in [*names.split(), "row", "a.b"]}
    )


def read_parquet_rows(directory, table="documents"):
    return pq.read_table(Path(directory, f"{table}.parquet")).to_pylist()


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {}
    for root in sorted(nodes):
        stack = [] if root in roots else [root]
        roots.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(neighbors, root))
            stack += neighbors
    return roots


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
