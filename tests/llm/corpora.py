"""Synthetic test documents and reference implementations for computing expected results."""

import random
from importlib.resources import files

import duckdb

LONG_TEXT = " ".join(f"word{i % 9973}x{i % 7}" for i in range(120_000))

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "a row that comes twice"),
    (4, "a row that comes twice"),
    (None, "a row without an id"),
    (5, LONG_TEXT),
    (2**62, "é 倉庫 🧩 \0"),
]

CONFLICTING_COLUMNS = "id row digest ids kept score spans label length n_tokens n_chars identity masked _text a.b".split()


def generate_random_words(count, seed):
    """Generate seeded random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(32):x}" for _ in range(count)]


def compute_reference_components(node_ids, edges):
    """Map each node id to the smallest id in its connected component."""
    components = {node_id: node_id for node_id in node_ids}
    while unmerged_edges := [
        edge for edge in edges if components[edge[0]] != components[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def get_expected_rows(query, corpus_dir, table):
    """Run the query's reference SQL file in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        return connection.sql(
            files("tradelens.llm").joinpath(f"{query.__name__}.sql").read_text()
        ).fetchall()
