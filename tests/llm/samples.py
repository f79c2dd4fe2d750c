"""Small test corpora and vectors. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridpanel.operators.rows import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and  doubled   spaces, then trailing.  ",
    "It's THEY'RE we'll 'quoted', a.b,c... ,.x 3.14, 1,000.",
    "x<|endoftext|>y <|startoftext|>. <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul J\u030c e\u0301 \u0301lone .\u0301 ﬁ ß",
    "no\u00a0break\u2003em\u0085next\u2028line\u200bzero\x1c\x00nul",
    "日本語のテキスト。中文，没有空格 👩\u200d👩\u200d👧 𝔘𝔫𝔦 �",
    "▁marks ▁ like▁the▁space▁",
    "line one\nline two\r\n\r\n  indented\n",
    "a" * 9000,
    "é" * 2500 + "語" * 2000,
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka ri mo ten lu sa bi do"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    parts = syllables.split()
    endings = [""] * 12 + [",", ".", ".\n"]
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) + rng.choice(endings)
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def embeddings(
    spark: SparkSession, vectors: Iterable[Sequence[float] | None]
) -> DataFrame:
    """Create an embeddings DataFrame with sequential ids starting at 0."""
    return create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def column(df: DataFrame, name: str) -> list:
    """Collect a column as a list, ordered by the DataFrame's first column."""
    return df.toArrow().sort_by(df.columns[0])[name].to_pylist()


def components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> tuple[list[int], list[int]]:
    """Return each node's connected component id (its smallest reachable node) and degree."""
    parents = list(range(num_nodes))
    degrees = [0] * num_nodes

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)], degrees


def run_reference_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"create view {path.stem} as from '{path}'")
        return conn.sql(statement).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
