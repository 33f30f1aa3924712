"""Small synthetic corpora, with the edge cases that every operator must handle."""

import random
import string
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names of the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_text _digest _FOUND _word _bits _place _lookup_key_0 digest node a.`b".split()
)

_VOCABULARY_RNG = random.Random(0)
VOCABULARY = [
    "".join(
        _VOCABULARY_RNG.choices(
            string.ascii_lowercase + "éß", k=_VOCABULARY_RNG.randint(2, 10)
        )
    )
    for _ in range(3000)
]


def generate_text(seed: object, count: int) -> str:
    """Return ``count`` synthetic words, deterministic for a given seed."""
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=count))


def with_edge_case_rows(texts: Sequence[str], long_words: int = 40_000) -> list[tuple]:
    """Number texts, and add null, empty, blank and very long ones, and null and repeated ids.

    The very long text ends with the first of the given ones.
    """
    long_text = f"{generate_text('long', long_words)}\n{texts[0]}"
    rows = list(enumerate([*texts, None, "", " \t\n", "?!", "\0 İ 😀 \x85", long_text]))
    boundary_id_rows = [(-(2**63), texts[0]), (2**63 - 1, texts[1])]
    return [
        *rows,
        rows[0],
        (0, texts[1]),
        (None, texts[0]),
        (None, None),
        *boundary_id_rows,
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str, text: str = "text"
) -> DataFrame:
    """Build a DataFrame of IDs, texts, ``row_no`` and conflicting columns filled with their names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        text: pa.array([value for _, value in rows], pa.string()),
        "row_no": pa.array(range(len(rows)), pa.int64()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_added_columns(
    input_df: DataFrame, result_df: DataFrame, *columns: str
) -> list[tuple]:
    """Return the named result columns in row order, asserting that nothing else has changed."""
    source, result = (df.toArrow().sort_by("row_no") for df in (input_df, result_df))
    assert sorted(result.column_names) == sorted({*source.column_names, *columns})
    for name in set(source.column_names) - set(columns):
        assert result[name].to_pylist() == source[name].to_pylist()
    return list(zip(*(result[name].to_pylist() for name in columns)))


def as_tuples(structs: list[dict]) -> list[tuple]:
    """Convert each struct to a tuple of its values."""
    return [tuple(struct.values()) for struct in structs]


def write_corpus(
    data_dir: Path,
    texts: Sequence[str | None],
    labels: dict[int, int],
    benchmark_items: Sequence[str],
) -> str:
    """Write the documents, labels and benchmark tables."""
    tables = {
        "documents": {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(texts), pa.string()),
            "source": pa.array(["one"] * len(texts), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or 0 for text in texts], pa.int64()
            ),
        },
        "labels": {
            "doc_id": pa.array(labels.keys(), pa.int64()),
            "toxic": pa.array(labels.values(), pa.int32()),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)
