"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections import Counter
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import create_df

WORD_PATTERN = re.compile(r"[^ \t-\r]+")
LONG_TEXT = "\n".join(
    " ".join(f"w{line}x{i}" for i in range(20)) for line in range(3000)
)

# Covers null, empty and blank text, null ids, duplicate rows, conflicting ids, ties and long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r"),
    (None, "a text without an id"),
    (None, None),
    (4, "the very same row twice over"),
    (4, "the very same row twice over"),
    (5, "one id"),
    (5, "with two texts"),
    (-(2**63), "Äpfel 😀 und Birnen あ\x00"),
    (2**63 - 1, "Äpfel 😀 und Birnen あ\x00"),
    (6, LONG_TEXT),
]

# Column names used internally by the operators.
_INTERNAL_COLUMN_NAMES = """
    document row size key range origin weight target taken epoch offset name level value position
    bucket trusted verdict score kept digest node tokens start end spans kind found ids shard lane
    count address payload head page length removed result x
""".split()


def create_documents_df(spark, rows):
    """Create a DataFrame of (doc_id, text) rows with extra columns to test name collisions."""
    return with_clashing_columns(create_df(spark, "doc_id bigint, text string", rows))


def with_clashing_columns(df):
    extra_cols = [
        F.lit("extra").alias(name) for name in [*_INTERNAL_COLUMN_NAMES, "a.b c"]
    ]
    return df.select("*", *extra_cols)


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as tuples."""
    values = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values(), strict=True))


def query_multiset(data_dir, sql):
    """Run a DuckDB query against the documents in `data_dir` and return a multiset of rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return Counter(connection.sql(sql).fetchall())


def deduplicate_documents(rows):
    """Deduplicate rows as cross-document operators do (null text is empty), sorted by id."""
    unique_rows = {(doc_id, text or "") for doc_id, text in rows}
    return sorted(unique_rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random sentences with a long-tailed word frequency distribution."""
    words = [f"w{int(rng.paretovariate(0.3)) % 5000}" for _ in range(num_words)]
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
