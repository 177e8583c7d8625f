"""Synthetic text generators and helpers for checking query plans and results."""

import random
import re

import duckdb

_SYLLABLES = "ka lo mi ne ru sa ti vo be du fa gi".split()
WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ["", *_SYLLABLES]
]


def make_words(num_words, seed):
    return random.Random(seed).choices(WORDS, k=num_words)


def make_prose(num_words, seed):
    """Generate `num_words` synthetic words, grouped into eight-word sentences."""
    words = make_words(num_words, seed)
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    )


def make_lines(num_lines, seed):
    return [make_prose(8, f"{seed}/{i}") for i in range(num_lines)]


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|Arrow", executed_plan(df)))


def run_duckdb_query(query, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return sorted(connection.sql(query).fetchall())


def sort_rows(rows):
    """Return rows as tuples, sorted ascending with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
