"""Builders for small test corpora. All texts, labels and pages are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df
from tillroll.schemas import as_struct

DOCS_SCHEMA = "doc_id long, text string"
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
_SYLLABLES = "an be co da el fi go hu in ja ke lo mi nu or pa ré si tö un".split()


def random_words(seed, count):
    """Generate `count` synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count=60):
    return " ".join(random_words(seed, count))


def make_docs_df(spark, doc_rows):
    return make_df(spark, list(doc_rows), DOCS_SCHEMA)


def with_conflicting_columns(df, *column_names):
    """Add a map column and string columns with conflict-prone names, each set to its own name."""
    extra_exprs = [
        f"'{name}' AS `{name}`" for name in (*column_names, "result", "row", "a.b")
    ]
    return df.selectExpr("*", *extra_exprs, "map('k', 1) AS settings")


def write_corpus(data_dir, **tables):
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), as_struct(schema))
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.from_arrow(pq.read_table(Path(data_dir, f"{name}.parquet"))).create(
            name
        )
    return connection
