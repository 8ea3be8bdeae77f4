"""Small synthetic corpora and helpers for inspecting results and query plans."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break and\u2003wide spaces\x1cstay inside\x85words",
    "ÉCOLE İstanbul ß 数据 😀😀 \x00 nul",
    "line\nline\n\n \n \nline\r\nline\r\n# $5 <a> | 100% & *",
]

# Names of the temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    row slice offset serial count size lines own node rank step tile cell shard both sums member
    address domain content_key fingerprint lot
""".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").encode().lower().decode())


def prose(seed, length=120, syllables="ta ri mo ke lu san dor vi"):
    """Generate synthetic sentences with a skewed word distribution."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    random_words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(length)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in random_words)


def junk(seed, length=120):
    """Generate deliberately low-quality text: uppercase words with excess punctuation."""
    return " ".join(word.upper() + "!!" for word in prose(seed, length).split())


def rows_to_arrow(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows_to_arrow(rows, schema), schema)


def make_documents_df(spark, texts) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def read_sample_rows(sample_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, "dotted.name"]}
    )


def assert_clashing_columns_preserved(rows: list[dict]) -> None:
    assert all(
        row[name] == "mine"
        for row in rows
        for name in [*INTERNAL_COLUMN_NAMES, "dotted.name"]
    )


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    arrow_table = df.toArrow()
    return (
        arrow_table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else arrow_table
    ).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
