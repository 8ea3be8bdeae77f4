"""Compute exact column statistics for a data catalogue in a single table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StructField

_SUMMARY_SCHEMA = "struct<column_name: string, value: string, low: double, high: double, filled: bigint>"


def _summarize_column(field: StructField, is_first_set: Column) -> Column:
    """Build a struct of a column's value, min, max and non-null count within one group."""
    name, null = field.name, F.lit(None)
    if isinstance(field.dataType, FractionalType):
        stats = F.col(name)
        summary_cols = (
            null,
            stats["low"],
            stats["high"],
            F.when(is_first_set, stats["filled"]),
        )
    else:
        numeric_col = name if isinstance(field.dataType, NumericType) else null
        summary_cols = (
            name,
            numeric_col,
            numeric_col,
            F.when(F.isnotnull(name), F.col("_rows")),
        )
    return F.struct(F.lit(name), *summary_cols).cast(_SUMMARY_SCHEMA)


def profile_table(
    df: DataFrame, column_groups: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Return one row per column with its type, null count, distinct count, min and max.

    Fractional columns get no distinct count. Numeric columns report ``min_number`` and
    ``max_number``; all other types report ``min_text`` and ``max_text``.

    Each row is aggregated once for every column whose distinct values are counted.
    ``column_groups`` reduces that cost by putting correlated columns, such as a date and its
    derived attributes, in one grouping set. It never changes the result.
    """
    fractional_cols = [
        f.name for f in df.schema if isinstance(f.dataType, FractionalType)
    ]
    key_cols = [name for name in df.columns if name not in fractional_cols]
    group_id_by_col = {
        name: group_id for group_id, names in enumerate(column_groups) for name in names
    }
    grouping_sets: dict[int | str, list[str]] = {}
    for name in key_cols:
        grouping_sets.setdefault(group_id_by_col.get(name, name), []).append(name)

    # Every grouping set covers the whole table, so take row counts and fractional non-null counts
    # from the first set only to avoid double counting.
    grouped = (
        df.groupingSets(list(grouping_sets.values()), *key_cols)
        if key_cols
        else df.groupBy()
    )
    group_stats = grouped.agg(
        (F.grouping(key_cols[0]) == 0 if key_cols else F.lit(True)).alias("_first_set"),
        F.count("*").alias("_rows"),
        *(
            F.struct(
                F.min(name).alias("low"),
                F.max(name).alias("high"),
                F.count(name).alias("filled"),
            ).alias(name)
            for name in fractional_cols
        ),
    )
    is_first_set = F.col("_first_set")
    column_stats = (
        group_stats.select(
            F.inline(
                F.array(
                    *(_summarize_column(field, is_first_set) for field in df.schema)
                )
            ),
            F.when(is_first_set, F.col("_rows")).alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("filled").alias("filled"),
            F.count_distinct("value").alias("values"),
            F.min("low").alias("min_number"),
            F.max("high").alias("max_number"),
            F.min("value").alias("min_text"),
            F.max("value").alias("max_text"),
        )
    )

    def format_text_stat(stat_col: str) -> Column:
        is_timestamp = F.col("data_type").startswith("timestamp")
        text = F.when(is_timestamp, F.substring_index(stat_col, ".", 1)).otherwise(
            F.col(stat_col)
        )
        return F.when(F.isnull("min_number"), text).alias(stat_col)

    # Left join from the schema so that an empty table still yields one row per column.
    column_types = F.map_from_arrays(
        F.lit(df.columns), F.lit([dtype for _, dtype in df.dtypes])
    )
    schema_df = df.sparkSession.tvf.explode(column_types).toDF(
        "column_name", "data_type"
    )
    return schema_df.join(column_stats, "column_name", "left").select(
        "column_name",
        "data_type",
        F.zeroifnull("rows").alias("row_count"),
        (F.zeroifnull("rows") - F.zeroifnull("filled")).alias("null_count"),
        F.when(F.col("column_name").isin(key_cols), F.zeroifnull("values")).alias(
            "distinct_count"
        ),
        "min_number",
        "max_number",
        format_text_stat("min_text"),
        format_text_stat("max_text"),
    )
