"""Headered CSV with NA for missing values.

The study's hand-off format between jobs is a CSV with a header line and the
text NA for missing values.  Writing uses Spark's parallel CSV writer (one
gzip file per partition, which R, pandas and Spark read as they are; a file with
line breaks inside fields is read by one task in any case).  Reading takes the declared schema, so that types come back
exactly.  Exports from elsewhere have none: then every value of a column votes
for the types it fits, over the whole file, and one aggregate merges the votes
of all columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headered CSV, NA for NULL, quoting fields that need it.

    Text that is literally ``NA`` or empty is quoted so it reads back as text
    rather than as a missing value.
    """
    (
        df.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("compression", "gzip")
        .csv(path)
    )


def _fits(c: Column) -> dict[str, Column]:
    """For each type but string, whether a text is a value of it; white space never is part of one."""
    return {
        "bigint": F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint").isNotNull()).otherwise(False),
        "double": c.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"),
        "date": F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd").isNotNull()).otherwise(False),
    }


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def column_types(text: DataFrame) -> dict[str, str]:
    """The first of bigint, double and date that all values of a text column fit, else string; found in one pass."""
    votes = text.agg(*[F.bool_and(F.when(_quoted(c).isNotNull(), fit)).alias(f"{i} {t}") for i, c in enumerate(text.columns) for t, fit in _fits(_quoted(c)).items()]).first()
    return {c: next((t for t in ("bigint", "double", "date") if votes[f"{i} {t}"]), "string") for i, c in enumerate(text.columns)}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read headered CSV written by :func:`write_csv` (or any export with NA).

    With a schema, values are parsed to the declared types.  Header names
    written with dots in place of spaces are accepted by matching the schema by
    position.  Without one, types are found with :func:`column_types`; fields
    that are empty, NA or NaN are missing, all other text is kept as it is, and
    a first column without a name becomes ``row_id``.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    if schema is not None:
        return reader.option("enforceSchema", "true").schema(schema).csv(path)
    text = reader.csv(path)
    if text.columns[:1] == ["_c0"] and "row_id" not in text.columns:
        text = text.withColumnRenamed("_c0", "row_id")
    text = text.select([F.when(~_quoted(c).isin("", "NA", "NaN"), _quoted(c)).alias(c) for c in text.columns])
    return text.select([_quoted(c).cast(t).alias(c) for c, t in column_types(text).items()])


def describe_columns(table: DataFrame) -> DataFrame:
    """One row per column: position (from 1), name, type, and its numbers of values, missing and distinct values.

    Each column is read and counted on its own.  Distinct values of several
    columns in one aggregate would copy every row once per column, all columns
    wide, and fill the memory of the tasks.
    """
    described = []
    for i, f in enumerate(table.schema, 1):
        c = _quoted(f.name)
        described.append(table.select(c).agg(F.count(F.lit(1)).alias("rows"), F.count(c).alias("n"), F.count_distinct(c).alias("d")).select(
            F.lit(i).alias("position"), F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type"),
            F.col("n").alias("n_values"), (F.col("rows") - F.col("n")).alias("n_missing"), F.col("d").alias("n_distinct"),
        ))
    return reduce(DataFrame.union, described)


def import_csv(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Write the CSV at ``path`` as a typed Parquet table at ``table_path`` and describe what each column got."""
    read_csv(spark, path).write.parquet(table_path)
    return describe_columns(spark.read.parquet(table_path))
