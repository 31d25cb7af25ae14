"""CSV extracts: header-bound reads with missing-value tokens, and writes.

Spark's CSV defaults differ from what marketplace extracts need: a declared
schema is applied by position, a quoted line break splits a record, doubled
quotes are not an escape, and only the empty field is missing.  The reader
here therefore takes every column as text bound by its header name, turns the
usual missing-value tokens into NULL, and only then casts to the declared
types, so a zip prefix such as ``01037`` keeps its leading zero.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Text that an extract uses for a missing value.
MISSING_TOKENS = ("NA", "N/A", "null", "NaN")

# Spark compares every unquoted-and-unescaped value with ``nullValue``; an
# unquoted empty field is reported as ``nullValue`` and a quoted empty field
# as ``emptyValue``.  A sentinel that never occurs in data therefore tells
# the two apart: the empty field becomes NULL, quoted ``""`` stays empty text.
_UNQUOTED_EMPTY = "\u0000unquoted-empty\u0000"


_WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)\z"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headed CSV extract with every column as text; only an unquoted empty field is missing."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def infer_column_types(texts: DataFrame) -> dict[str, str]:
    """For each text column the first of bigint, double and string that every value fits.

    A number with a needless leading zero or a blank is text, as is a column
    without values, so that casting to these types loses nothing.
    """
    tests = []
    for i, c in enumerate(texts.columns):
        text = F.col(f"`{c}`")
        whole = text.rlike(_WHOLE_NUMBER) & text.try_cast("bigint").isNotNull()
        tests += [F.every(F.when(text.isNotNull(), whole)).alias(f"whole{i}"), F.every(text.rlike(_NUMBER)).alias(f"number{i}")]
    found = texts.agg(*tests).first()
    kind = lambda i: "bigint" if found[f"whole{i}"] else "double" if found[f"number{i}"] else "string"
    return {c: kind(i) for i, c in enumerate(texts.columns)}


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A headed CSV extract with the column types that all its values fit (see :func:`infer_column_types`)."""
    texts = read_csv_text(spark, path, multi_line)
    return texts.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in infer_column_types(texts).items()])


def read_csv_extract(
    spark: SparkSession,
    path: str,
    schema: StructType,
    missing_tokens: Iterable[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed CSV extract and bind its columns to ``schema`` by name.

    ``multi_line`` keeps quoted line breaks inside one record; it makes each
    file unsplittable, so large extracts should come as many files.  Quoted
    empty text stays empty text; an unquoted empty field is missing.
    """
    raw = read_csv_text(spark, path, multi_line)
    missing = [m for m in missing_tokens]
    present = set(raw.columns)
    absent = [f.name for f in schema.fields if f.name not in present]
    if absent:
        raise ValueError(f"CSV extract {path} lacks columns {absent}")
    columns = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        text = F.when(~text.isin(missing), text) if missing else text
        if not isinstance(field.dataType, StringType):
            text = text.cast(field.dataType)
        columns.append(text.alias(field.name))
    return raw.select(*columns)


def write_csv_extract(
    df: DataFrame,
    path: str,
    quote_all: bool = False,
    null_token: str = "",
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as a headed CSV extract that ``read_csv_extract`` reads back.

    Surrounding blanks are kept (Spark trims them on write by default) and
    inner quotes are doubled.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("nullValue", null_token)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
