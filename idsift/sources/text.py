"""Comma-separated text that keeps values exactly.

Spark's CSV writer trims spaces and its reader splits quoted line breaks unless told
otherwise; these helpers set the options that make a write/read round trip lossless:
commas, quotes, line breaks, outer spaces and leading zeros survive, an empty string stays
empty and NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EXACT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
}


def write_csv(
    df: DataFrame,
    path: str,
    columns: list[str] | tuple[str, ...] | None = None,
    header: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` (in ``columns`` order) as CSV. ``mode`` is a Spark save mode; the default
    fails when the output exists, ``'overwrite'`` replaces it."""
    out = df.select(*columns) if columns else df
    (
        out.write.mode(mode)
        .options(**_EXACT)
        .option("header", str(bool(header)).lower())
        .csv(path)
    )


# A quoted empty field is read as this marker and turned back into an empty string, because
# the reader would otherwise treat it like an unquoted empty field, which means NULL.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value in the CSV files at ``path`` goes on in the next line.

    The line in which such a value begins has an odd number of quotes.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.octet_length("value") - F.octet_length(F.translate("value", '"', ""))
    return not lines.where(quotes % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = False, multi_line: bool | None = None
) -> DataFrame:
    """Read CSV with a fixed schema bound by position (header names are not used).

    Where quoted values hold line breaks, one task has to read a whole file. Other files are split
    over many tasks. ``multi_line`` says which it is; by default, a pass over the lines finds out.
    """
    if multi_line is None:
        multi_line = holds_line_breaks(spark, path)
    raw = (
        spark.read.schema(schema)
        .options(**{k: v for k, v in _EXACT.items() if k not in ("quoteAll", "emptyValue")})
        .option("emptyValue", _EMPTY_MARK)
        .option("header", str(bool(header)).lower())
        .option("enforceSchema", "true")
        .option("multiLine", str(bool(multi_line)).lower())
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
