"""Table, CSV and JSON sinks.

Jobs write with Spark's commit protocol: output appears under its final path
only when the job commits (`_SUCCESS` marks a complete table), so a failed run
never leaves a half-written table that readers would pick up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.session import shuffles_removed


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return a reader over what was written.

    Returning the written table cuts the lineage: later stages read files from
    shared storage instead of recomputing the plan after an executor is lost.
    """
    with shuffles_removed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV; quotes inside fields are doubled so the files read back unchanged."""
    (df.write.mode("errorifexists")
     .options(header=True, quote='"', escape='"', escapeQuotes=True, nullValue="", emptyValue='""',
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(path))


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read a headed CSV written by `write_csv` with an explicit schema (no inference).

    An unquoted empty field reads as null and a quoted one ("") as an empty string;
    the null marker is set to a character that never occurs so that the two stay
    distinct.
    """
    return (spark.read.schema(schema)
            .options(header=True, quote='"', escape='"', multiLine=True, nullValue="\u0000", emptyValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines, nested structs and maps kept as JSON objects."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
