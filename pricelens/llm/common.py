"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import fresh_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared work area and read it back.

    This cuts the lineage: later steps, and tasks repeated after an executor is
    lost, read the files instead of computing the rows again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the corpus: it is joined by key on the executors, never sent whole through the driver.

    Spark guesses sizes from compressed files and doesn't count the rows that
    an ``explode`` adds, so it may take such a table for a small one.
    """
    return df.hint("merge")


#: ASCII white space, the only characters that part words in these operators.
BLANKS = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words of a text (runs of anything but ASCII white space); null counts 0."""
    blank = "[ \\t-\\r]"
    # every word, with the white space after it, shrinks to one character
    marks = F.regexp_replace(F.btrim(text, F.lit(BLANKS)), f"{blank.replace('[', '[^')}++{blank}*+", "w")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
