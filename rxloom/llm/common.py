"""Helpers shared by the operators: reading tables, staging results, remembering per-word values."""

from __future__ import annotations

import os
from collections.abc import Callable
from sys import getsizeof

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.session import new_run_dir
from rxloom.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a read of the files, not a new
    computation, and what is read twice is computed once.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` as text and ``text``, empty for null: what a Python task needs of a document.

    Ids travel as text because pandas would turn whole numbers beside nulls into floats.
    """
    return docs.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


#: Rows of a file that make up one place.
PLACE_ROWS = 4096


def placed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """:func:`id_and_text` with ``place``, a number for the stretch of rows of a file that a text lies in.

    It stays the same however often and in whatever splits the files are read.
    Rows that do not come straight from files are written to some first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs, id_col, text_col = staged(id_and_text(docs, id_col, text_col), "texts"), "doc_id", "text"
    place = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / PLACE_ROWS))
    return docs.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       place.alias("place"))


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that every executor can reach, and the path within it."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def typed_id(result: DataFrame, docs: DataFrame, id_col: str) -> DataFrame:
    """``result`` with its ``doc_id`` back in the type it has in ``docs``."""
    return result.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0,
                      F.lit(False))


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Memo(dict):
    """A dictionary that computes missing values, and starts afresh once they take about ``limit`` bytes.

    Words repeat a lot, so workers keep what they have worked out for a word.
    """

    ENTRY_BYTES = 100

    def __init__(self, compute: Callable, limit: int = 48 << 20):
        super().__init__()
        self.compute, self.limit, self.held = compute, limit, 0

    def __missing__(self, key):
        value = self.compute(key)
        self.held += getsizeof(key) + getsizeof(value) + self.ENTRY_BYTES
        if self.held > self.limit:
            self.clear()
            self.held = 0
        else:
            self[key] = value
        return value
