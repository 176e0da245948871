"""Input tables and files for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playlens.errors import ParameterError, StorageError
from playlens.sources import files

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, which may be a single file or a directory."""
    path = files.join_path(data_dir, f"{table}.parquet")
    if not files.exists(spark, path):
        raise StorageError(f"There is no {table} table at {path}.")
    return spark.read.parquet(path)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer under the ``TOKENIZER_DIR`` environment variable's directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ParameterError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
