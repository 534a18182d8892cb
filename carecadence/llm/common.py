"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.storage import checkpoint_root

#: Runs of ASCII white space: space, tab, newline, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"


def col(name: str) -> Column:
    """The column called exactly ``name``, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(df: DataFrame, name: str = "document") -> Column:
    """All columns of ``df`` packed into one, so added columns can't clash with them."""
    return F.struct(*[col(c) for c in df.columns]).alias(name)


def words(text: Column) -> Column:
    """The words of a text in order: what stands between runs of ASCII white space."""
    return F.array_remove(F.split(text, SPACES, -1), "")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder path, seen by all executors, for what one run writes."""
    return f"{checkpoint_root(spark)}/carecadence/llm/{purpose}-{uuid.uuid4().hex}"


def tokenizer_dir() -> str:
    """Folder of the vocabulary files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]
