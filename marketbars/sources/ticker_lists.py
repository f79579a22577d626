"""Ticker-list files on storage, read into the line layout the universe operators use.

A list file is a small document (a CSV with a header, a text file with one ticker
per line, or one JSON value), so each file is read whole and split into
numbered lines. The format comes from the file suffix, in any case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.sources.layers import layer_exists

SUFFIX_FORMATS = {".csv": "csv", ".txt": "txt", ".json": "json"}


def list_format(path: str) -> str:
    """The format of a list file from its suffix; unknown suffixes raise ``ValueError``."""
    name = path.rstrip("/").rsplit("/", 1)[-1].lower()
    for suffix, fmt in SUFFIX_FORMATS.items():
        if name.endswith(suffix):
            return fmt
    raise ValueError(f"unsupported ticker list format: {path}")


def read_list_files(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Read list files by role (``base``, ``include``, ``exclude``) into lines
    ``(line_id, file_name, file_format, list_role, line_no, line)``.

    Every named file must exist and have a known suffix; otherwise this raises
    before any rows are read.
    """
    parts = []
    for role, paths in files.items():
        for path in paths:
            fmt = list_format(path)
            if not layer_exists(spark, path):
                raise FileNotFoundError(f"ticker list not found: {path}")
            whole = spark.read.text(path, wholetext=True)
            parts.append(
                whole.select(
                    F.lit(path).alias("file_name"),
                    F.lit(fmt).alias("file_format"),
                    F.lit(role).alias("list_role"),
                    F.posexplode(F.split(F.regexp_replace("value", "\r\n", "\n"), "\n")).alias("_pos", "line"),
                ).select(
                    "file_name", "file_format", "list_role", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
                )
            )
    if not parts:
        raise ValueError("no ticker list files were named")
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    # A file that ends with a newline has an empty last line; blank lines are skipped anyway.
    return lines.select(F.xxhash64("file_name", "line_no").alias("line_id"), "*")
