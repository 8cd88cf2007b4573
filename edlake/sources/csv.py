"""Raw CSV intake exports to the bronze row shape.

Spark's CSV reader binds a header to columns by position and takes the
header of one file for all files. Exports differ in column order and in
optional columns, so files are grouped by their header line (from the
manifest) and each group is read with that header's own column names; the
groups are then unioned by name. Only the distinct header lines reach the
driver. Every value is read as text; nothing is inferred.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edlake import schemas


def parse_header(header_line: str) -> list[str]:
    """Column names of a header line, honouring CSV quoting."""
    return next(csv.reader(io.StringIO(header_line)))


def read_intake_csv(spark: SparkSession, manifest: DataFrame, root: str, multi_line: bool = False) -> DataFrame:
    """Read the CSV files of ``manifest`` (``source_file`` relative to
    ``root``, ``header_line``) into the ``encounter_intake`` shape.

    A required column absent from a file's header is NULL for that file.
    ``multi_line`` allows quoted line breaks but stops files from being
    split across tasks, so it is off by default.
    """
    groups: dict[str, list[str]] = {}
    for r in manifest.select("source_file", "header_line").collect():
        groups.setdefault(r["header_line"], []).append(r["source_file"])
    root = root.rstrip("/")
    parts = []
    for header_line, files in groups.items():
        names = [schemas.raw_column_name(h) for h in parse_header(header_line)]
        positional = [f"_c{i}" for i in range(len(names))]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in positional])
        df = (
            spark.read.schema(schema)
            .option("header", "true").option("enforceSchema", "true")
            .option("escape", '"').option("multiLine", str(multi_line).lower())
            .csv([f"{root}/{f}" for f in files])
        )
        prefix = f"{root}/"
        path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "")
        source = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)
        chosen = {}
        for c, n in zip(positional, names):
            chosen.setdefault(n, c)
        cols = []
        for field in schemas.ENCOUNTER_INTAKE.fields:
            if field.name == "source_file":
                cols.append(source.alias("source_file"))
            elif field.name in chosen:
                cols.append(F.col(chosen[field.name]).alias(field.name))
            else:
                cols.append(F.lit(None).cast("string").alias(field.name))
        parts.append(df.select(*cols))
    if not parts:
        return spark.createDataFrame([], schemas.ENCOUNTER_INTAKE)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
