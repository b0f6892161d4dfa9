"""Position files: ``chromosome<TAB>position<TAB>snp_name`` text lines.

A line is split on every single whitespace character, empty fields kept, so
two spaces between fields leave an empty field between them. Lines that do
not give a usable chromosome, position and name are kept aside with a reason
instead of stopping the import.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.text import int_or_null


def read_position_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``(file_name, line)`` for every line of the given text files, lines unchanged."""
    return (
        spark.read.option("lineSep", "\n").text(paths)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    )


def _fields(line: Column) -> Column:
    return F.split(line, r"\s", -1)


def parse_position_lines(lines: DataFrame) -> DataFrame:
    """Add parsed ``chromosome``, ``position``, ``snp_name`` and a ``reason`` (null when good).

    reason is ``too_few_fields`` below three fields, else ``bad_position`` when
    field 2 is not a signed integer within int range, else ``empty_field``
    when field 1 or 3 is empty. Extra fields are ignored.
    """
    parts = _fields(F.col("line"))
    chromosome = F.try_element_at(parts, F.lit(1))
    position_text = F.try_element_at(parts, F.lit(2))
    name = F.try_element_at(parts, F.lit(3))
    position = int_or_null(position_text)
    reason = (
        F.when(F.size(parts) < 3, F.lit("too_few_fields"))
        .when(position.isNull(), F.lit("bad_position"))
        .when((F.length(chromosome) == 0) | (F.length(name) == 0), F.lit("empty_field"))
    )
    return lines.withColumns({
        "chromosome": chromosome, "position": position, "snp_name": name, "reason": reason,
    })


def good_positions(lines: DataFrame) -> DataFrame:
    """Parsed good lines: ``chromosome, position, snp_name``, repeated lines kept."""
    return parse_position_lines(lines).filter(F.col("reason").isNull()).select(
        "chromosome", "position", "snp_name")


def rejected_positions(lines: DataFrame) -> DataFrame:
    """Lines import cannot use, each occurrence once, with the reason."""
    return parse_position_lines(lines).filter(F.col("reason").isNotNull()).select(
        "file_name", "line", "reason")


def write_position_file(rows: DataFrame, path: str) -> None:
    """Write ``chromosome, position, snp_name`` as tab-separated text without a header.

    A null position is written as an empty field. The folder holds one part
    file per task; together they are the position file. A failed write raises.
    """
    (rows.select("chromosome", "position", "snp_name")
     .write.mode("errorifexists").option("sep", "\t").option("header", "false")
     .option("nullValue", "").option("emptyValue", "").option("quote", "\u0000")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_position_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a written position file back into ``chromosome, position, snp_name``."""
    return (spark.read.option("sep", "\t").option("header", "false").option("quote", "\u0000")
            .schema("chromosome string, position int, snp_name string").csv(path))
