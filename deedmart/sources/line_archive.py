"""Export files archived in a table, one row (``file_name``, ``line_no``, ``line``) per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first

from deedmart.functions import exprs
from deedmart.operators.reshape import union_all
from deedmart.sources.export_files import Exports

MIN_LINES_PER_PART = 10_000
MAX_LINES_PER_PART = 1_000_000


def read_archived_exports(archive: DataFrame) -> Exports:
    """Read exports directly from the archive table."""
    files = (
        archive.groupBy(*exprs("file_name", "if(line_no = 1, line, NULL) AS header"))
        .agg(*exprs("sum(octet_length(line) + 1) AS size_bytes"))
        .groupBy("file_name")
        .agg(*exprs("sum(size_bytes) AS size_bytes", "min(header) AS header"))
    )
    lines = archive.where("line_no != 1").selectExpr(
        "file_name", "line_no AS position", "line"
    )
    return Exports(files, lines)


def restore_exports(
    archive: DataFrame, folder: str, lines_per_part: int | None = None
) -> None:
    """Deliver the archived exports to a landing folder, to load them as files again.

    Each export is cut into parts, so that no task has to write a large one alone. Lines keep their
    bytes and order, and every part starts with its export's own line 1, or else an empty line.
    """
    part_number = f"line_no DIV {lines_per_part or _compute_part_size(archive)}"
    part_expr = f"concat(url_encode(file_name), '.', {part_number}) AS part"
    lines = archive.selectExpr("file_name", part_expr, "line_no", "line")
    file_headers = archive.where("line_no = 1").select("file_name", "line").distinct()
    parts = lines.select("file_name", "part").distinct()
    part_headers = parts.join(file_headers, "file_name", "left").fillna({"line": ""})
    (
        union_all([lines.where("line_no != 1"), part_headers])
        .drop("file_name")
        .repartition("part")
        .sortWithinPartitions("part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("part")
        .mode("append")
        .text(folder)
    )


def _compute_part_size(archive: DataFrame) -> int:
    """Return the number of lines per part, targeting about two parts per core."""
    target_size = archive.count() // (
        2 * archive.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(target_size, MIN_LINES_PER_PART), MAX_LINES_PER_PART)
