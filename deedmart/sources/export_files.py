"""CSV exports in a landing folder, plain or compressed, read as lines.

Lines are split into fields later (``operators.records``): the load has to keep a bad line's text,
and Spark's CSV source accepts broken quoting and has its own idea of blank lines and headers.

An export is named by its path below the landing folder. A large one may come in parts, each with
the header, in folders ``part=<URL-encoded name>.<number>``; it is still reported as one export.
Names that start with ``_`` or ``.`` are ignored, so deliver a file under such a name and rename it
when it is complete.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import DataStreamReader

from deedmart.functions import exprs
from deedmart.runtime import create_literal_df, materialize
from deedmart.schemas import LANDED_FILE
from deedmart.sources import filesystem

GZIP_BYTES_PER_TASK = 32 * 2**20

_PART_PATTERN = r"^part=([^/]*)\.(-?\d+)/"


@dataclass(frozen=True)
class Exports:
    """File metadata and data lines for a set of exports.

    ``files`` has the ``file_name``, ``size_bytes`` and ``header`` of each export, even without data.
    ``lines`` has the ``file_name``, ``position`` and ``line`` of every non-header line.
    ``position`` increases monotonically within an export but may have gaps.
    """

    files: DataFrame
    lines: DataFrame


def read_exports(spark: SparkSession, source: str) -> Exports:
    """Read all exports at ``source`` in one scan, materializing them in the shared folder."""
    file_lines = materialize(
        with_positions(
            _read_lines(spark.read, source, _file_identity_exprs(spark, source))
        )
    )
    header_positions = find_header_positions(file_lines)
    files = (
        select_headers(file_lines, header_positions)
        .groupBy("file_name")
        .agg(
            *exprs("sum(size_bytes) AS size_bytes", "min_by(line, position) AS header")
        )
    )
    return Exports(files, drop_headers(file_lines, header_positions).drop(*LANDED_FILE))


def read_new_files(
    spark: SparkSession, source: str, loaded: DataFrame
) -> DataFrame | None:
    """Return the lines, with positions, of files not in ``loaded``, or None if no file is new.

    Files are matched on path, size and modification time. Only new files are opened.
    """
    identity_exprs = _file_identity_exprs(spark, source)
    files = spark.read.load(source, format="binaryFile", recursiveFileLookup=True)
    new_files = files.selectExpr("path AS location", *identity_exprs).join(
        loaded, [*LANDED_FILE], "left_anti"
    )
    # Safe to collect: one row per new file, a subset of the listing Spark has just built.
    listing = new_files.collect()
    if not listing:
        return None
    paths = [_escape_wildcards(file.location) for file in listing]
    lines = with_positions(_read_lines(spark.read, paths, identity_exprs))

    # Gzip is not splittable, so repartition after decompression to parse and write in parallel.
    if any(
        file.path.endswith(".gz") and file.size_bytes > GZIP_BYTES_PER_TASK
        for file in listing
    ):
        total_bytes = sum(file.size_bytes for file in listing)
        return lines.repartition(total_bytes // GZIP_BYTES_PER_TASK + 1)
    return lines


def stream_file_lines(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Stream lines from files arriving in ``source``. Pass each batch to ``with_positions``."""
    return _read_lines(
        spark.readStream.options(**options), source, _file_identity_exprs(spark, source)
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add the export's ``file_name`` and a ``position`` to freshly read lines, including headers.

    Within a file, the position is the split's byte offset plus the line's row number in its task.
    """
    # Part names are encoded twice: URL-encoded to ASCII, then escaped by Spark as a folder name.
    export_name = f"url_decode(url_decode(regexp_extract(path, r'{_PART_PATTERN}', 1)))"
    part_number = (
        f"coalesce(try_cast(regexp_extract(path, r'{_PART_PATTERN}', 2) AS bigint), 0)"
    )
    row_in_task = f"(monotonically_increasing_id() & {2**33 - 1})"
    return lines.selectExpr(
        f"if(path RLIKE r'{_PART_PATTERN}', {export_name}, path) AS file_name",
        f"shiftleft({part_number}, 40) + split_start + {row_in_task} AS position",
        "* EXCEPT (split_start)",
    )


def find_header_positions(file_lines: DataFrame) -> DataFrame:
    """Return the metadata and header ``position`` of each file in materialized ``file_lines``.

    The result is safe to collect and broadcast, as it has no more rows than Spark's file listing.
    """
    columns = {"file_name": "string", **LANDED_FILE}
    files = (
        file_lines.groupBy(*columns).agg(F.min("position").alias("position")).collect()
    )
    records = [file.asDict() for file in files]
    return create_literal_df(
        file_lines.sparkSession, records, {**columns, "position": "bigint"}
    )


def select_headers(file_lines: DataFrame, header_positions: DataFrame) -> DataFrame:
    """Return the header lines located by ``find_header_positions``."""
    return file_lines.join(
        broadcast(header_positions), ["path", "position"], "left_semi"
    )


def drop_headers(file_lines: DataFrame, header_positions: DataFrame) -> DataFrame:
    """Drop the lines located by ``find_header_positions``, regardless of their content."""
    return file_lines.join(
        broadcast(header_positions), ["path", "position"], "left_anti"
    )


def _read_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    identity_exprs: list[str],
) -> DataFrame:
    lines = reader.options(lineSep="\n", recursiveFileLookup="true").text(paths)
    return lines.selectExpr(
        *identity_exprs, "_metadata.file_block_start AS split_start", "value AS line"
    )


def _file_identity_exprs(spark: SparkSession, source: str) -> list[str]:
    """Build the ``LANDED_FILE`` expressions, with paths relative to ``source``, which must exist."""
    if not filesystem.exists(spark, source):
        raise FileNotFoundError(f"No export file or folder at {source}")
    prefix_pattern = (
        rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{filesystem.folder_depth(spark, source)}}}/"
    )
    relative_path = f"regexp_replace(_metadata.file_path, r'{prefix_pattern}', '')"
    return [
        f"url_decode(replace({relative_path}, '+', '%2B')) AS path",
        "_metadata.file_size AS size_bytes",
        "unix_millis(_metadata.file_modification_time) AS modified_millis",
    ]


def _escape_wildcards(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
