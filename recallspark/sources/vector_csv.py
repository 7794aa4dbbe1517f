"""Headerless vector CSV exports: file selection, line parsing and quarantine.

An export folder holds ``players/`` (query vectors) and ``clubs/`` (item
vectors); each data line is ``id,x1,...,x64``.  Where the two lie apart, a
mapping of these names to paths takes the place of the folder.  Files are read as text so that
every line can be judged on its own: valid lines become ``(id, vector)`` rows
and faulty ones are set aside with their file, line number and reason.

Rules for a line: one trailing carriage return is dropped and empty lines are
skipped.  A valid line has exactly ``dim + 1`` comma-separated fields; the ID
is kept as written and must not be blank; every coordinate, with surrounding
spaces removed, is a finite decimal number.  Reasons, first that applies:
``field_count``, ``empty_id``, ``empty_value``, ``not_finite``,
``not_a_number`` and, where numeric player IDs are required, ``bad_id``.

Line numbers are exact without shuffling the lines: within one file split the
scan keeps line order, so a line's number is its position in the split plus
the lines of the file's earlier splits, and only a per-split count table is
aggregated and joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallspark.functions.ids import NUMERIC_ID_PATTERN
from recallspark.functions.vectors import DEFAULT_DIM, INF
from recallspark.session import folder_depth, path_exists

FOLDERS = ("players", "clubs")
#: One folder with ``players`` and ``clubs`` in it, or the path of each by name.
ExportRoot = str | Mapping[str, str]
LINE_DDL = (
    "line string, file_path string, file_name string, block bigint, modified_at timestamp, folder string, path string"
)
PART_FILE_GLOB = "*part-*"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NON_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)\z"


def is_part_file(name: Column) -> Column:
    """A data file: the name contains ``part-`` and starts with neither ``.`` nor ``_``."""
    return name.contains("part-") & ~name.startswith(".") & ~name.startswith("_")


def select_part_files(paths: DataFrame, path_col: str = "path", folders: Sequence[str] = FOLDERS) -> DataFrame:
    """Keep the data files directly inside the given folders and number them in name order.

    ``paths`` holds paths relative to the export root (``players/part-...``).
    Adds ``folder``, ``file_name`` and ``file_order`` (1-based, by byte order of
    the path within the folder; modification times play no part).
    """
    p = F.col(path_col)
    parts = F.split(p, "/", -1)
    sel = paths.where((F.size(parts) == 2) & parts[0].isin(*folders)).withColumns(
        {"folder": parts[0], "file_name": parts[1]}
    )
    sel = sel.where(is_part_file(F.col("file_name")))
    order = Window.partitionBy("folder").orderBy(F.col(path_col))
    return sel.withColumn("file_order", F.row_number().over(order).cast("int"))


def folder_path(root: ExportRoot, folder: str) -> str:
    """Where the files of ``players`` or ``clubs`` lie."""
    return (root[folder] if isinstance(root, Mapping) else f"{root.rstrip('/')}/{folder}").rstrip("/")


def _line_rows(text: DataFrame, folder: str, depth: int) -> DataFrame:
    """The lines of data files directly inside a folder that ``depth`` names lead to."""
    raw = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.lit(folder).alias("folder"),
    )
    names = F.split(F.regexp_replace("file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/+", ""), "/+")
    raw = raw.where((F.size(names) == depth + 1) & is_part_file(F.col("file_name")))
    return raw.withColumn("path", F.concat_ws("/", "folder", "file_name"))


def with_positions(lines: DataFrame) -> DataFrame:
    """Add ``pos``, the scan position used for line numbering (batch DataFrames only)."""
    return lines.withColumn("pos", F.monotonically_increasing_id())


def read_lines(spark: SparkSession, root: ExportRoot, folders: Sequence[str] = FOLDERS) -> DataFrame:
    """Every line of the data files directly inside the given folders of an export.

    Columns: ``line`` (text without its line feed), ``file_path`` (full URI),
    ``file_name``, ``block`` (split start), ``modified_at``, ``folder``,
    ``path`` (folder and file name) and ``pos`` (scan position).
    """
    lines = spark.createDataFrame([], LINE_DDL)
    for folder in folders:
        path = folder_path(root, folder)
        if path_exists(spark, path):
            text = spark.read.option("lineSep", "\n").option("pathGlobFilter", PART_FILE_GLOB).text(path)
            lines = lines.unionByName(_line_rows(text, folder, folder_depth(spark, path)))
    return with_positions(lines)


def stream_lines(spark: SparkSession, root: ExportRoot, folder: str, max_bytes_per_trigger: int) -> DataFrame:
    """The lines of an export folder as a file stream, files of up to ``max_bytes_per_trigger`` per micro-batch.

    A larger file is taken alone.  Same columns as :func:`read_lines` except ``pos``, which streaming plans
    cannot carry; add it per micro-batch with :func:`with_positions`.  Files
    are never skipped for their age, so late files with old timestamps count.
    """
    path = folder_path(root, folder)
    text = (
        spark.readStream.option("lineSep", "\n")
        .option("pathGlobFilter", PART_FILE_GLOB)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("maxFileAge", "36500d")
        .text(path)
    )
    return _line_rows(text, folder, folder_depth(spark, path))


def split_offsets(lines: DataFrame) -> DataFrame:
    """Per file split: the scan position of its first line and the lines of the file before it.

    One row per split (file size / split size rows), so it stays small next to
    the lines themselves.  It must be computed from *all* lines of
    :func:`read_lines`, before any line is filtered out.
    """
    stats = lines.groupBy("file_path", "block").agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return stats.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).select(
        "file_path", "block", "first_pos", "offset"
    )


def number_lines(subset: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` within its file to ``subset``, a filtered view of ``lines``."""
    return subset.join(split_offsets(lines), ["file_path", "block"]).withColumn(
        "line_no", (F.col("pos") - F.col("first_pos") + F.col("offset") + 1).cast("int")
    ).drop("first_pos", "offset")


def parse_lines(
    lines: DataFrame, dim: int = DEFAULT_DIM, numeric_id_folders: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Judge every non-empty line; adds ``text``, ``id``, ``vector`` and ``reason``.

    ``reason`` is null for a valid line, whose ``vector`` then holds the
    coordinates as floats.  For folders in ``numeric_id_folders`` the ID must
    also be digits, optionally followed by a point and zeros.  With ``keep_empty``
    empty lines stay, without a reason, so that lines can still be counted.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    df = lines.withColumn("text", text)
    if not keep_empty:
        df = df.where(F.col("text") != "")
    fields = F.split(F.col("text"), ",", -1)
    coords = F.slice(fields, 2, dim)
    trimmed = F.transform(coords, lambda x: F.trim(x))
    reason = (
        F.when(F.size(fields) != dim + 1, F.lit("field_count"))
        .when(F.trim(fields[0]) == "", F.lit("empty_id"))
        .when(F.exists(trimmed, lambda x: x == ""), F.lit("empty_value"))
        .when(F.exists(trimmed, lambda x: x.rlike(NON_FINITE_PATTERN)), F.lit("not_finite"))
        .when(F.exists(trimmed, lambda x: ~x.rlike(DECIMAL_PATTERN)), F.lit("not_a_number"))
    )
    if numeric_id_folders:
        reason = reason.when(
            F.col("folder").isin(*numeric_id_folders) & ~fields[0].rlike(NUMERIC_ID_PATTERN), F.lit("bad_id")
        )
    if keep_empty:
        reason = F.when(F.col("text") != "", reason)
    df = df.withColumn("_pre", reason)
    vector = F.when(
        F.col("_pre").isNull(), F.transform(trimmed, lambda x: x.try_cast("float"))
    )
    df = df.withColumns({"id": F.when(F.col("_pre").isNull(), fields[0]), "vector": vector})
    overflow = F.exists(F.col("vector"), lambda x: x.isNull() | ~(F.abs(x) < F.lit(INF)))
    if keep_empty:
        overflow = overflow & (F.col("text") != "")
    return df.withColumn(
        "reason", F.coalesce(F.col("_pre"), F.when(overflow, F.lit("not_finite")))
    ).drop("_pre")


def read_vector_csv(
    spark: SparkSession,
    root: ExportRoot,
    dim: int = DEFAULT_DIM,
    folders: Sequence[str] = FOLDERS,
    numeric_id_folders: Sequence[str] = (),
    with_line_numbers: bool = True,
) -> DataFrame:
    """Valid lines as ``folder, path, line_no, id, vector``; faulty lines give no row."""
    lines = read_lines(spark, root, folders)
    parsed = parse_lines(lines, dim, numeric_id_folders).where(F.col("reason").isNull())
    if not with_line_numbers:
        return parsed.select("folder", "path", "id", "vector")
    return number_lines(parsed, lines).select("folder", "path", "line_no", "id", "vector")


def quarantine_lines(
    spark: SparkSession,
    root: ExportRoot,
    dim: int = DEFAULT_DIM,
    folders: Sequence[str] = FOLDERS,
    numeric_id_folders: Sequence[str] = (),
) -> DataFrame:
    """Faulty lines as ``path, line_no, line, reason``; the line text is as stored."""
    lines = read_lines(spark, root, folders)
    bad = parse_lines(lines, dim, numeric_id_folders).where(F.col("reason").isNotNull())
    return number_lines(bad, lines).select("path", "line_no", "line", "reason")


def split_vector_csv(
    spark: SparkSession,
    root: ExportRoot,
    dim: int = DEFAULT_DIM,
    folders: Sequence[str] = FOLDERS,
    numeric_id_folders: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """``(valid, faulty)``: valid lines ``folder, path, id, vector`` (no numbering
    on the hot path) and faulty lines ``path, line_no, line, reason``."""
    valid = read_vector_csv(spark, root, dim, folders, numeric_id_folders, with_line_numbers=False)
    faulty = quarantine_lines(spark, root, dim, folders, numeric_id_folders)
    return valid, faulty
