"""The landing folder: routing files to entities, checking headers, parsing lines.

Files come in two shapes. A listing has one row per file: file_name (relative to
the landing folder), modified_at, size_bytes and body (the whole text);
:func:`read_landing_folder` builds it from a folder. The loaders read lines
instead, with Spark's text source, which splits a large file over many tasks;
:func:`numbered_lines` gives these lines their numbers.

A file belongs to an entity when its name has no folder part, starts with the
entity name and ends with ``.csv`` (both case-sensitive). Lines split at LF;
a CR right before an LF is removed; a final empty piece after the last line
end is dropped. The first line is the header.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas
from atelier.session import materialize

BOM = "\ufeff"

# Raw text accepted for each typed column; anything else non-empty is rescued.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def expected_header(entity: str) -> str:
    return ",".join(schemas.data_columns(entity))


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files directly inside ``folder`` (not its subfolders) as a landing-files DataFrame."""
    return landing_frame(spark.read.format("binaryFile").load(folder))


#: What the text source tells of each line: its file, and where the part begins that it was read from.
LINE_COLUMNS = ("value", "_metadata.file_name", "_metadata.file_size", "_metadata.file_block_start")


def numbered_lines(raw: DataFrame) -> DataFrame:
    """Lines of files with their numbers, however the files were split: (file_name, line_number, line, is_utf8).

    ``raw`` has the ``LINE_COLUMNS`` of a read with line separator LF. The header
    is line 0. A CR right before an LF is removed, as is a byte-order mark. The
    lines are stored first with their order inside each part; the parts of a file
    are then counted, and each continues where the one before it ends. So numbers
    don't depend on how a later read would split the files. The counts, one short
    row per part, are broadcast, so the lines stay where they are read.
    """
    split = ["file_name", "file_block_start"]
    stored = materialize(raw.withColumn("_at", F.monotonically_increasing_id()), "lines")
    parts = stored.groupBy(*split).agg(
        F.min("_at").alias("_first"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.octet_length("value")).alias("_bytes"),
        F.any_value("file_size").alias("_size"),
    )
    whole = Window.partitionBy("file_name")
    before = whole.orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    # What a file has beyond its lines and an LF for each: the byte-order mark, less the LF that its end may lack.
    rest = F.col("_size") - F.sum(F.col("_bytes") + F.col("_lines")).over(whole)
    parts = parts.select(
        *split,
        (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.when(rest.isin(-1, len(BOM.encode()) - 1), F.sum("_lines").over(whole) - 1).alias("_open_line"),
    )
    number = F.col("_at") + F.col("_shift")
    had_lf = ~number.eqNullSafe(F.col("_open_line"))
    return stored.join(F.broadcast(parts), split).select(
        F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        number.cast("int").alias("line_number"),
        _strip_cr(F.col("value"), had_lf).alias("line"),
        F.is_valid_utf8("value").alias("is_utf8"),
    )


def landing_frame(raw: DataFrame) -> DataFrame:
    """Turn ``binaryFile`` rows into (file_name, modified_at, size_bytes, body).

    The source lists only the folder's own files, so the name is the last
    path element. The body of a file that is not valid UTF-8 is NULL.
    """
    return raw.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").cast("long").alias("size_bytes"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def entity_of(file_name: Column) -> Column:
    """The entity a file is routed to, or NULL."""
    expr = None
    for entity in schemas.ENTITIES:
        cond = (
            ~file_name.contains("/")
            & file_name.startswith(entity)
            & file_name.endswith(".csv")
        )
        expr = F.when(cond, F.lit(entity)) if expr is None else expr.when(cond, F.lit(entity))
    return expr


def routed(files: DataFrame) -> DataFrame:
    """Files that belong to an entity, with an ``entity`` column."""
    return files.withColumn("entity", entity_of(F.col("file_name"))).where(F.col("entity").isNotNull())


def stage_landing_manifest(files: DataFrame) -> DataFrame:
    """Routed files with their sizes, empty and header-only files included."""
    return routed(files).select("entity", "file_name", "size_bytes").orderBy("entity", "file_name")


def _pieces(body: Column) -> tuple[Column, Column]:
    """Lines of a body (without the final empty piece) and whether the last one ended with LF."""
    parts = F.split(body, "\n", -1)
    ends_lf = body.endswith("\n")
    trimmed = F.when(ends_lf, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return trimmed, ends_lf


def _strip_cr(piece: Column, had_lf: Column) -> Column:
    return F.when(had_lf, F.regexp_replace(piece, r"\r\z", "")).otherwise(piece)


def route_landing_files(files: DataFrame) -> DataFrame:
    """One row per data line of each routed file: entity, file_name, line_number (from 1), line."""
    lines, ends_lf = _pieces(F.col("body"))
    # What is selected beside an explode is worked out for every line, so all that needs the body comes before it.
    split = (
        routed(files)
        .repartition("file_name")
        .select("entity", "file_name", ends_lf.alias("_ends_lf"), F.size(lines).alias("_n"), lines.alias("_lines"))
    )
    exploded = split.select("entity", "file_name", "_ends_lf", "_n", F.posexplode("_lines").alias("_pos", "_piece"))
    had_lf = (F.col("_pos") < F.col("_n") - 1) | F.col("_ends_lf")
    return exploded.where(F.col("_pos") >= 1).select(
        "entity",
        "file_name",
        F.col("_pos").cast("int").alias("line_number"),
        _strip_cr(F.col("_piece"), had_lf).alias("line"),
    )


def _header(body: Column) -> Column:
    first = F.split(body, "\n", 2).getItem(0)
    first = F.regexp_replace(first, r"\r\z", "")
    return F.regexp_replace(first, "^" + BOM, "")


def with_header_check(files: DataFrame) -> DataFrame:
    """Routed files with their body and has_bom, header_ok, field_count and data_lines."""
    expected = entity_of(F.col("file_name"))
    expected_text = None
    for entity in schemas.ENTITIES:
        cond = expected == F.lit(entity)
        text = F.lit(expected_header(entity))
        expected_text = F.when(cond, text) if expected_text is None else expected_text.when(cond, text)
    body = F.col("body")
    empty = F.coalesce(body == F.lit(""), F.lit(True))
    header = _header(body)
    lines, _ = _pieces(body)
    return routed(files).select(
        "entity",
        *files.drop("entity").columns,
        F.coalesce(body.startswith(BOM), F.lit(False)).alias("has_bom"),
        F.when(empty, F.lit(False)).otherwise(header == expected_text).alias("header_ok"),
        F.when(empty, F.lit(0)).otherwise(F.size(F.split(header, ",", -1))).cast("int").alias("field_count"),
        F.when(empty, F.lit(0)).otherwise(F.greatest(F.size(lines) - 1, F.lit(0))).cast("long").alias("data_lines"),
    )


def validate_landing_headers(files: DataFrame) -> DataFrame:
    """Per routed file: BOM flag, header check, header field count and data-line count."""
    return with_header_check(files).select("entity", "file_name", "has_bom", "header_ok", "field_count", "data_lines")


def _typed_value(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, rescue flag) for one raw field; empty text is NULL and never rescued."""
    present = raw.isNotNull() & (raw != F.lit(""))
    if isinstance(dtype, T.StringType):
        return F.when(present, raw), F.lit(False)
    if isinstance(dtype, T.DateType):
        ok = raw.rlike(DATE_PATTERN)
        value = F.when(present & ok, raw.try_cast("date"))
    elif isinstance(dtype, T.TimestampNTZType):
        ok = raw.rlike(TIMESTAMP_PATTERN)
        value = F.when(present & ok, raw.try_cast("timestamp_ntz"))
    else:
        ok = raw.rlike(DECIMAL_PATTERN)
        value = F.when(present & ok, raw.try_cast("double"))
    return value, present & value.isNull()


def typed_rows(lines: DataFrame, fields: Iterable[tuple[str, T.DataType]], raw_of: Callable[[str], Column]) -> DataFrame:
    """Lines as typed columns with their rescued values, file and line number.

    ``raw_of`` gives the raw text of a column. A non-empty value that does not
    parse becomes NULL, and ``_rescued_data`` holds a JSON object from column name
    to raw text for those values (NULL when there are none).
    """
    values, rescues = [], []
    for name, dtype in fields:
        raw = raw_of(name)
        value, rescued = _typed_value(raw, dtype)
        values.append(value.cast(dtype).alias(name))
        rescues.append(F.when(rescued, F.struct(F.lit(name).alias("key"), raw.alias("value"))))
    entries = F.filter(F.array(*rescues), lambda e: e.isNotNull())
    return lines.select(
        *values,
        F.when(F.size(entries) > 0, F.to_json(F.map_from_entries(entries))).alias(schemas.RESCUED),
        F.col("file_name").alias(schemas.SOURCE_FILE),
        F.col("line_number").alias(schemas.LINE_NUMBER),
    )


def quarantined(lines: DataFrame, entity: str) -> DataFrame:
    """Lines whose fields ``_f`` are not as many as they should be."""
    return lines.select(F.lit(entity).alias("entity"), "file_name", "line_number", "line", F.size("_f").cast("int").alias("field_count"))


def parse_lines(lines: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """Split data lines at ',' into typed columns; returns (rows, quarantined lines).

    A line with the wrong field count is quarantined.
    """
    fields = schemas.DATA_FIELDS[entity]
    place = {name: i for i, (name, _) in enumerate(fields)}
    split = lines.withColumn("_f", F.split(F.col("line"), ",", -1))
    right = F.size("_f") == len(fields)
    return typed_rows(split.where(right), fields, lambda name: F.col("_f").getItem(place[name])), quarantined(split.where(~right), entity)


def split_quoted(line: Column) -> Column:
    """Fields of a line, split at commas outside double quotes; the quotes are dropped."""
    # Between quotes, every second piece is outside. No line holds a line feed, so that can mark the cuts.
    cut = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\n"))).otherwise(piece))
    return F.when(line.contains('"'), F.split(F.array_join(cut, ""), "\n", -1)).otherwise(F.split(line, ",", -1))
