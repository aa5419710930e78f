"""Headerless comma-separated intake lines: parsing and validation.

A line holds the eight attributes and the class, separated by commas.  Before
splitting, one leading byte-order mark (U+FEFF) and one trailing carriage
return are removed; a field wholly enclosed in double quotes loses the quotes.
Every step is a column expression, so lines are parsed where they lie and a
file of any size is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cradle.functions.text import WHITESPACE_CLASS
from cradle.operators.domain import ATTRIBUTES, CLASS_NAME
from cradle.session import BROADCAST_ROW_LIMIT, has_at_most

# Column names of an intake line, in file order.
INTAKE_COLUMNS = ATTRIBUTES + (CLASS_NAME,)
# Line statuses, in the order the checks are applied.
STATUSES = ("blank", "header", "field_count", "bad_value", "ok")


def stripped_line(line: Column) -> Column:
    """The line without one leading U+FEFF and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\\uFEFF", ""), "\\r\\z", "")


def unquoted_line(line: Column) -> Column:
    """The prepared line with every field wholly enclosed in double quotes unquoted.

    A field is a run of characters between commas, so a quoted field cannot
    hold a comma; the rewrite is one regular expression over the line.
    """
    return F.regexp_replace(stripped_line(line), '(^|,)"([^,]*)"(?=,|$)', "$1$2")


def split_fields(line: Column) -> Column:
    """``array<string>`` of the fields of a line, quotes removed, values as written."""
    return F.split(unquoted_line(line), ",", -1)


def normalized_fields(line: Column) -> Column:
    """``array<string>`` of the fields, each trimmed of white space and lower-cased."""
    ws = WHITESPACE_CLASS
    trimmed = F.regexp_replace(unquoted_line(line), f"{ws}+(?=,|$)|(?<=^|,){ws}+", "")
    return F.split(F.lower(trimmed), ",", -1)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (the split fields) and ``_norm`` (each field cleaned)."""
    return lines.withColumn("_fields", split_fields(F.col(line_col))).withColumn(
        "_norm", normalized_fields(F.col(line_col))
    )


def csv_rows(lines: DataFrame) -> DataFrame:
    """Lines with exactly nine fields as named string columns, values as written."""
    parsed = parse_lines(lines)
    return parsed.filter(F.size("_fields") == len(INTAKE_COLUMNS)).select(
        "file_name", "line_no",
        *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(INTAKE_COLUMNS)],
    )


def _folder_path(spark: SparkSession, path: str) -> str:
    """Full path of a folder on its own file system, without scheme, host and escapes."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri().getPath().rstrip("/")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all text files in folder ``path``, at any depth, as ``file_name, line_no, line``.

    ``file_name`` is the path below the folder, with forward slashes.  Files and folders
    whose names begin with ``_`` or ``.`` are not read.  ``line_no`` counts from 1 within
    a file.  Large files are read in blocks: lines are numbered within their block, and a
    block starts after the lines of the blocks before it.  Lines end with a line feed alone.
    """
    root = _folder_path(spark, path)
    # Addresses are escaped, but for the plus sign, which decoding would turn into a space.
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(F.regexp_replace(address, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), len(root) + 2, 1 << 20)
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        below.alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = text.groupBy("file_name", "block").agg(F.count("*").alias("n")).select(
        "file_name", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("_order"))
    numbered = text.withColumn("_order", F.monotonically_increasing_id()).withColumn("_place", place)
    return numbered.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("begin") + F.col("_place")).alias("line_no"), "line")


def _domain_row(domain: DataFrame) -> DataFrame:
    """One row holding, per column name, the array of canonical values."""
    per_attr = domain.groupBy("attr_name").agg(F.collect_set("value").alias("values"))
    return per_attr.groupBy().agg(
        F.map_from_entries(F.collect_list(F.struct("attr_name", "values"))).alias("_dom")
    )


def with_status(lines: DataFrame, domain: DataFrame) -> DataFrame:
    """Add ``n_fields`` and ``status`` to every line (first failing check wins).

    ``blank``: empty or only white space.  ``header``: nine fields equal to the
    column names after cleaning.  ``field_count``: not nine fields.
    ``bad_value``: a cleaned field is not a canonical value of its column.
    ``ok`` otherwise.  The domain travels as one broadcast row of arrays; one
    too large for that is joined, column by column.
    """
    parsed = parse_lines(lines)
    small = has_at_most(domain, BROADCAST_ROW_LIMIT)
    blank = F.regexp_replace(stripped_line(F.col("line")), f"{WHITESPACE_CLASS}|\\s", "") == ""
    nine = F.size("_fields") == len(INTAKE_COLUMNS)
    header = nine & (F.col("_norm") == F.array(*[F.lit(c) for c in INTAKE_COLUMNS]))
    valid = F.lit(True)
    tagged = parsed.crossJoin(F.broadcast(_domain_row(domain))) if small else parsed
    for i, name in enumerate(INTAKE_COLUMNS):
        value = F.get(F.col("_norm"), i)
        if small:
            known = F.coalesce(F.array_contains(F.try_element_at(F.col("_dom"), F.lit(name)), value), F.lit(False))
        else:
            values = domain.filter(F.col("attr_name") == name).select(F.col("value").alias(f"_dom_{i}")).distinct()
            tagged = tagged.join(values, value == F.col(f"_dom_{i}"), "left")
            known = F.col(f"_dom_{i}").isNotNull()
        valid = valid & known
    status = (
        F.when(blank, "blank").when(header, "header").when(~nine, "field_count")
        .when(~valid, "bad_value").otherwise("ok")
    )
    return (
        tagged
        .withColumn("n_fields", F.when(blank, 0).otherwise(F.size("_fields")).cast("int"))
        .withColumn("status", status)
        .drop("_dom", *[f"_dom_{i}" for i in range(len(INTAKE_COLUMNS))])
    )


def line_status(lines: DataFrame, domain: DataFrame) -> DataFrame:
    """``file_name, line_no, n_fields, status`` for every line."""
    return with_status(lines, domain).select("file_name", "line_no", "n_fields", "status")


def examples(lines: DataFrame, domain: DataFrame) -> DataFrame:
    """The ok lines as ``file_name, line_no`` and nine cleaned, canonical columns."""
    return with_status(lines, domain).filter(F.col("status") == "ok").select(
        "file_name", "line_no",
        *[F.get(F.col("_norm"), i).alias(name) for i, name in enumerate(INTAKE_COLUMNS)],
    )


def quarantine(lines: DataFrame, domain: DataFrame) -> DataFrame:
    """Lines that are not ok: ``file_name, line_no, line, status``."""
    return with_status(lines, domain).filter(F.col("status") != "ok").select(
        "file_name", "line_no", "line", "status"
    )


def file_summary(lines: DataFrame, domain: DataFrame) -> DataFrame:
    """Per file: line counts by status and whether the first line has a BOM."""
    st = with_status(lines, domain)
    first = F.min_by(F.col("line"), F.col("line_no"))
    return st.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("ok", "blank", "header", "field_count",
                                                                    "bad_value")],
        first.startswith("\ufeff").alias("has_bom"),
    )
