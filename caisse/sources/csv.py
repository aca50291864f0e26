"""Till extracts in CSV: typed scans, quarantine scans and bronze loads.

Extracts have one header row and bind columns by position under a declared
field list ``(name, type, mode)``.  Every column is first read as text and
then converted with ``try_cast``, so a value that does not parse is caught
(and not silently turned into NULL), as is a line with the wrong number of
fields or an empty required key.

* ``typed_scan`` fails the read on the first invalid line: the check is a
  filter (which the optimizer cannot drop), so it runs on every action;
* ``quarantine_scan`` returns the valid typed rows and the invalid lines
  with file name, line number and text.  Line numbers come from the
  physical text lines: each file split reports its block start, a per-file
  running count over blocks gives the lines before a split, and the
  position within a split adds the rest, so numbering is distributed;
* ``bronze_load`` appends validated extracts to raw tables (the write
  commits only if the whole job succeeds) and reports row counts;
* ``bronze_reload`` replaces raw tables atomically through versioned folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caisse.schemas import read_fields, required_columns, struct_of
from caisse.session import materialized
from caisse.sources.sinks import VersionedTable, append_table, materialize_table

# An empty field is NULL; a quoted empty text is a value.  The reader returns
# the latter as this private-use character, which is mapped back to ''.
QUOTED_EMPTY = "\ue000"
FIELD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "emptyValue": QUOTED_EMPTY,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Parsing one line at a time allocates this buffer (2 MB by default) for each line.
LINE_OPTIONS = FIELD_OPTIONS | {"inputBufferSize": "4096"}
CSV_OPTIONS = FIELD_OPTIONS | {"header": "true", "mode": "PERMISSIVE"}
_CORRUPT = "_corrupt_record"


def _text_schema(fields) -> T.StructType:
    st = struct_of(fields)
    return T.StructType([T.StructField(f.name, T.StringType()) for f in st.fields])


def _text(column: str, name: str) -> Column:
    return F.when(F.col(column) == QUOTED_EMPTY, F.lit("")).otherwise(F.col(column)).alias(name)


def _typed(fields) -> list[Column]:
    st = struct_of(fields)
    return [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in st.fields]


def _problem(fields, wrong_width: Column) -> Column:
    """Why a text row is invalid, or NULL when it is valid."""
    st = struct_of(fields)
    required = set(required_columns(fields))
    checks = [F.when(wrong_width, F.lit("wrong number of fields"))]
    for f in st.fields:
        raw = F.col(f.name)
        if f.name in required:
            checks.append(F.when(raw.isNull(), F.lit(f"empty required field {f.name}")))
        checks.append(F.when(raw.isNotNull() & raw.try_cast(f.dataType).isNull(),
                             F.lit(f"{f.name} does not parse as {f.dataType.simpleString()}")))
    return F.coalesce(*checks)


def read_text_rows(spark: SparkSession, paths, fields) -> DataFrame:
    """CSV read with every declared column as text, plus the raw line of
    rows whose field count is wrong."""
    schema = _text_schema(fields).add(T.StructField(_CORRUPT, T.StringType()))
    rows = (spark.read.options(**CSV_OPTIONS)
            .option("columnNameOfCorruptRecord", _CORRUPT)
            .schema(schema).csv(paths))
    return rows.select(*[_text(c, c) for c in schema.fieldNames() if c != _CORRUPT], _CORRUPT)


def typed_scan(spark: SparkSession, paths, fields) -> DataFrame:
    """Rows of CSV extracts under a declared field list; any invalid line
    (wrong field count, empty required field, unparsable value) fails the
    read."""
    rows = read_text_rows(spark, paths, fields).withColumn(
        "_problem", _problem(fields, F.col(_CORRUPT).isNotNull()))
    return _fail_on_problem(rows, F.col("_problem")).select(*_typed(fields))


def numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """Physical lines of text files: ``file``, ``line_no`` (from 1), ``text``."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"), F.col("value").alias("text"))
    # One row per file split.  Ids count up within a split, and both scans cut
    # the files alike, so the text itself is never shuffled to be numbered.
    blocks = raw.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = materialized(blocks.select(
        "file", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first"))
        .alias("_shift")))
    return (raw.join(offsets, ["file", "_block"], "inner")
            .select("file", (F.col("_mid") + F.col("_shift") + 1).cast("long").alias("line_no"),
                    "text"))


def _field_count(text: Column) -> Column:
    """Number of CSV fields in a line: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(text, r'"(?:[^"]|"")*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def check_lines(lines: DataFrame, fields, header_lines: int = 1) -> DataFrame:
    """Parse numbered text lines (``file``, ``line_no``, ``text``) into text
    columns plus ``_problem`` (NULL for a valid line).  The first
    ``header_lines`` lines of each file are headers and are dropped."""
    st = _text_schema(fields)
    ddl = ", ".join(f"`{f.name}` STRING" for f in st.fields)
    data = lines.filter(F.col("line_no") > header_lines)
    # Taken as a plain column, the parsed line would be merged into every check of every
    # field, and the line parsed again for each.
    parsed = data.select("file", "line_no", "text",
                         F.explode(F.array(F.from_csv(F.col("text"), ddl, LINE_OPTIONS))).alias("_p"))
    flat = parsed.select("file", "line_no", "text",
                         *[_text(f"_p.{f.name}", f.name) for f in st.fields])
    wrong_width = _field_count(F.col("text")) != F.lit(len(st.fields))
    return flat.withColumn("_problem", _problem(fields, wrong_width))


def parse_lines(lines: DataFrame, fields, header_lines: int = 1):
    """Split numbered text lines into (valid typed rows, invalid lines)."""
    checked = check_lines(lines, fields, header_lines)
    valid = checked.filter(F.col("_problem").isNull()).select(*_typed(fields))
    invalid = checked.filter(F.col("_problem").isNotNull()).select(
        "file", "line_no", "text", F.col("_problem").alias("problem"))
    return valid, invalid


def strict_lines(lines: DataFrame, fields, header_lines: int = 1) -> DataFrame:
    """Typed rows of numbered text lines; any invalid line fails the read."""
    checked = check_lines(lines, fields, header_lines)
    return _fail_on_problem(checked, F.concat(F.col("file"), F.lit(":"),
                                              F.col("line_no").cast("string"), F.lit(": "),
                                              F.col("_problem"))).select(*_typed(fields))


def _fail_on_problem(rows: DataFrame, message: Column) -> DataFrame:
    """Filter that raises on a row with a ``_problem``; a filter is never
    pruned, so the check runs whatever the action."""
    guard = F.when(F.col("_problem").isNotNull(),
                   F.raise_error(F.concat(F.lit("invalid CSV line: "), message)))
    return rows.filter(F.coalesce(guard.cast("boolean"), F.lit(True)))


def quarantine_scan(spark: SparkSession, paths, fields):
    """Valid typed rows and quarantined invalid lines of CSV extracts."""
    return parse_lines(numbered_lines(spark, paths), fields)


def quarantine_load(spark: SparkSession, paths, fields, root: str) -> DataFrame:
    """Valid typed rows of CSV extracts.  Under ``root``, the table
    ``quarantine`` gets the invalid lines and ``line_counts`` the number of
    valid and of quarantined lines."""
    valid, invalid = quarantine_scan(spark, paths, fields)
    valid = materialize_table(valid, f"{root}/valid")
    invalid = materialize_table(invalid, f"{root}/quarantine")
    counts = [df.agg(F.count(F.lit(1)).alias("lines")).select(F.lit(kind).alias("kind"), "lines")
              for kind, df in (("valid", valid), ("quarantined", invalid))]
    materialize_table(counts[0].unionByName(counts[1]), f"{root}/line_counts")
    return valid


def field_faults(spark: SparkSession, paths, fields) -> dict:
    """Per declared field of a CSV extract, its empty and its unparsable values
    (``<name>_empty``, ``<name>_bad``), and the lines of a wrong width, all
    counted in one pass."""
    def lines_where(condition):
        return F.count(F.when(condition, 1))

    rows = read_text_rows(spark, paths, fields)
    counts = [lines_where(F.col(_CORRUPT).isNotNull()).alias(_CORRUPT)]
    for f in struct_of(fields).fields:
        raw = F.col(f.name)
        counts.append(lines_where(raw.isNull()).alias(f"{f.name}_empty"))
        counts.append(lines_where(raw.isNotNull() & raw.try_cast(f.dataType).isNull())
                      .alias(f"{f.name}_bad"))
    return rows.agg(*counts).first().asDict()


def load_checked_extracts(spark: SparkSession, extracts, raw_root: str) -> DataFrame:
    """Check ``(paths, schema_file, table)`` extracts field by field, and append
    those without a fault to ``<raw_root>/<table>``.

    An extract passes if every line has all fields, every value parses and no
    required field is empty.  One that fails adds nothing and stops no other.
    Returns one row per declared field.
    """
    report = []
    for paths, schema_file, table in extracts:
        fields = read_fields(spark, schema_file)
        faults = field_faults(spark, paths, fields)
        required = set(required_columns(fields))
        names = [name for name, _, _ in fields]
        passes = not (faults[_CORRUPT] or any(faults[f"{n}_bad"] for n in names)
                      or any(faults[f"{n}_empty"] for n in required))
        if passes:
            append_table(typed_scan(spark, paths, fields), f"{raw_root}/{table}")
        report += [(table, position, name, kind, name in required, faults[f"{name}_empty"],
                    faults[f"{name}_bad"], passes)
                   for position, (name, kind, _) in enumerate(fields, 1)]
    return spark.createDataFrame(
        report, "table_name string, position bigint, column_name string, data_type string, "
                "required boolean, empty_values bigint, bad_values bigint, loaded boolean")


def bronze_load(spark: SparkSession, extracts, raw_root: str) -> DataFrame:
    """Append each ``(paths, table, fields)`` extract to ``<raw_root>/<table>``.

    An invalid line fails that table's load and nothing of it is committed.
    Returns ``(table_name, rows)``: each raw table's row count after the load.
    """
    counts = []
    for paths, table, fields in extracts:
        stored = append_table(typed_scan(spark, paths, fields), f"{raw_root}/{table}")
        counts.append((table, stored.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def bronze_reload(spark: SparkSession, extracts, raw_root: str) -> DataFrame:
    """Replace each raw table by its extract's rows, atomically: the new
    version becomes current only once completely written, so a failed load
    leaves the previous contents in place."""
    counts = []
    for paths, table, fields in extracts:
        stored = VersionedTable(spark, f"{raw_root}/{table}").replace(
            typed_scan(spark, paths, fields))
        counts.append((table, stored.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
