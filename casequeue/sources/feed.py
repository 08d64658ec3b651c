"""Landing CSV files: header mapping, validation, row ids and typed rows.

Delivery files differ in header case, blanks, column order, a leading
byte-order mark, missing and extra columns.  Each file is therefore parsed
against its own header: lines are split at commas outside double quotes
with a regular expression, the header's normalised names locate each
column, and the checks and casts are plain Spark expressions.  Parsing is a
narrow per-line transformation plus one join of each line with its file's
header row, so files are parsed in parallel however many arrive.

Lines come either from a table of ``(file_name, line_no, line)`` rows or
from the text files themselves (:func:`read_landing_lines`), which recovers
each line's number inside its file from the file splits Spark reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casequeue import schemas
from casequeue.operators.positions import positions

# Values that stand for a missing field, exactly as written.
MISSING_TOKENS = ("", "NaN", "NA", "null")

# A comma that is followed by an even number of double quotes up to the end of
# the line lies outside any quoted field.  Possessive quantifiers keep the
# look-ahead linear on long lines and on lines with an odd number of quotes.
FIELD_SEPARATOR = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'

STEP_PATTERN = r"^[0-9]+$"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

NUMBER_COLUMNS = ("amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest")
FLAG_COLUMNS = ("isfraud", "isflaggedfraud")
TEXT_COLUMNS = ("type", "nameorig", "namedest", "channel")

FIELD_COUNT, BAD_STEP, BAD_NUMBER = "FIELD_COUNT", "BAD_STEP", "BAD_NUMBER"


def normalize_name(c: Column) -> Column:
    """A header name without a leading byte-order mark or surrounding blanks, lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), r"^\s+|\s+$", ""))


def header_normalization(lines: DataFrame) -> DataFrame:
    """Each header field of each file, as written and as the column name it maps to."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.split("line", ",", -1).alias("_fields"))
    return headers.select("file_name", F.posexplode("_fields").alias("_pos", "raw_name")).select(
        "file_name",
        (F.col("_pos") + 1).cast("long").alias("position"),
        "raw_name",
        normalize_name(F.col("raw_name")).alias("column_name"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines below the header that are not empty."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def feed_row_ids(lines: DataFrame, first_id: int = 1) -> DataFrame:
    """Row id of every data line: its position in the delivery, by file name then line number.

    Ids start at ``first_id``, so a delivery that continues an earlier one
    carries on its numbering.  Computed by :func:`positions`, so the
    numbering is spread over many tasks and does not depend on how the files
    were split for reading.
    """
    d = data_lines(lines).select("file_name", "line_no")
    ranked = positions(d, [F.col("file_name").asc(), F.col("line_no").asc()], name="_pos")
    return ranked.select("file_name", "line_no", (F.col("_pos") + (first_id - 1)).cast("long").alias("tx_rowid"))


def _split_fields(line: Column) -> Column:
    """The line's fields, split at commas outside double quotes, quotes removed."""
    return F.transform(
        F.split(line, FIELD_SEPARATOR, -1),
        lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
            F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def _sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_MISSING_SQL = ", ".join(_sql_str(t) for t in MISSING_TOKENS)


def _field_sql(name: str) -> str:
    """SQL for the raw text of column ``name`` on a line: NULL if its file lacks the column or the value is missing."""
    pos = f"CAST(array_position(_names, {_sql_str(name)}) AS INT)"
    raw = f"(CASE WHEN {pos} > 0 THEN try_element_at(_fields, {pos}) END)"
    return f"(CASE WHEN {raw} NOT IN ({_MISSING_SQL}) THEN {raw} END)"


def _fails(field_sql: str, pattern: str, whole: bool = False) -> str:
    """SQL for a present value not written as ``pattern`` or, for a ``whole`` number, too large for its column."""
    bad = f"NOT ({field_sql} RLIKE {_sql_str(pattern)})"
    if whole:
        bad += f" OR ({field_sql} IS NOT NULL AND try_cast(try_cast({field_sql} AS DOUBLE) AS BIGINT) IS NULL)"
    return f"coalesce({bad}, false)"


def parse_lines(lines: DataFrame, first_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Every data line with its row id, its fields by column name, and the first failed check (or NULL).

    Output columns: ``file_name``, ``line_no``, ``line``, ``tx_rowid``
    (NULL unless ``with_ids``), ``reason`` and one raw text column per known
    payment column.  The field lookups and checks are SQL expressions.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"),
        F.transform(F.split("line", ",", -1), normalize_name).alias("_names"),
    )
    if with_ids:
        body = data_lines(lines).join(feed_row_ids(lines, first_id), ["file_name", "line_no"], "inner")
    else:
        body = data_lines(lines).withColumn("tx_rowid", F.lit(None).cast("long"))
    # Split before the header join, so that checks pushed into the join read
    # the split fields instead of splitting the line again.
    body = body.withColumn("_fields", _split_fields(F.col("line")))
    parsed = body.join(headers, F.col("file_name") == F.col("_hfile"), "inner")
    raw = {c: _field_sql(c) for c in ("step",) + NUMBER_COLUMNS + FLAG_COLUMNS + TEXT_COLUMNS}
    bad_number = " OR ".join(_fails(raw[c], NUMBER_PATTERN, c in FLAG_COLUMNS) for c in NUMBER_COLUMNS + FLAG_COLUMNS)
    reason = (
        f"CASE WHEN size(_fields) <> size(_names) THEN {_sql_str(FIELD_COUNT)} "
        f"WHEN {_fails(raw['step'], STEP_PATTERN, whole=True)} THEN {_sql_str(BAD_STEP)} "
        f"WHEN {bad_number} THEN {_sql_str(BAD_NUMBER)} END"
    )
    return parsed.selectExpr(
        "file_name", "line_no", "line", "tx_rowid", f"{reason} AS reason",
        *[f"{v} AS _raw_{k}" for k, v in raw.items()],
    )


def typed_rows(parsed: DataFrame, *extra: str) -> DataFrame:
    """Valid parsed lines as typed transaction rows, followed by the ``extra`` columns of ``parsed``."""
    ok = parsed.where(F.col("reason").isNull())
    cols = {
        "tx_rowid": F.col("tx_rowid"),
        "step": F.col("_raw_step").try_cast("long"),
        **{c: F.col(f"_raw_{c}").cast("double") for c in NUMBER_COLUMNS},
        **{c: F.col(f"_raw_{c}").cast("double").cast("long") for c in FLAG_COLUMNS},
        **{c: F.col(f"_raw_{c}") for c in TEXT_COLUMNS},
    }
    return ok.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in schemas.FEED_TRANSACTIONS.fields], *extra)


def feed_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines the load rejects, with the first failed check."""
    return parse_lines(lines, with_ids=False).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def load_lines(lines: DataFrame) -> DataFrame:
    """Typed transaction rows of the valid data lines, with their row ids."""
    return typed_rows(parse_lines(lines))


def landing_text(spark: SparkSession, folder: str, stream: bool = False, files_per_batch: int = 1) -> DataFrame:
    """The raw lines of all files under ``folder``, with each line's file and split start.

    Files are read whatever their suffix, except those that Spark takes for
    unfinished or hidden: names that start with ``_`` or ``.``.  A file is
    named by its path below ``folder``.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    base = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    # The scan reports addresses: plus signs stand for themselves, other special characters are encoded.
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    whole_path = F.regexp_replace(address, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch) if stream else spark.read
    return (
        reader.option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.col("value").alias("line"),
            F.substr(whole_path, F.lit(len(base.rstrip("/")) + 2)).alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` rows from raw landing lines of a batch scan.

    The scan numbers the lines of each file split in read order, and
    :func:`positions` orders the splits of a file by their start offset.
    """
    raw = raw.withColumn("_seq", F.monotonically_increasing_id())
    numbered = positions(raw, [F.col("_block").asc(), F.col("_seq").asc()], group_by=["file_name"], name="line_no")
    return numbered.select("file_name", "line_no", "line")


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the files under ``folder`` as ``(file_name, line_no, line)`` rows; raises if it is missing."""
    return number_lines(landing_text(spark, folder))
