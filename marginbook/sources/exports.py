"""Parse JSON Lines deal exports into the tracker schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField

from marginbook.functions.money import amount, amount_sql, or_zero
from marginbook.sources.schemas import TRACKER

OK = "ok"
STATUSES = (OK, "malformed", "bad_id", "bad_date")
VALUE_KINDS = ("number", "text", "other")

_INTEGER = r"\A[+-]?[0-9]+\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_JSON_STRING_TAIL_PATTERN = r'"((?:[^"\\]++|\\.)*+")'
# JSON parsers ignore content after the first value. To detect it, wrap the payload in an array:
# only a single value gives length 1 on its own and length 2 with another value appended.
_IS_SINGLE_JSON_OBJECT = r"""
    payload RLIKE r'\A\s*[{]'
    AND json_array_length('[' || payload || ']') = 1
    AND json_array_length('[' || payload || ',0]') = 2"""


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line, with its ``record_id`` (unique within this read), file and payload."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("record_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("file_path"),
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed tracker columns and add a validation ``status``.

    A line is rejected if it is not exactly one JSON object, or if its id or invoice date is
    invalid, since these determine where a deal is counted. Other invalid fields become null.
    Rejected lines keep their ``payload``.
    """

    def is_invalid_sql(name: str) -> str:
        return f"raw.{name} IS NOT NULL AND {_cast_field_sql(TRACKER[name])} IS NULL"

    return _with_parsed_json(lines).selectExpr(
        "record_id",
        "file_name",
        f"CASE WHEN raw IS NULL THEN 'malformed' WHEN {is_invalid_sql('entity_id')} THEN 'bad_id' "
        f"WHEN {is_invalid_sql('invoice_date')} THEN 'bad_date' ELSE '{OK}' END AS status",
        f"IF(status = '{OK}', NULL, payload) AS payload",
        *(f"{_cast_field_sql(field)} AS {field.name}" for field in TRACKER),
    )


def infer_field_kinds(lines: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``fields`` of each well-formed line.

    Each entry has a top-level key (``field``) and its value's ``kind``: one of :data:`VALUE_KINDS`,
    or null for a JSON null. Duplicate keys use the last value, which is the one that gets loaded.
    """
    # 12 and "12" are identical when parsed as strings, so prefix every JSON string with "s" first.
    prefixed = F.regexp_replace("payload", _JSON_STRING_TAIL_PATTERN, '"s$1')
    entries = F.reverse(F.map_entries(F.from_json(prefixed, "map<string, string>")))
    well_formed = _with_parsed_json(lines).where(F.col("raw").isNotNull())
    fields_sql = """
        transform(
            IF(size(array_distinct(entries.key)) = size(entries), entries,
                filter(entries, (entry, at) -> array_position(entries.key, entry.key) = at + 1)),
            entry -> struct(
                substring(entry.key, 2) AS field,
                CASE WHEN left(entry.value, 1) = 's' THEN 'text'
                    WHEN left(entry.value, 1) IN ('t', 'f', '[', '{') THEN 'other'
                    WHEN entry.value IS NOT NULL THEN 'number' END AS kind))"""
    return well_formed.withColumn("entries", entries).selectExpr(
        "file_name", f"{fields_sql} AS fields"
    )


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Aggregate line counts by status, sales count and revenue for each file."""
    status = F.col("status")
    is_sale = (status == OK) & F.col("invoice_date").isNotNull()
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(F.count_if(status == name).alias(f"{name}_lines") for name in STATUSES),
        F.count_if(is_sale).alias("sold_lines"),
        or_zero(F.sum(F.when(is_sale, amount(parsed, "sale_price")))).alias("revenue"),
    )


def _with_parsed_json(lines: DataFrame) -> DataFrame:
    """Add ``raw``: the tracker fields as strings, or null if the line is not one JSON object."""
    string_schema = ", ".join(f"{name} string" for name in TRACKER.names)
    document = F.from_json(
        "payload",
        f"{string_schema}, unreadable string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unreadable"},
    )
    is_well_formed = f"doc.unreadable IS NULL AND {_IS_SINGLE_JSON_OBJECT}"
    return lines.withColumn("doc", document).selectExpr(
        "record_id", "file_name", "payload", f"IF({is_well_formed}, doc, NULL) AS raw"
    )


def _cast_field_sql(field: StructField) -> str:
    raw_col = f"raw.{field.name}"
    match field.dataType:
        case DoubleType():
            return f"double({amount_sql(raw_col, 'string')})"
        case LongType():
            return f"IF({raw_col} RLIKE r'{_INTEGER}', try_cast({raw_col} AS bigint), NULL)"
        case DateType():
            return f"IF({raw_col} RLIKE r'{_DATE}', try_cast({raw_col} AS date), NULL)"
    return raw_col
