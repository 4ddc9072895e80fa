"""Schema evolution for folders of Parquet files with differing columns.

By default, Spark infers the schema from a single file, so results can depend on which file name
sorts first. This module merges the schemas of all files:

- A column that is missing from a file is null for that file's rows.
- Declared columns are matched case-insensitively.
- A column with conflicting types is cast to its declared type, or to string if it is undeclared.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType, StructField

from marginbook.functions.literals import literal_dataframe
from marginbook.functions.money import amount_sql
from marginbook.functions.names import quote_identifier
from marginbook.sources import files

#: Column that identifies a row's source file and the version of that file.
FILE_STAMP = "_file_stamp"

_MAX_CONCURRENT_FOOTER_READS = 32
_FILE_SCHEMA_REPORT_DDL = (
    "first_file string, n_files long, absent array<string>, retyped array<string>, "
    "unknown array<string>"
)


def read_parquet(
    spark: SparkSession,
    path: str,
    declared_schema: Iterable[StructField] = (),
    options: Mapping[str, str] | None = None,
    stamped: bool = False,
) -> DataFrame:
    """Read a Parquet file or folder, returning only the columns present in at least one file.

    If ``stamped`` is true, also add :data:`FILE_STAMP`, a hash of the source file's path, size and
    modification time. Filtering on it prunes the files that do not match.
    """
    types = {field.name: field.dataType for field in declared_schema}
    options = dict(options or {})
    try:
        dfs = [spark.read.options(**options).parquet(path, mergeSchema=True)]
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        dfs = _read_path_by_schema(spark, path, options)
    if stamped:
        dfs = [df.withColumn(FILE_STAMP, _hash_file_metadata(df)) for df in dfs]
    dfs = [_with_declared_names(df, types) for df in dfs]
    if len(dfs) > 1:
        dfs = _with_common_types(dfs, types)
    return _union_by_name(dfs)


def read_with_declared_schema(
    spark: SparkSession,
    folder: str,
    paths: Iterable[str],
    declared_schema: Iterable[StructField],
) -> DataFrame:
    """Read one or more files in a folder, keeping the declared columns present in any of them.

    Every column is cast to its declared type, so values do not depend on which files are read
    together.
    """
    types = {field.name: field.dataType for field in declared_schema}

    def conform_to_schema(df: DataFrame) -> DataFrame:
        df = _with_declared_names(df, types)
        known_fields = [field for field in df.schema if field.name in types]
        mismatched = (
            field for field in known_fields if field.dataType != types[field.name]
        )
        casts = {
            field.name: _cast_column(field, types[field.name]) for field in mismatched
        }
        return df.select(*(field.name for field in known_fields)).withColumns(casts)

    return _union_by_name(
        map(
            conform_to_schema,
            _read_files_by_schema(spark, sorted(paths), {"basePath": folder}),
        )
    )


def describe_file_schemas(
    spark: SparkSession, path: str, declared_schema: Iterable[StructField]
) -> DataFrame:
    """Report the schema drift that :func:`read_parquet` handles, one row per distinct file schema.

    Each row lists the declared columns that are missing, those stored with a different type, and
    any undeclared columns.
    """
    types = {field.name: field.dataType for field in declared_schema}
    records = []
    for df in _read_path_by_schema(spark, path, {}):
        file_types, paths = (
            dict(_with_declared_names(df, types).dtypes),
            df.inputFiles(),
        )
        common_cols = [name for name in types if name in file_types]
        mismatched = [
            name
            for name in common_cols
            if file_types[name] != types[name].simpleString()
        ]
        records.append(
            {
                "first_file": unquote(min(paths)),
                "n_files": len(paths),
                "absent": [name for name in types if name not in file_types],
                "retyped": [f"{name} {file_types[name]}" for name in mismatched],
                "unknown": [name for name in file_types if name not in types],
            }
        )
    return literal_dataframe(spark, records, _FILE_SCHEMA_REPORT_DDL)


def _read_path_by_schema(
    spark: SparkSession, path: str, options: dict[str, str]
) -> list[DataFrame]:
    paths = sorted(
        map(unquote, spark.read.options(**options).parquet(path).inputFiles())
    )
    if files.is_folder(spark, path):
        options = {"basePath": path, **options}
    return _read_files_by_schema(spark, paths, options)


def _read_files_by_schema(
    spark: SparkSession, paths: list[str], options: dict[str, str]
) -> list[DataFrame]:
    """Group files by schema and return one DataFrame per group. Only the footers are read."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    parquet = spark._jvm.org.apache.parquet
    read_footer = parquet.hadoop.ParquetFileReader.readFooter
    skip_row_groups = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS

    def read_schema(path: str) -> str:
        footer = read_footer(hadoop_conf, files.locate(spark, path)[1], skip_row_groups)
        return footer.getFileMetaData().getSchema().toString()

    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        for path, schema in zip(paths, pool.map(read_schema, paths), strict=True):
            paths_by_schema[schema].append(re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path))
    return [
        spark.read.options(**options).parquet(*group)
        for group in paths_by_schema.values()
    ]


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _hash_file_metadata(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )


def _with_declared_names(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    names = [name.lower() if name.lower() in types else name for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def _with_common_types(
    dfs: list[DataFrame], types: Mapping[str, DataType]
) -> list[DataFrame]:
    seen_types = defaultdict(set)
    for df in dfs:
        for name, dtype in df.dtypes:
            seen_types[name.lower()].add(dtype)

    def build_casts(df: DataFrame) -> dict[str, Column]:
        conflicting = (
            field for field in df.schema if len(seen_types[field.name.lower()]) > 1
        )
        targets = (
            (field, types.get(field.name, StringType())) for field in conflicting
        )
        return {
            field.name: _cast_column(field, dtype)
            for field, dtype in targets
            if field.dataType != dtype
        }

    return [df.withColumns(build_casts(df)) for df in dfs]


def _cast_column(field: StructField, target_type: DataType) -> Column:
    """Cast a column. Unparseable amounts become NaN; any other invalid value fails the job.

    Casting an invalid id or date to null would silently misattribute a sale or drop it from the
    statement.
    """
    value = F.col(quote_identifier(field.name))
    if isinstance(target_type, StringType):
        return value.cast(target_type)
    if isinstance(target_type, DoubleType) and isinstance(field.dataType, StringType):
        number = F.expr(amount_sql(quote_identifier(field.name), "string")).cast(
            target_type
        )
        return F.when(value.isNotNull(), F.coalesce(number, F.lit(float("nan"))))
    # All-null columns are often stored as integers, but numbers cannot be cast to dates.
    is_incompatible = isinstance(field.dataType, NumericType) and not isinstance(
        target_type, NumericType
    )
    converted = (F.lit(None) if is_incompatible else value).try_cast(target_type)
    text = value.cast("string")
    error_message = F.concat(
        F.lit(f"{field.name} is not a {target_type.simpleString()}: "), text
    )
    return F.when(
        F.trim(text) != "", F.coalesce(converted, F.raise_error(error_message))
    )
