"""Read folders into DataFrames with one row per file."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators.frames import with_columns, project, union_by_name
from tallyport.operators.joins import skew_safe_join

# By default, a file stream ignores files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_WORKBOOK_READ_OPTIONS = {
    "format": "binaryFile",
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
}
_MODIFIED_AT_UTC = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"


def _to_workbooks(files_df: DataFrame) -> DataFrame:
    file_name = "substring_index(path, '/', -1)"
    return project(
        files_df, file_name=file_name, modified_at=_MODIFIED_AT_UTC, content="content"
    )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the .xlsx files in ``folder`` using the workbook table schema.

    Spark lists zero-byte files but returns no rows for them. They are added back so that they get
    reported as unreadable.
    """
    files_df = _to_workbooks(spark.read.load(folder, **_WORKBOOK_READ_OPTIONS))
    file_name = "url_decode(replace(substring_index(value, '/', -1), '+', '%2B'))"
    listing_df = project(_list_input_files(files_df), file_name=file_name)
    return union_by_name(
        files_df,
        with_columns(
            skew_safe_join(listing_df, files_df, ["file_name"], "anti"), content="X''"
        ),
    )


def _list_input_files(files_df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``files_df`` without copying them from the JVM to Python."""
    spark = files_df.sparkSession
    input_files = files_df._jdf.inputFiles()
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files)
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def stream_workbook_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the .xlsx files that land in ``folder`` using the workbook table schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return _to_workbooks(
        reader.load(folder, schema=_FILE_SCHEMA, **_WORKBOOK_READ_OPTIONS)
    )


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the classification pages in ``<folder>/<country>/``, regardless of file extension."""
    return project(
        spark.read.load(folder, format="binaryFile", recursiveFileLookup=True),
        file_name="path",
        modified_at=_MODIFIED_AT_UTC,
        country="split_part(path, '/', -2)",
        html="coalesce(try_validate_utf8(string(content)), decode(content, 'ISO-8859-1'))",
    )
