"""File utilities missing from the DataFrame API, for any Hadoop-compatible file system."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendprint.errors import MissingInputError


def join(folder: str, *parts: str) -> str:
    """Append path segments to the path or URI ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern. A literal path matches itself if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def require_path_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist. ``description`` names the input in the message."""
    if not glob_paths(spark, path):
        raise MissingInputError(f"No {description} at {path}")


def read_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a Parquet table, raising ``MissingInputError`` if it does not exist."""
    require_path_exists(spark, path, description)
    return spark.read.parquet(str(path))


def read_common_fields(
    spark: SparkSession, path: str, schema: StructType
) -> StructType:
    """Return the fields of ``schema`` present in every Parquet file of a table. Only file footers are read."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def find_missing_fields(file_uri: str) -> set[str]:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(
            spark._jvm.java.net.URI(file_uri)
        )
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(hadoop_path, hadoop_conf)
        )
        try:
            file_schema = reader.getFileMetaData().getSchema()
            return {
                name for name in schema.names if not file_schema.containsField(name)
            }
        finally:
            reader.close()

    with ThreadPoolExecutor() as pool:
        missing = set().union(
            *pool.map(
                find_missing_fields,
                spark.read.schema(schema).parquet(str(path)).inputFiles(),
            )
        )
    return StructType([field for field in schema if field.name not in missing])


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing output, and read it back."""
    df.write.mode("overwrite").parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
