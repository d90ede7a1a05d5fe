"""Read stored tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from capturelake import schemas, storage
from capturelake.sinks.tables import Table

# Below this range, repartitioning is not worth the shuffle; above it, Spark's input splits already use all cores.
_REPARTITION_BYTES_PER_CORE = range(256 * 1024, 16 * 1024 * 1024)


def open_crawl_index_table(
    spark: SparkSession, location: str, *extra_columns: str
) -> Table:
    """Open a crawl index in this library's layout: partitioned by ``crawl_id``, with a ``urlkey`` column."""
    schema = ", ".join([schemas.CRAWL_INDEX_SCHEMA, "urlkey string", *extra_columns])
    return Table(spark, location, schema, partition="crawl_id")


def get_table_location(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def get_table_locations(data_dir: str, *table_names: str) -> list[str]:
    """Return the paths of the given tables in a data directory."""
    return [get_table_location(data_dir, table_name) for table_name in table_names]


def read_table(spark: SparkSession, location: str, schema_name: str) -> DataFrame:
    """Read plain Parquet or a versioned table using a schema from :data:`schemas.TABLE_SCHEMAS`.

    Crawl indexes partitioned by crawl also store ``urlkey``, so URL patterns are pushed down to their scans too.
    """
    table = Table(spark, location, schemas.TABLE_SCHEMAS[schema_name])
    if not table.was_started():
        return spark.read.schema(schemas.TABLE_SCHEMAS[schema_name]).parquet(location)
    return (
        open_crawl_index_table(spark, location).read()
        if table.is_divided_by("crawl_id")
        else table.read()
    )


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_table(spark, get_table_location(data_dir, table_name), table_name)


def repartition_small_input(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition an input of a few small files so that expensive per-row work runs on all cores."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(files) < num_cores
        and sum(storage.file_size(spark, file) for file in files) // num_cores
        in _REPARTITION_BYTES_PER_CORE
    ):
        return df.repartition(num_cores, partition_column)
    return df
