"""Search queries that cannot use the index sort order."""

from pyspark.sql import DataFrame, SparkSession

from capturelake.plans import searches
from capturelake.schemas import INDEX_ORDER
from capturelake.session import scratch_location, get_shuffle_partitions
from capturelake.sinks.tables import overwrite_table
from capturelake.sources.datasets import load


def summarized_wildcard_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search captures by wildcard pattern on URL or URL key, using trigram summaries to prune sorted index files."""
    output = scratch_location(spark, "search")
    index_path = f"{output}/index"
    trigrams_path = f"{output}/trigrams"
    partitioned_df = load(spark, data_dir, "history_captures").repartitionByRange(
        get_shuffle_partitions(spark), *INDEX_ORDER
    )
    overwrite_table(partitioned_df.sortWithinPartitions(*INDEX_ORDER), index_path)
    searches.summarize_index(spark, index_path, output)

    def search_field(field: str, pattern: str) -> DataFrame:
        matches_df = searches.search_index(
            spark, index_path, trigrams_path, pattern, f"{output}/{field}", field=field
        )
        return matches_df.selectExpr(f"'{field}' AS field", *INDEX_ORDER)

    return search_field("url", "%forge.example/%").union(
        search_field("urlkey", "%/jobs/%apply")
    )
