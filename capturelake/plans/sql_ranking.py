"""SQL builders for collapses, offsets and limits whose query plans are specialized per call.

A table function has a single body for all calls, but Spark constant-folds the arguments and prunes unused branches and
windows. A call without collapses therefore has no collapse overhead, and one with a small limit is a plain top-k.
Collapses are applied by folding over an array rather than being unrolled, so any number of them is supported.
"""

from collections.abc import Sequence

from capturelake.operators.thinning import collapse_parts, collapse_value

# Largest offset plus limit for which Spark limits each partition before the shuffle.
_TOP_K_DEPTH = 1_000
# Low-order row ID bits ignored at each level of collapse grouping: chunks, then partitions, then all rows.
_GROUP_BITS = (13, 33, 63)


def collapse_sql(
    source: str, columns: Sequence[str], order_by: Sequence[str], collapses: str
) -> str:
    """Build SQL that deduplicates consecutive rows of ``source`` by the ``collapses`` array, which may be null or empty.

    As in :mod:`capturelake.operators.runs`, each group resolves all of its rows except the first input row of each pass.
    Only those rows and the last input row of each pass are forwarded to the next level. A group therefore holds at most
    one chunk, or two rows per pass from each of its subgroups.
    """
    column_list = ", ".join(columns)
    has_collapses = f"size({collapses}) > 0"
    collapse_keys = f"transform(parts, part -> {collapse_value.sql('part')})"
    item = f"struct(place, false AS is_last, 0 AS pass, {collapse_keys} AS texts, struct({column_list}) AS capture)"
    groups = f"""
        SELECT true AS is_open, array({item}) AS items
        FROM (SELECT *, monotonically_increasing_id() AS place,
                     transform({collapses}, entry -> {collapse_parts.sql("entry")}) AS parts
              FROM (SELECT *, spark_partition_id() AS origin FROM {source} WHERE {has_collapses}
                    ORDER BY {_nulls_last(order_by)}, origin))"""
    for bits in _GROUP_BITS:
        aggregated = f"""SELECT is_open, flatten(collect_list(items)) AS items FROM ({groups})
                       GROUP BY is_open, shiftright(get(items, 0).place, if(is_open, {bits}, 0))"""
        collapsed = f"SELECT capturelake_collapse(is_open, items, {bits == _GROUP_BITS[-1]}) AS parts FROM ({aggregated})"
        groups = f"SELECT part.is_open, part.items FROM ({collapsed}) LATERAL VIEW explode(parts) AS part"
    return f"""SELECT capture.* FROM ({groups}) LATERAL VIEW explode(items.capture) AS capture WHERE NOT is_open
               UNION ALL SELECT {column_list} FROM {source} WHERE ({has_collapses}) IS NOT TRUE"""


def collapse_function_sql(capture_schema: str) -> str:
    """Build the CREATE statement for the function that :func:`collapse_sql` calls on each group of ``items``.

    The function runs every pass on an unresolved group and returns the retained rows and the still unresolved rows.
    """

    def state_sql(retained: str, unresolved: str) -> str:
        return f"array(struct(false AS is_open, {retained} AS items), struct(true AS is_open, {unresolved} AS items))"

    sorted_items = (
        "sort_array(state[0].items || filter(items, item -> item.pass = pass))"
    )
    key_changed = "NOT item.texts[pass] <=> line[n - 1].texts[pass]"
    retained_items = f"filter(line, (item, n) -> NOT item.is_last AND if(n = 0, is_final, {key_changed}))"
    boundary_item = "struct(item.place AS place, n = 1 AS is_last, pass AS pass, item.texts AS texts, item.capture AS capture)"
    boundaries = f"transform(slice(line, 1, 1) || slice(line, -1, 1), (item, n) -> {boundary_item})"
    next_state = f"transform(array({sorted_items}), line -> {state_sql(retained_items, f'state[1].items || {boundaries}')})[0]"
    initial_state = state_sql("slice(items, 1, 0)", "slice(items, 1, 0)")
    passes = "sequence(0, size(items[0].texts) - 1)"
    final_state = f"filter(aggregate({passes}, {initial_state}, (state, pass) -> {next_state}), part -> size(part.items) > 0)"
    item_schema = f"place bigint, is_last boolean, pass int, texts array<string>, capture struct<{capture_schema}>"
    return f"""CREATE OR REPLACE TEMPORARY FUNCTION
               capturelake_collapse(is_open boolean, items array<struct<{item_schema}>>, is_final boolean)
               RETURN if(is_open, {final_state}, array(struct(is_open AS is_open, items AS items)))"""


def limit_offset_sql(
    source: str,
    columns: Sequence[str],
    group_by: str,
    order_by: Sequence[str],
    offset: str,
    limit: str,
) -> str:
    """Build SQL that applies an offset and limit of any size per group, with no task processing more than one slice.

    When offset plus limit is small, the first ranking is final. Otherwise it runs per input partition, and the remaining
    rows are numbered within range partitions (slices). The last row number in a slice is the slice's size, so only the
    last rows are shuffled together to compute each slice's starting position, which is then propagated to the rest of
    the slice. A null limit means no limit.
    """
    sort_order = _nulls_last(order_by)
    depth = f"int(least(try_add({offset}, {limit}), {2**31 - 1}))"
    use_top_k = f"{depth} <= {_TOP_K_DEPTH}"
    salted = f"SELECT *, {group_by} AS part, if({use_top_k}, 0, spark_partition_id()) AS salt FROM {source}"
    ranked = f"SELECT *, row_number() OVER (PARTITION BY part, salt ORDER BY {sort_order}) AS near FROM ({salted})"
    candidates = f"SELECT * FROM ({ranked}) WHERE near <= {depth} ORDER BY part, {sort_order}, salt"
    numbered = f"""SELECT *, row_number() OVER in_slice AS place, lead(slice) OVER in_slice IS NULL AS is_last
                   FROM (SELECT *, spark_partition_id() AS slice FROM ({candidates}))
                   WINDOW in_slice AS (PARTITION BY part, slice ORDER BY {sort_order})"""
    slice_offset = "sum(if(is_last, place, NULL)) OVER (PARTITION BY part, if(is_last, -1, slice) ORDER BY slice) - place"
    position = (
        f"if({use_top_k}, near, max(earlier) OVER (PARTITION BY part, slice) + place)"
    )
    with_position = f"SELECT *, {position} - {offset} AS row_no FROM (SELECT *, {slice_offset} AS earlier FROM ({numbered}))"
    return f"SELECT {', '.join(columns)} FROM ({with_position}) WHERE row_no >= 1 AND (row_no > {limit}) IS NOT TRUE"


def _nulls_last(order_by: Sequence[str]) -> str:
    return ", ".join(f"{expr} NULLS LAST" for expr in order_by)
