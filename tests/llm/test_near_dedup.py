"""Test SimHash and connected components against brute force, and Golay keys against all errors of up to three bits."""

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from capturelake.llm import queries
from capturelake.llm.golay import GolayHasher
from capturelake.llm.near_dedup import drop_near_duplicates, link_fingerprints, simhash
from tests.llm.corpora import (
    documents,
    get_lowercase_words,
    evaluate_on_texts,
    generate_prose,
    stored,
)
from tests.support.rows import assert_same_rows, create_df


def compute_reference_simhash(text: str | None) -> int:
    words = get_lowercase_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def compute_reference_components(
    fingerprints: Iterable[int], max_distance: int = 3
) -> dict[int, set[int]]:
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_components_match_brute_force(spark, corpus_dir, sample_dir):
    rows = [
        (row["doc_id"], compute_reference_simhash(row["text"]))
        for row in stored(corpus_dir)
    ]
    components = compute_reference_components(fingerprint for _, fingerprint in rows)

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    assert corpus_dir == sample_dir or max(map(len, components.values())) > 1
    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    ]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    assert evaluate_on_texts(
        spark, simhash("text") == xxhash64(lit("a É")), ["\tA \n É "]
    ) == [True]


def test_each_golay_word_decodes_to_a_codeword_within_three_bits():
    words = np.arange(2**23).reshape(-1, 2**16)
    hasher = GolayHasher()
    indices = np.concatenate([hasher.decode(block) for block in words])
    assert set(np.bincount(indices)) == {2048}
    assert np.bitwise_count(np.flatnonzero(indices == 0)).max() == 3


def test_fingerprints_within_hamming_distance_three_share_a_key():
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    error_masks = np.array(patterns, np.uint64).view(np.int64)
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, len(error_masks))
    hasher = GolayHasher()
    indexed_keys = [
        keys << 16 | indices
        for keys, indices in map(
            hasher.keys, (fingerprints, fingerprints ^ error_masks)
        )
    ]
    assert len(
        np.unique(np.intersect1d(*indexed_keys, assume_unique=True) & 0xFFFF)
    ) == len(error_masks)
    assert len(indexed_keys[0]) < 55 * len(error_masks)


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 16), (1, 1024)])
def test_dense_cluster_and_long_chain_components_match_brute_force(
    spark, cluster_like, configure, distance, tile_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = np.random.default_rng(1)

    def generate_masks(count: int, num_flips: int) -> np.ndarray:
        return np.bitwise_xor.reduce(
            np.int64(1) << rng.integers(0, 64, (count, num_flips)), axis=1
        )

    fingerprints = np.concatenate(
        [
            generate_masks(700, 4) ^ 0x5A5A,
            np.bitwise_xor.accumulate(generate_masks(60, 3)) ^ -77,
        ]
    ).tolist()
    fingerprints += [value ^ 1 for value in fingerprints[:5]] * 2
    components = compute_reference_components(fingerprints, distance)
    linked_df = link_fingerprints(
        create_df(spark, zip([*fingerprints, None]), "fingerprint bigint"),
        distance,
        tile_size,
    )
    assert_same_rows(
        linked_df,
        [
            (value, min(members))
            for value, members in components.items()
            if len(members) > 1
        ],
    )


def test_keeps_one_row_per_cluster(spark):
    base = generate_prose("base", 3000)
    other = generate_prose("other")
    rows = [
        (5, base),
        (2, base + " end"),
        (2, base + " end"),
        (None, base),
        (None, other),
        (5, None),
        (8, " "),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(deduped_df, [(2, base + " end"), (None, other), (5, None)])


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 3 bits"):
        link_fingerprints(create_df(spark, [], "fingerprint bigint"), max_distance=4)
