import random
import re
from itertools import combinations

import pytest
import xxhash

from ratingsflow.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_blocking_masks,
)
from tests.comparison import assert_rows, collect_rows
from tests.llm.brute_force import ascii_lower, min_reachable_ids
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    fingerprint = int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(bit_strings)))
            for column in zip(*bit_strings)
        ),
        2,
    )
    return fingerprint - (fingerprint >> 63 << 64)


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text(2, 300)
    variants = [
        (doc_id, f"{base_text} {generate_text(doc_id, doc_id % 9)}".upper())
        for doc_id in range(40, 10, -1)
    ]
    return [
        (1, "one"),
        (2, "ONE  two"),
        (3, "one\ttwo"),
        (4, generate_text(4, 50)),
        *variants,
        *make_edge_case_rows(100),
        (None, base_text),
    ]


def test_groups_match_brute_force(spark, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    canonical_ids = min_reachable_ids(
        fingerprints,
        [doc_id for doc_id, _ in rows],
        find_pairs_within_radius(fingerprints, 3),
    )
    assert len(find_pairs_within_radius(fingerprints, 3)) > 20
    expected = [
        (doc_id, fingerprint, canonical_id)
        for (doc_id, _), fingerprint, canonical_id in zip(
            rows, fingerprints, canonical_ids
        )
    ]
    assert_rows(find_near_duplicate_groups(make_corpus(spark, rows)), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    docs = make_corpus(spark, rows)
    fingerprints = [reference_simhash(text) for _, text in rows]
    group_ids = min_reachable_ids(
        fingerprints, fingerprints, find_pairs_within_radius(fingerprints, 3)
    )
    canonical_id_by_group = dict(
        zip(group_ids, min_reachable_ids(group_ids, [doc_id for doc_id, _ in rows], []))
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "row"),
        [(doc_id, "row") for doc_id in canonical_id_by_group.values()],
    )


@pytest.mark.parametrize("radius", [1, 3])
def test_small_shards_and_split_tiles_preserve_connected_components(spark, radius):
    rng, fingerprints = random.Random(radius), {0, 1, -1, -2}
    for centre in (rng.randrange(-(2**63), 2**63) for _ in range(120)):
        fingerprints.update(
            centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(4)))
            for _ in range(5)
        )
    fingerprints = sorted(fingerprints)
    edges_df = find_hamming_links(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "node bigint"
        ),
        radius,
        100,
        16,
    )
    expected = min_reachable_ids(
        fingerprints, fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
    assert (
        min_reachable_ids(fingerprints, fingerprints, collect_rows(edges_df))
        == expected
    )


@pytest.mark.parametrize("shards", [1, 2**20, 2**30])
def test_any_three_bits_are_excluded_by_some_blocking_mask(shards):
    masks = [mask & UINT64_MASK for mask in build_blocking_masks(3, shards)]
    assert all(2 ** mask.bit_count() >= shards for mask in masks)
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations([1 << bit for bit in range(64)], 3)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []
