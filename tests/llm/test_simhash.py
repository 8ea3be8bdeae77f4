"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from meterlake.llm import gray_index
from meterlake.llm.queries import near_duplicates
from meterlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    find_connected_components,
    tokenize_lowercase,
    prose,
    collect_records,
    read_sample_rows,
    table,
    with_clashing_columns,
)


def reference_simhash(text):
    words = tokenize_lowercase(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in bit_columns),
        2,
    )


def find_near_pairs(fingerprints, max_distance):
    def is_within_distance(left, right):
        return (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance

    return [pair for pair in combinations(fingerprints, 2) if is_within_distance(*pair)]


def compute_expected_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = find_connected_components(
        fingerprints, find_near_pairs(fingerprints, 3)
    )
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(3, 1000), (3, 7), (6, 50), (0, 50)]
)
def test_index_components_match_brute_force(spark, monkeypatch, distance, block_rows):
    monkeypatch.setattr(gray_index, "_SHARD_ROWS", 100)
    monkeypatch.setattr(gray_index, "_FRONTIER_ROWS", 500)
    rng, values = random.Random(distance), {0, 2**63, 2**64 - 1}
    # Generate random walks with steps at or just above the Hamming threshold, plus a dense cluster.
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
            values.add(value := value ^ sum(1 << bit for bit in flipped_bits))
    values |= {sum(1 << bit for bit in rng.sample(range(24), 5)) for _ in range(300)}
    signed_values = {value - 2**63: value - 2**63 for value in values}
    fingerprints_df = table(spark, zip(signed_values), "fingerprint long")
    edges = gray_index.link_fingerprints(
        fingerprints_df, distance, block_rows=block_rows
    ).collect()
    assert find_connected_components(signed_values, edges) == find_connected_components(
        signed_values, find_near_pairs(signed_values, distance)
    )


def test_groups_edge_case_texts_exact_duplicates_and_near_duplicates(spark):
    long_text = prose(1, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two  words",
        "a b c d",
        long_text,
        long_text + " more",
        *[prose(2)] * 40,
    ]
    actual = near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, texts))
    ).collect()
    assert sorted(map(tuple, actual)) == compute_expected_groups(dict(enumerate(texts)))
    assert len({row.component_id for row in actual}) == 9


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [(5, "a"), (5, "a"), (5, "A"), (None, "a"), (9, "a"), (5, "b")]
    rows += [(None, "c"), (None, "c"), (8, None), (7, "")]
    docs_df = with_clashing_columns(table(spark, rows, "doc_id long, text string"))
    deduplicated = collect_records(drop_near_duplicates(docs_df))
    assert sorted((row["text"].lower(), row["doc_id"]) for row in deduplicated) == [
        ("", 7),
        ("a", 5),
        ("b", 5),
        ("c", None),
    ]
    assert_clashing_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert collect_records(near_duplicate_groups(make_documents_df(spark, []))) == []


def test_groups_match_reference_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    actual = near_duplicates(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == compute_expected_groups(texts)
