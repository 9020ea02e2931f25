import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    reference_connected_components,
    sort_rows,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
    write_corpus,
)
from tests.rows import collect_sorted, frame
from tickloom.llm import queries
from tickloom.llm.hamming_trie import (
    _partition_trie,
    join_subtrees,
    link_fingerprints,
    compute_rotation_budgets,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(values: list[int], max_distance: int) -> list[int]:
    fingerprints = np.array(values, np.uint64)
    return reference_connected_components(
        len(values),
        np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ).tolist(),
    )


def generate_fingerprints(
    seed: int, count: int, min_flips: int, bits: int = 64
) -> list[int]:
    """Generate distinct fingerprints, mostly by flipping a few bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, (1 << bits) - 1]
    for _ in range(count):
        base = rng.choice(fingerprints) if rng.random() < 0.8 else rng.getrandbits(bits)
        fingerprints.append(
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(
                    range(bits), rng.randint(min_flips, min_flips + 1)
                )
            )
        )
    return sorted(set(fingerprints))


def to_signed_int64(values: list[int]) -> list[int]:
    return np.array(values, np.uint64).view(np.int64).tolist()


def test_groups_match_brute_force_comparison(spark, tmp_path):
    near_duplicates = [
        f"{generate_text(i % 6, 400)} {generate_text(i, i % 9)}" for i in range(90)
    ]
    rows = make_edge_case_rows(
        [
            *near_duplicates,
            near_duplicates[0].upper(),
            "one",
            "One two three",
            "one\ttwo\nthree",
            "a b " * 40,
            "É",
            "é",
        ]
    )
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = reference_components(fingerprints, 4)
    expected = []
    for row, fingerprint, component in zip(rows, fingerprints, components):
        member_ids = [
            other[0]
            for other, other_component in zip(rows, components)
            if other_component == component and other[0] is not None
        ]
        expected.append((row[0], f"{fingerprint:016x}", min(member_ids, default=None)))
    report_df = queries.simhash_groups(spark, write_corpus(tmp_path, rows))
    assert collect_sorted(
        report_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
    assert len(set(components)) < len(set(fingerprints))


@pytest.mark.parametrize(
    "distance, task_rows", [(4, 60), (4, 10_000), (7, 10_000), (0, 10_000)]
)
def test_trie_components_match_reference_at_any_partition_depth(
    spark, distance, task_rows
):
    fingerprints = generate_fingerprints(distance, 1200, distance)
    index_by_fingerprint = {
        value: i for i, value in enumerate(to_signed_int64(fingerprints))
    }
    edges_df = link_fingerprints(
        frame(spark, "fingerprint BIGINT", zip(index_by_fingerprint)),
        distance,
        task_rows,
    )
    actual = reference_connected_components(
        len(fingerprints),
        (
            (index_by_fingerprint[a], index_by_fingerprint[b])
            for a, b in collect_sorted(edges_df)
        ),
    )
    assert actual == reference_components(fingerprints, distance)


def test_skewed_branch_is_split_to_fit_task_row_limit(spark):
    fingerprints = to_signed_int64(
        generate_fingerprints(1, 400, 30) + generate_fingerprints(2, 400, 20, bits=54)
    )
    members_df = frame(
        spark,
        "fingerprint BIGINT, turn INT, path BIGINT",
        [(value, 0, value) for value in set(fingerprints)],
    )
    task_sizes_df = (
        _partition_trie(members_df, compute_rotation_budgets(4)[1][:1], 150)
        .groupBy("depth", "left", "right")
        .count()
    )
    depths, sizes = zip(*collect_sorted(task_sizes_df, "depth", "count"))
    assert max(sizes) <= 150 and min(depths) == 4 < max(depths)


def test_dense_cluster_is_joined_within_one_task():
    fingerprints = generate_fingerprints(3, 2500, 3, bits=22)
    assert join_subtrees(
        np.array(fingerprints, np.uint64), 4, [2] * 64
    ).tolist() == reference_components(fingerprints, 2)
