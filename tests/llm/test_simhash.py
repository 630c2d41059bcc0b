"""Test SimHash grouping and pigeonring linking against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flowlake.llm import queries
from flowlake.llm.pigeonring import Ring, find_close_pairs, link_fingerprints
from flowlake.llm.simhash import simhash_groups
from flowlake.operators.frames import create_small_df
from tests.llm.texts import collect_sorted_by_id, make_corpus, words


def plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(texts):
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_components(fingerprints, close_pairs)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


def test_sample_groups_match_brute_force(spark, sample, sample_texts):
    assert collect_sorted_by_id(
        queries.near_duplicate_groups(spark, sample)
    ) == brute_force_groups(sample_texts)


def test_sliding_window_texts_are_grouped_transitively(spark):
    tokens = words(0, 1500)
    starts = [*range(150), *range(350, 500)]
    texts = [
        " ".join(tokens[start : start + 1000])
        for start in random.Random(0).sample(starts, 300)
    ]
    _, fingerprints, groups = zip(*brute_force_groups(dict(enumerate(texts))))
    assert 1 < len(set(groups)) < len(set(fingerprints)) / 5
    assert (
        tuple(
            row.component_id
            for row in collect_sorted_by_id(simhash_groups(make_corpus(spark, texts)))
        )
        == groups
    )


def test_simhash_handles_short_texts_ties_and_non_ascii(spark):
    texts = [
        " \n",
        None,
        "One",
        "oNE\v",
        "É x",
        "é x",
        "a b c d",
        "a\xa0b c",
        "x y z " * 9000,
    ]
    rows = collect_sorted_by_id(simhash_groups(make_corpus(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == list(map(plain_simhash, texts))
    assert [row.component_id for row in rows] == [0, 0, 2, 2, 4, 5, 6, 7, 8]


@pytest.mark.parametrize(
    ("max_bits", "bucket_limit"), [(0, 9), (2, 2048), (2, 8), (4, 2048)]
)
def test_linked_components_match_brute_force(spark, max_bits, bucket_limit):
    rng = random.Random(max_bits)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = {
        *centres,
        *(flip_bits(centre, max_bits + rng.randrange(2)) for centre in centres),
    }
    fingerprints |= {flip_bits(centres[0], rng.randrange(3, 6)) for _ in range(400)}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_bits
    ]

    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = create_small_df(
        spark, zip(signed_fingerprints), "fingerprint long"
    )
    links = link_fingerprints(fingerprints_df, max_bits, bucket_limit).collect()
    unsigned_links = [(a % 2**64, b % 2**64) for a, b in links]
    assert reference_components(fingerprints, unsigned_links) == reference_components(
        fingerprints, close_pairs
    )


def test_chain_over_threshold_prunes_candidate_before_verification():
    in_third_segment = 0b11 << 30
    in_third_and_fifth = 1 << 32 | 1 << 60
    fingerprints = np.array([0, in_third_segment, in_third_and_fifth], np.uint64)
    assert find_close_pairs(
        fingerprints, fingerprints, np.full(3, 3), Ring(64, 2)
    ).T.tolist() == [[0, 2]]


def test_dense_cluster_produces_few_links_per_fingerprint(spark):
    links = link_fingerprints(spark.range(2**11).toDF("fingerprint"), 2).collect()
    assert (
        set(reference_components(range(2**11), links).values()) == {0}
        and len(links) < 5 * 2**11
    )
