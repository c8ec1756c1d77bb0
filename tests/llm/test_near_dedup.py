import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, prose, tokenize_words
from tests.support import frame, rows
from tickerloom.llm import near_dedup, queries
from tickerloom.llm.components import MEMBERSHIP_SCHEMA, merge_components
from tickerloom.llm.minhash import (
    FALSE_NEGATIVE_RATE,
    SimilarityConfig,
    Signatures,
    compute_sketches,
)
from tickerloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tickerloom.llm.prefixes import build_prefix_groups

TRIGRAM_SIMILARITY = SimilarityConfig(3, 85)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(records, config: SimilarityConfig) -> list[tuple]:
    sets = [
        (doc_id, shingles(text, config.shingle_words)) for doc_id, text, *_ in records
    ]
    roots = {doc_id: doc_id for doc_id, _ in sets}
    for (a, set_a), (b, set_b) in combinations(
        [s for s in sets if s[1] and s[0] is not None], 2
    ):
        overlap = len(set_a & set_b) if roots[a] != roots[b] else 0
        if 100 * overlap >= config.percent * (len(set_a) + len(set_b) - overlap):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return rows(
        (n, len(shingle_set), roots[n], roots[n] == n) for n, shingle_set in sets
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_word_sequence(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


def make_templated_page(seed: int) -> str:
    """Generate a 300-word page from a template with 12 slots, each taking one of 50 values."""
    words = make_word_sequence(0, 300).split()
    rng = random.Random(seed)
    for slot in range(12):
        words[10 + 24 * slot] = f"slot{slot}value{rng.randrange(50)}"
    return " ".join(words)


def test_query_matches_brute_force(spark, small_dir):
    records = rows(queries.read(spark, small_dir, "documents"))
    assert rows(queries.near_duplicates(spark, small_dir)) == brute_force(
        records, TRIGRAM_SIMILARITY
    )


@pytest.mark.parametrize(
    "likeness", [TRIGRAM_SIMILARITY, SimilarityConfig()], ids=["3 words", "5 words"]
)
def test_finds_all_matches_in_large_cluster_split_across_tiles(spark, likeness):
    texts = [apply_random_edits(prose(0, 150), n, n % 8) for n in range(240)] + [
        prose(n) for n in range(60)
    ]
    texts += [make_word_sequence(6 * n, 100) for n in range(40)]
    random.Random(0).shuffle(texts)
    actual = find_near_duplicates(
        documents(spark, texts), likeness, block_shingles=8000
    )
    expected = brute_force(enumerate(texts), likeness)
    assert rows(actual) == expected and 80 < sum(row[3] for row in expected) < 220


def test_prunes_templated_pages_before_pairwise_comparison(spark, monkeypatch):
    texts = [f"{prose(0, 160)} {make_word_sequence(100 * n, 30)}" for n in range(300)]
    texts += [apply_random_edits(texts[n], n, 1) for n in range(10)]
    candidate_ids = []
    real_completing_tiles = near_dedup._completing_tiles

    def record_candidates(members, block_shingles: int):
        candidate_ids.extend(rows(members.select("doc_id").distinct()))
        return real_completing_tiles(members, block_shingles)

    monkeypatch.setattr(near_dedup, "_completing_tiles", record_candidates)
    actual = find_near_duplicates(
        documents(spark, texts), TRIGRAM_SIMILARITY, block_shingles=8000
    )
    assert rows(actual) == brute_force(enumerate(texts), TRIGRAM_SIMILARITY)
    assert 0 < len(candidate_ids) <= 20


def test_tile_assignments_scale_linearly_with_repeated_template_values(
    spark, monkeypatch
):
    assignment_counts = []
    real_completing_tiles = near_dedup._completing_tiles

    def record_assignment_count(members, block_shingles: int):
        assignments_df = real_completing_tiles(members, block_shingles)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(near_dedup, "_completing_tiles", record_assignment_count)
    for n_pages in (500, 1000):
        texts = [make_templated_page(n) for n in range(n_pages)]
        actual = rows(
            find_near_duplicates(
                documents(spark, texts), TRIGRAM_SIMILARITY, block_shingles=25_000
            )
        )
    assert actual == brute_force(enumerate(texts), TRIGRAM_SIMILARITY)
    assert sum(not is_kept for *_, is_kept in actual) > 20
    assert assignment_counts[1] <= min(2.5 * assignment_counts[0], 10 * n_pages)


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(1, 50), TRIGRAM_SIMILARITY], ids=["1 word", "3 words"]
)
def test_similar_texts_share_prefix_group_regardless_of_length(spark, likeness):
    rng = random.Random(1)
    texts = {
        rng.getrandbits(63): apply_random_edits(
            make_word_sequence(rng.randrange(9), rng.randint(1, 70)), n, n % 2
        )
        for n in range(200)
    }
    sets = {
        doc_id: shingles(text, likeness.shingle_words) for doc_id, text in texts.items()
    }
    sizes = frame(
        spark, "owner long, n_shingles long", [(n, len(s)) for n, s in sets.items()]
    )
    groups = build_prefix_groups(
        sizes, frame(spark, "owner long, text string", texts.items()), likeness
    )
    probe_prefixes, index_prefixes = (
        {doc_id: set() for doc_id in sets} for _ in range(2)
    )
    for doc_id, _, shingle, can_be_smaller in rows(groups):
        probe_prefixes[doc_id].add(shingle)
        index_prefixes[doc_id].update([shingle] * can_be_smaller)
    matches = [
        (a, b)
        for a, b in combinations(sorted(sets, key=lambda doc_id: len(sets[doc_id])), 2)
        if 100 * len(sets[a] & sets[b]) >= likeness.percent * len(sets[a] | sets[b])
    ]
    assert len(matches) > 100 and all(
        index_prefixes[a] & probe_prefixes[b] for a, b in matches
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for pair in range(100):
        texts += [
            make_word_sequence(1000 * pair, 102),
            make_word_sequence(1000 * pair, 87 - pair % 2),
        ]
    actual = rows(find_near_duplicates(documents(spark, texts), TRIGRAM_SIMILARITY))
    assert [doc_id for doc_id, *_, is_kept in actual if not is_kept] == list(
        range(1, 200, 4)
    )


def test_short_texts_yield_one_shingle_and_lowercasing_is_ascii_only(spark):
    texts = ["a b", "A\tB", "a", "b a", "a b a", "É", "é", "", ""]
    actual = rows(find_near_duplicates(documents(spark, texts), TRIGRAM_SIMILARITY))
    assert [row[2] for row in actual] == [0, 0, 2, 3, 4, 5, 6, 7, 8]
    assert [row[1] for row in actual] == [1] * 7 + [0] * 2


@pytest.mark.parametrize("shift", [0, 10, 50, 100, 200])
def test_minhash_similarity_estimate_is_unbiased(shift):
    texts = [
        make_word_sequence(1000 * n + start, 200)
        for n in range(200)
        for start in (0, shift)
    ]
    _, packed, _ = compute_sketches(pa.array(texts), SimilarityConfig(1))
    signatures = Signatures([row.tobytes() for row in packed])
    estimates = [signatures.estimates(n)[n + 1] for n in range(0, 400, 2)]
    assert packed.shape[1] == 64 and np.std(estimates) < 0.05
    assert np.mean(estimates) == pytest.approx((200 - shift) / (200 + shift), abs=0.01)


@pytest.mark.parametrize("percent", [10, 50, 80, 85, 100])
def test_lsh_bands_stay_within_false_negative_rate(percent):
    n_bands, rows_per_band = SimilarityConfig(5, percent).bands()
    assert (1 - (percent / 100) ** rows_per_band) ** n_bands <= FALSE_NEGATIVE_RATE


def test_merges_long_chain_across_tasks_into_one_component(spark):
    chain = [(n + step, n) for n in [*range(200), 500] for step in (0, 1)]
    merged_df = merge_components(
        frame(spark, MEMBERSHIP_SCHEMA, chain), edges_per_task=60
    )
    assert rows(merged_df) == [(n, 0) for n in range(201)] + [(500, 500), (501, 500)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = brute_force(EDGE_CASE_ROWS, SimilarityConfig())
    assert rows(find_near_duplicates(odd_docs)) == expected
    dropped_ids = {row[0] for row in expected if not row[3]}
    assert dropped_ids == {2, 2**63 - 1}
    assert rows(drop_near_duplicates(odd_docs)) == [
        r for r in rows(odd_docs) if r[0] not in dropped_ids
    ]
    assert rows(drop_near_duplicates(no_docs)) == []
