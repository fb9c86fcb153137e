"""Tests for compact windows and passage deduplication against brute-force references."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rowfold.llm import alignments, queries
from rowfold.llm.alignments import PassageSearchConfig
from rowfold.llm.compact_windows import cartesian_nodes, shingle_tokens
from rowfold.llm.hashing import rehash
from rowfold.llm.passages import remove_duplicate_passages, sliding_jaccard
from tests.llm.texts import (
    documents,
    generate_words,
    replaced,
    text_of,
    with_conflicting_columns,
    split_words,
)
from tests.results import collect_by_key, collect_rows, table


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=4), st.integers(1, 8)
)
def test_each_passage_maps_to_one_window_rooted_at_leftmost_min_hash(texts, width):
    hashes = np.array([value << 32 for text in texts for value in text], np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    actual = [
        (text_idx, start - bounds[text_idx], root - bounds[text_idx])
        for text_idx, low, root, _, high in zip(*cartesian_nodes(hashes, bounds, width))
        for start in range(low, root + 1)
        if root < start + width <= high
    ]
    assert sorted(actual) == [
        (text_idx, start, text.index(min(text[start : start + width]), start))
        for text_idx, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 3, 2**32 - 1])] * 2), min_size=5))
def test_sliding_jaccard_matches_set_based_jaccard(pairs):
    left, right = np.array(pairs, np.uint32).T
    sets = [
        (set(left[i : i + 5]), set(right[i : i + 5])) for i in range(len(pairs) - 4)
    ]
    assert sliding_jaccard(left, right, 5).tolist() == [
        len(a & b) / len(a | b) for a, b in sets
    ]


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    passage = generate_words(1, 120)
    split_passage = generate_words(2, 52)
    phrase = generate_words(3, 30)
    long_doc = generate_words(4, 60_000)
    cases = [
        ([generate_words(10, 30), passage, generate_words(11, 30)], []),
        ([generate_words(12, 7), passage, generate_words(13, 9)], [(7, 127, 0)]),
        ([generate_words(14, 200), passage[:50]], [(200, 250, 0)]),
        ([generate_words(15, 40), passage[:30], generate_words(16, 40)], []),
        # One substitution, one insertion, and too many edits to count as a duplicate.
        ([replaced(passage, 60), generate_words(17, 5)], [(0, 120, 0)]),
        ([passage[:60], ["added"], passage[60:]], [(0, 121, 0)]),
        ([replaced(passage, *range(3, 120, 10))], []),
        # Earlier documents containing only half of the passage must not mask the duplicate.
        ([generate_words(18, 40), split_passage[:26], generate_words(19, 40)], []),
        ([generate_words(20, 40), split_passage[22:48], generate_words(21, 40)], []),
        ([split_passage], []),
        ([generate_words(22, 3), split_passage], [(3, 55, 9)]),
        ([phrase * 40], []),
        ([phrase * 40], [(0, 1200, 11)]),
        ([long_doc], []),
        ([generate_words(23, 10), long_doc[-70:]], [(10, 80, 13)]),
        ([["same"] * 3000], []),
        ([["same"] * 3000], [(0, 3000, 15)]),
    ]
    docs_df = documents(spark, [text_of(*parts) for parts, _ in cases])
    deduped = collect_by_key(
        remove_duplicate_passages(
            with_conflicting_columns(docs_df, "passages evidence first")
        ),
        "doc_id",
    )
    for doc_id, (parts, expected) in enumerate(cases):
        assert [
            tuple(span.values()) for span in deduped[doc_id]["passages"]
        ] == expected, doc_id
        words = text_of(*parts).split()
        for start, end, _ in expected:
            del words[start:end]
        assert deduped[doc_id]["text"].split() == words


def test_earlier_partial_matches_do_not_mask_exact_duplicates(spark):
    rng, texts, expected = random.Random(1), [], {}
    for seed in range(60):
        # About half of the passages repeat a phrase to create ties for the minimum hash.
        passage = (generate_words(seed, rng.choice([52, 9])) * 6)[:52]
        for excerpt in (passage[:42], passage[10:], passage[5:47], passage, passage):
            prefix = generate_words(1000 + len(texts), rng.randrange(60))
            texts.append(
                text_of(prefix, excerpt, generate_words(2000 + len(texts), 60))
            )
        expected[len(texts) - 1] = [(len(prefix), len(prefix) + 52)]
    deduped = collect_by_key(
        remove_duplicate_passages(documents(spark, texts)), "doc_id"
    )
    assert {
        i: [(p["start"], p["end"]) for p in deduped[i]["passages"]] for i in expected
    } == expected


def max_shared_minhashes(earlier_texts, text, config=PassageSearchConfig()):
    """Brute-force the maximum MinHash match count over similar passage pairs, or -1 if none."""

    def compute_signatures(doc_text):
        [tokens] = shingle_tokens([doc_text.encode()], config.shingle_words)
        hashes = np.array(
            [rehash(tokens, hash_idx) for hash_idx in range(config.hashes)]
        )
        spans = (
            slice(i, i + config.width) for i in range(len(tokens) - config.width + 1)
        )
        return [(set(tokens[span].tolist()), hashes[:, span].min(1)) for span in spans]

    sources = [
        passage for source in earlier_texts for passage in compute_signatures(source)
    ]
    match_counts = (
        sum(signature_a == signature_b)
        for a, signature_a in compute_signatures(text)
        for b, signature_b in sources
        if (overlap := len(a & b)) / (len(a) + len(b) - overlap) >= config.similarity
    )
    return max(match_counts, default=-1)


def test_earlier_partial_matches_and_variants_do_not_mask_near_duplicates(spark):
    texts, match_counts = [], {}
    for seed in range(60):
        passage = generate_words(seed, 55)
        edited = replaced(passage, 27)
        excerpts = [passage[:42], passage[13:], edited[6:48]]
        if seed < 3:
            excerpts += [
                replaced(edited, 8 + n % 9, 22, 32, 38 + n // 9) for n in range(72)
            ]
        # Omit the original for every tenth edited passage.
        excerpts += [passage, edited] if seed % 10 < 9 else [edited]
        case_texts = [
            text_of(generate_words(1000 + n, 9), excerpt, generate_words(5000 + n, 9))
            for n, excerpt in enumerate(excerpts, len(texts))
        ]
        texts += case_texts
        match_counts[len(texts) - 1] = max_shared_minhashes(
            case_texts[:-1], case_texts[-1]
        )
    deduped = collect_by_key(
        remove_duplicate_passages(documents(spark, texts)), "doc_id"
    )
    detected = {i for i in match_counts if deduped[i]["removed_words"] >= 45}
    required, similar = (
        {i for i in match_counts if match_counts[i] >= threshold}
        for threshold in (2, 0)
    )
    assert len(required) >= 50
    assert (
        required <= detected <= similar
    ), f"{len(detected)} found, {len(required)} due, {len(similar)} similar"


def test_recall_is_at_least_90_percent_at_similarity_threshold(spark):
    passages = [generate_words(seed, 50) for seed in range(300)]
    edited = [replaced(passage, 5 + i % 40) for i, passage in enumerate(passages)]
    deduped_df = remove_duplicate_passages(
        documents(spark, map(text_of, passages + edited))
    )
    detected = [row["doc_id"] for row in collect_rows(deduped_df) if row["passages"]]
    assert min(detected) >= 300 and len(detected) >= 270


def test_windows_are_computed_once_and_matched_across_partitions(
    spark, monkeypatch, capsys
):
    plans = {}
    original_materialize = alignments.materialize

    def materialize_spy(df, purpose):
        df.explain()
        plans[purpose] = capsys.readouterr().out
        return original_materialize(df, purpose)

    monkeypatch.setattr(alignments, "materialize", materialize_spy)
    texts = [text_of(generate_words(1, 60))] * 9 + [
        text_of(generate_words(2 + n // 2, 60)) for n in range(12)
    ]
    deduped = collect_by_key(
        remove_duplicate_passages(documents(spark, texts).repartition(4, "doc_id")),
        "doc_id",
    )
    assert [deduped[i]["removed_words"] for i in range(21)] == [0] + [60] * 8 + [
        0,
        60,
    ] * 6
    assert plans["shared-windows"].count("MapInArrow") == 1


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    text = text_of(generate_words(1, 60))
    unchanged = [
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, text),
        (4, "other"),
        (None, text),
    ]
    ids, texts = zip(*unchanged, *[(5, f"Kept,\n{text}\tend")] * 2)
    deduped = collect_rows(remove_duplicate_passages(documents(spark, texts, ids)))
    assert sorted(((row["doc_id"], row["text"]) for row in deduped), key=str) == sorted(
        unchanged + [(5, "Kept,\nend")] * 2, key=str
    )
    assert remove_duplicate_passages(documents(spark, [])).isEmpty()


def assert_exact_duplicates_removed(texts, deduped, length=50, shingle=5):
    """Assert that exact duplicates are removed and removed spans mostly repeat earlier shingles."""
    seen_passages = set()
    seen_shingles = set()
    duplicate_count = 0
    for doc_id, text in sorted(texts.items()):
        words, row = tuple(text.encode().lower().split()), deduped[doc_id]
        passages = [hash(words[i : i + length]) for i in range(len(words) - length + 1)]
        shingles = [
            hash(words[i : i + shingle]) for i in range(len(words) - shingle + 1)
        ]
        starts = [i for i, passage in enumerate(passages) if passage in seen_passages]
        removed = {i for p in row["passages"] for i in range(p["start"], p["end"])}
        assert {
            start + offset for start in starts for offset in range(length)
        } <= removed
        for p in row["passages"]:
            span_shingles = set(shingles[p["start"] : p["end"] - shingle + 1])
            assert len(span_shingles & seen_shingles) >= 0.8 * len(span_shingles)
        assert len(split_words(row["text"])) + row["removed_words"] == len(words)
        duplicate_count += len(starts)
        seen_passages.update(passages)
        seen_shingles.update(shingles)
    assert duplicate_count > 1000


def test_finds_all_exact_duplicates_despite_hash_ties(spark):
    rng = random.Random(2)

    def make_repetitive_text():
        runs = (
            rng.choices("abc", k=rng.randint(1, 9)) * rng.randint(1, 3)
            for _ in range(9)
        )
        return text_of(*runs)

    texts = dict(enumerate(make_repetitive_text() for _ in range(400)))
    exact_only_config = PassageSearchConfig(
        passage_words=14, shingle_words=3, hashes=1, votes=2
    )
    deduped = collect_by_key(
        remove_duplicate_passages(documents(spark, texts.values()), exact_only_config),
        "doc_id",
    )
    assert_exact_duplicates_removed(texts, deduped, length=14, shingle=3)


def test_query_removes_exact_duplicates_and_preserves_unique_text(spark, generated):
    texts = {doc["doc_id"]: doc["text"] for doc in table(generated, "documents")}
    deduped = collect_by_key(queries.substring_dedup(spark, generated), "doc_id")
    assert_exact_duplicates_removed(texts, deduped)
    for row in deduped.values():
        assert row["source_ids"] == sorted(
            {passage["source_id"] for passage in row["passages"]}
        )
