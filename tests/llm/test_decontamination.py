"""Test spaced-seed matching against a brute-force comparison of all alignments."""

import random
from itertools import combinations

import pytest

from rowfold.llm import queries
from rowfold.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    item_classes,
)
from tests.llm.texts import (
    documents,
    make_df,
    generate_words,
    replaced,
    text_of,
    with_conflicting_columns,
)
from tests.results import collect_by_key, collect_rows, table

ITEMS_SCHEMA = "item_id bigint, text string"


def has_overlap(doc, item):
    """Return whether any alignment matches at least 11 words in a 13-word window.

    Items under 11 words must match in full, and items under 8 words never match.
    """
    for shift in range(-len(item), len(doc)):
        matches = [
            0 <= i + shift < len(doc) and doc[i + shift] == w
            for i, w in enumerate(item)
        ]
        if any(
            sum(matches[i : i + 13]) >= min(11, len(item)) for i in range(len(item))
        ):
            return len(item) >= 8
    return False


def make_overlap_cases():
    """Build documents and benchmark items covering every overlap pattern and near miss."""
    rng = random.Random(5)
    items = [
        generate_words(1, 13),
        generate_words(2, 9),
        generate_words(3, 7),
        *(rng.choices("ab", k=20) for _ in range(4)),
    ]
    docs = [
        replaced(items[0], *positions)
        for n in range(4)
        for positions in combinations(range(13), n)
    ]
    docs += [
        generate_words(4, 20) + words + generate_words(5, 3)
        for words in (*items, replaced(items[1], 0))
    ]
    docs += [items[0][2:], items[0][3:], *(rng.choices("abc", k=40) for _ in range(60))]
    return docs, items


def overlaps_of(spark, docs, items, **settings):
    benchmark_df = make_df(spark, enumerate(map(text_of, items)), ITEMS_SCHEMA)
    overlaps_df = find_overlaps(
        documents(spark, map(text_of, docs)), benchmark_df, SpacedSeeds(**settings)
    )
    return collect_rows(overlaps_df)


@pytest.mark.parametrize("filter_cells", [1, 1 << 22])
def test_overlaps_match_brute_force(spark, filter_cells):
    docs, items = make_overlap_cases()
    overlaps = overlaps_of(spark, docs, items, filter_cells=filter_cells)
    assert {(row["doc_id"], row["item_id"]) for row in overlaps} == {
        (d, i)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if has_overlap(doc, item)
    }


def test_matched_positions_are_independent_of_hot_seed_threshold(spark):
    def get_matched_positions(overlaps):
        return {
            (row["doc_id"], i)
            for row in overlaps
            for i in range(row["start"], row["end"])
        }

    docs, items = make_overlap_cases()
    expected = get_matched_positions(overlaps_of(spark, docs, items))
    for threshold in (0, 1):
        overlaps = overlaps_of(spark, docs, items, crowd=threshold)
        assert get_matched_positions(overlaps) == expected
        assert all(
            has_overlap(docs[row["doc_id"]], items[row["item_id"]]) for row in overlaps
        )


def test_finds_overlaps_for_phrase_shared_by_all_items(spark):
    phrase = generate_words(0, 12)
    items = [phrase + [f"item{i}word{w}" for w in range(15)] for i in range(300)]
    docs = [
        generate_words(d, 5) + ["so", *phrase[: 10 + d % 3], "ends", "this"]
        for d in range(1, 600)
    ]
    overlaps = overlaps_of(spark, [items[77], *docs], items)
    assert {(row["doc_id"], row["item_id"]) for row in overlaps} == {
        (d, i) for d in range(600) if d % 3 or d == 0 for i in range(300)
    }


def test_overlap_rows_are_independent_of_hot_seed_threshold(spark):
    def get_sorted_overlaps(**settings):
        return sorted(
            tuple(row.values()) for row in overlaps_of(spark, docs, items, **settings)
        )

    rare_phrase = generate_words(1, 12)
    common_phrase = generate_words(2, 12)
    repeated_phrase = generate_words(3, 12)
    items = [
        rare_phrase + ["a"],
        ["b"] + rare_phrase,
        repeated_phrase * 2,
        *(common_phrase + [f"item{i}"] for i in range(257)),
    ]
    docs = [["so", *phrase] for phrase in (rare_phrase, repeated_phrase, common_phrase)]
    overlaps = get_sorted_overlaps()
    assert [row[:4] for row in overlaps] == [
        (d, i, 1, 13)
        for d, ids in enumerate([(0, 1), (2, 2), range(3, 260)])
        for i in ids
    ]
    assert [len(row[4]) for row in overlaps] == [1, 1, 0, 0] + [1] * 257
    assert get_sorted_overlaps(crowd=0) == get_sorted_overlaps(crowd=1000) == overlaps

    benchmark_df = make_df(spark, enumerate(map(text_of, items)), ITEMS_SCHEMA)
    clean_df = drop_contaminated(
        documents(spark, map(text_of, [*docs, common_phrase[:10]])), benchmark_df
    )
    assert [row["doc_id"] for row in collect_rows(clean_df)] == [3]


def test_item_classes_resolve_to_all_items_sharing_a_common_phrase(spark):
    phrase = generate_words(0, 12)
    question = generate_words(1, 9)
    items = [phrase + [f"kind{i % 2}", f"item{i}"] for i in range(300)] + [
        question
    ] * 260
    docs = [
        phrase,
        phrase[2:] + ["kind1"],
        phrase[2:],
        generate_words(2, 4) + question,
        generate_words(3, 20),
    ]
    benchmark_df = make_df(spark, enumerate(map(text_of, items)), ITEMS_SCHEMA)
    members = collect_rows(item_classes(benchmark_df))
    matched_pairs = set()
    for row in collect_rows(
        flag_contaminated(documents(spark, map(text_of, docs)), benchmark_df)
    ):
        matched_items = row["overlaps"] + [
            m for m in members if m["class_id"] in row["class_ids"]
        ]
        matched_pairs |= {(row["doc_id"], entry["item_id"]) for entry in matched_items}
    assert len(matched_pairs) == 710 and matched_pairs == {
        (d, i)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if has_overlap(doc, item)
    }


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("11110011",))


def test_handles_case_punctuation_long_texts_nulls_and_duplicate_items(spark):
    item = generate_words(1, 20)
    benchmark_df = make_df(
        spark, [(None, text_of(item))] * 2 + [(2, None), (3, "")], ITEMS_SCHEMA
    )
    texts = [
        None,
        "",
        ",\n".join(item).upper(),
        text_of(generate_words(2, 100_000), item),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "seed tokens place item_id overlaps"
    )
    flagged = collect_by_key(
        flag_contaminated(
            docs_df, with_conflicting_columns(benchmark_df, "doc_id seed")
        ),
        "doc_id",
    )
    assert [flagged[i]["contaminated"] for i in range(4)] == [False, False, True, True]
    assert flagged[3]["overlaps"] == [
        {"start": 100_000, "end": 100_020, "item_id": None}
    ]


def test_drops_rows_by_text_not_id_and_handles_empty_inputs(spark):
    leaked_text = text_of(generate_words(1, 20))
    benchmark_df = make_df(spark, [(1, leaked_text)], ITEMS_SCHEMA)
    docs_df = documents(
        spark, [leaked_text, "clean", "clean", leaked_text, None], [1, 1, 1, None, None]
    )
    clean_rows = sorted(
        map(tuple, drop_contaminated(docs_df, benchmark_df).collect()), key=str
    )
    assert clean_rows == [(1, "clean"), (1, "clean"), (None, None)]
    assert drop_contaminated(docs_df, make_df(spark, [], ITEMS_SCHEMA)).count() == 5
    assert flag_contaminated(documents(spark, []), benchmark_df).isEmpty()


def test_query_flags_every_document_containing_a_benchmark_item(spark, generated):
    items = [item["text"] for item in table(generated, "benchmark")]
    docs = table(generated, "documents")
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    results = collect_by_key(
        queries.benchmark_decontamination(spark, generated), "doc_id"
    )
    flagged_ids = {doc_id for doc_id, row in results.items() if row["contaminated"]}
    assert (
        len(results) == len(docs)
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(exact_match_ids)
    )
