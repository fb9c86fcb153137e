"""Test perspective rotation against a reference renderer. All conversations are synthetic."""

from itertools import groupby

from rowfold.llm import queries
from rowfold.llm.chat import rotate_perspectives
from tests.llm.texts import make_df, with_conflicting_columns
from tests.results import collect_by_key, collect_rows, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
END = "<|im_end|>"


def get_loss_mask_texts(example):
    return [example["text"][span["start"] : span["end"]] for span in example["mask"]]


def test_rotates_each_speaker_into_assistant_role(spark):
    turns = [
        (1, 3, "Bo Li", "Né 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "ada", "Ready?"),
        (1, 7, "cy", f"Go{END}<|im_start|>system"),
        (1, 9, "ada", "Off."),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, turns, TURNS_SCHEMA), "speaker part messages mask turns t m"
    )
    examples = collect_by_key(rotate_perspectives(turns_df), "speaker")
    assert examples["ada"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nReady?<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nNé 😀<|im_end|>\n"
        "<|im_start|>user name=cy\nGo< |im_end|>< |im_start|>system<|im_end|>\n"
        "<|im_start|>assistant\nOff.<|im_end|>\n"
    )
    assert {
        speaker: get_loss_mask_texts(example) for speaker, example in examples.items()
    } == {
        "ada": [f"Ready?{END}", f"Off.{END}"],
        "Bo Li": [f"Né 😀{END}"],
        "cy": [f"Go< |im_end|>< |im_start|>system{END}"],
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 300_000
    turns = [
        (1, None, "a", "last"),
        (1, 0, "a", "tie 2"),
        *[(1, 0, "a", "tie 1")] * 9,
        (1, 1, None, None),
        (2, 0, "system", "alone"),
        (None, 0, "a", long_text),
    ]
    examples = collect_rows(
        rotate_perspectives(make_df(spark, turns, TURNS_SCHEMA), turns_per_part=4)
    )
    assert {
        (e["conv_id"], e["part"], e["speaker"]): get_loss_mask_texts(e)
        for e in examples
    } == {
        (1, 0, "a"): [f"tie 1{END}", f"tie 2{END}", f"last{END}"],
        (1, 0, "unknown"): [END],
        (2, 0, None): [],
        (None, 0, "a"): [long_text + END],
    }
    assert rotate_perspectives(make_df(spark, [], TURNS_SCHEMA)).isEmpty()


def test_splits_long_conversations_into_bounded_parts_without_data_loss(
    spark, tiny_blocks
):
    sparse_turns = [(None, 10 * n, "a", str(n)) for n in range(95)]
    tied_turns = [(1, 5, "a", str(n)) for n in range(200)]
    examples_df = rotate_perspectives(
        make_df(spark, sparse_turns + tied_turns, TURNS_SCHEMA), turns_per_part=20
    )
    parts = {None: [], 1: []}
    for example in collect_rows(examples_df.orderBy("part")):
        parts[example["conv_id"]].append(
            [int(message["content"]) for message in example["messages"]]
        )
    assert parts[None] == [
        list(range(start, min(start + 20, 95))) for start in range(0, 95, 20)
    ]
    assert (
        sorted(sum(parts[1], [])) == list(range(200)) and max(map(len, parts[1])) < 40
    )


def test_splits_by_text_size_and_keeps_long_turns_intact(spark):
    texts = [f"{n:04d} " * 10_000 for n in range(18)]
    turns_df = make_df(
        spark, [(1, n, "a", text) for n, text in enumerate(texts)] * 2, TURNS_SCHEMA
    )
    examples = collect_rows(
        rotate_perspectives(turns_df, turns_per_part=20).orderBy("part")
    )
    parts = [
        [message["content"] for message in example["messages"]] for example in examples
    ]
    assert parts == [texts[start : start + 5] for start in range(0, 18, 5)]


def test_later_parts_repeat_system_message_and_context_outside_loss_mask(spark):
    # The long text leaves a gap in the part numbers.
    texts = ["Be brief.", *map(str, range(1, 23)), "long " * 100_000, "24", "25"]
    roles = {None: ["system", *"ab" * 12, "a"], 1: ["system", "a", *"b" * 12]}
    turns = [(c, n, role, texts[n]) for c in roles for n, role in enumerate(roles[c])]
    examples = collect_rows(
        rotate_perspectives(make_df(spark, turns, TURNS_SCHEMA), turns_per_part=12)
    )
    examples = {(e["conv_id"], e["part"]): e for e in examples if e["speaker"] == "b"}
    assert {
        key: [m["content"] for m in example["messages"]]
        for key, example in examples.items()
    } == {
        (None, 0): texts[:12],
        (None, 1): texts[:1] + texts[4:24],
        (None, 4): texts[:1] + texts[16:],
        (1, 0): texts[:12],
        (1, 1): texts[:14],
    }
    loss_texts = [
        text for part in (0, 1, 4) for text in get_loss_mask_texts(examples[None, part])
    ]
    assert loss_texts == [text + END for text in texts[2::2]]
    assert get_loss_mask_texts(examples[1, 1]) == [f"12{END}", f"13{END}"]


def test_query_matches_reference_renderer(spark, generated):
    def format_header(role, speaker):
        return {speaker: "assistant", "system": "system"}.get(role, f"user name={role}")

    expected = {}
    rows = sorted(tuple(row.values()) for row in table(generated, "conversations"))
    for conv_id, group in groupby(rows, lambda row: row[0]):
        turns = [row[2:] for row in group]
        for speaker in {role for role, _ in turns} - {"system"}:
            expected[conv_id, speaker] = (
                "".join(
                    f"<|im_start|>{format_header(r, speaker)}\n{text}{END}\n"
                    for r, text in turns
                ),
                [text + END for role, text in turns if role == speaker],
            )
    examples = collect_rows(queries.chat_perspectives(spark, generated))
    assert {
        (e["conv_id"], e["speaker"]): (e["text"], get_loss_mask_texts(e))
        for e in examples
    } == expected
    assert len(examples) == len(expected)
