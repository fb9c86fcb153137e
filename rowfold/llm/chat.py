"""Convert a multi-party conversation into one training example per participant.

In each example one participant is the assistant and all others are named users:

    <|im_start|>user name=ada
    Is the build green?<|im_end|>
    <|im_start|>assistant
    It is.<|im_end|>

The loss mask covers the assistant's messages, including their end markers. Turns are shuffled once,
and all perspectives are rendered from the same row in SQL.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowfold.functions.sql import first_matching_label, named, quoted, struct_of
from rowfold.llm.expressions import running_sum
from rowfold.operators.frames import with_columns_computed_once
from rowfold.operators.keyed import join_many_to_one
from rowfold.operators.running import OrderedGroups, RunningAggregate
from rowfold.workspace import materialize

_MAX_TURN = 2**63 - 1
_TURN_HASH = "xxhash64(role, text)"
_PART_KEY = ["conversation", "part"]

# A long text counts as several turns, which bounds each part by byte size as well as row count.
_BYTES_PER_TURN = 16 << 10
_TURN_WEIGHT = f"(1 + octet_length(text) DIV {_BYTES_PER_TURN})"


@dataclass(frozen=True)
class ChatTemplate:
    """Message begin and end markers, the system role name, and the default name for null roles."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    unnamed: str = "unknown"

    def defused(self, text: str) -> str:
        """Return SQL that inserts a space in each marker in `text` to prevent message injection."""
        for marker in (self.begin, self.end):
            text = f"replace({text}, {quoted(marker)}, {quoted(f'{marker[0]} {marker[1:]}')})"
        return text


def rotate_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    context_turns: int = 8,
) -> DataFrame:
    """Render turns (`conv_id`, `turn`, `role`, `text`) once for each participant.

    Every non-system role is a participant. Returns `conv_id`, `part`, `speaker`, `messages`
    (`role`, `name`, `content`), the rendered `text`, and `mask`: the `start` and exclusive `end`,
    in code points, of each span to train on.

    A conversation longer than `turns_per_part` turns is split into consecutive parts of about that
    size, so no task holds all of it and no turn is dropped. Each full 16 KiB of text counts as an
    extra turn, but texts are never split, so part numbers may have gaps. A part is rendered for
    each participant who speaks in it. A part with only system messages is rendered once, with a
    null speaker and an empty mask.

    Each part after the first begins with context that is excluded from the mask: the conversation's
    leading system messages and the last `context_turns` turns of the previous part. If those turns
    all have the same role, they are extended back to the turn they reply to. They are omitted if
    they still all belong to the speaker.

    Duplicate rows count once. Turns with the same number are ordered by role and text, or across
    parts by a hash of both, and null turn numbers sort last. A null text is treated as empty, a
    null role defaults to `template.unnamed`, and rows with a null `conv_id` form one conversation.
    Empty input produces empty output.
    """
    turns = conversations.selectExpr(
        "struct(conv_id) AS conversation",
        f"nvl(turn, {_MAX_TURN}L) AS turn",
        f"nvl(role, {quoted(template.unnamed)}) AS role",
        "nvl(text, '') AS text",
    )
    system_role = quoted(template.system)
    turn_weights = turns.select(
        "conversation", "turn", *named(content=_TURN_HASH, weight=_TURN_WEIGHT)
    )
    sizes = turn_weights.groupBy("conversation").agg(*named(size="sum(weight)"))
    long_conversations = materialize(
        sizes.filter(f"size > {turns_per_part}").drop("size"), "long-conversations"
    )
    if long_conversations.isEmpty():
        parts = _collect_turns(turns.selectExpr("*", "0L AS part"))
        context = "slice(turns, 1, 0)"
    else:
        turns = _with_parts(turns, turn_weights, long_conversations, turns_per_part)
        split_parts = _collect_turns(
            join_many_to_one(turns, long_conversations, ["conversation"], "semi")
        )
        parts = _collect_turns(turns).join(
            _build_contexts(split_parts, system_role, context_turns), _PART_KEY, "left"
        )
        recent_context = "IF(exists(recent, t -> t.role != speaker), recent, array())"
        context = f"concat(nvl(opening, array()), {recent_context})"
    participants = f"array_except(turns.role, array({system_role}))"
    perspectives = parts.selectExpr(
        "*", f"explode_outer({participants}) AS speaker"
    ).select(
        *_PART_KEY,
        "speaker",
        *named(turns=f"concat({context}, turns)", repeated=f"size({context})"),
    )
    return _render(perspectives, template)


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = "sort_array(collect_set(struct(turn, role, text)))"
    return turns.groupBy(*_PART_KEY).agg(*named(turns=sorted_turns))


def _build_contexts(
    parts: DataFrame, system_role: str, context_turns: int
) -> DataFrame:
    """Return the `opening` system messages and `recent` turns for each part after the first."""

    def count_leading(role: str, roles: str) -> str:
        matches = f"array_append(transform({roles}, r -> r = {role}), false)"
        return f"(int(array_position({matches}, false)) - 1)"

    first_parts = parts.groupBy("conversation").agg(*named(first_part="min(part)"))
    opening_count = (
        f"IF(part = first_part, {count_leading(system_role, 'turns.role')}, 0)"
    )
    trailing_count = count_leading("element_at(turns, -1).role", "reverse(turns.role)")
    recent_count = (
        f"least(greatest({context_turns}, {trailing_count} + 1), size(turns) - opens)"
    )
    boundary_turns = with_columns_computed_once(
        join_many_to_one(parts, first_parts, ["conversation"]), opens=opening_count
    )
    boundary_turns = with_columns_computed_once(
        boundary_turns, kept=recent_count
    ).selectExpr(
        *_PART_KEY,
        "slice(turns, 1, opens) AS opening",
        "slice(turns, size(turns) - kept + 1, kept) AS recent",
    )
    boundary_turns = materialize(boundary_turns, "part-edges")
    groups = OrderedGroups.measure(boundary_turns, ["conversation"], ["part"])
    next_parts = groups.with_running(
        boundary_turns.select(*_PART_KEY),
        next_part=RunningAggregate("min", "part", after=True),
    )
    recent = boundary_turns.join(next_parts.dropna(subset="next_part"), _PART_KEY)
    recent = recent.selectExpr("conversation", "next_part AS part", "recent")
    openings = boundary_turns.filter("size(opening) > 0").select(
        "conversation", "opening"
    )
    return join_many_to_one(recent, openings, ["conversation"], "left")


def _with_parts(
    turns: DataFrame,
    turn_weights: DataFrame,
    long_conversations: DataFrame,
    turns_per_part: int,
) -> DataFrame:
    """Add `part`, splitting only long conversations and using weights summed per turn number."""
    turn_key = ["conversation", "turn"]
    by_turn = (
        join_many_to_one(turn_weights, long_conversations, ["conversation"], "semi")
        .distinct()
        .groupBy(*turn_key)
    )
    weight_aggs = named(tied="sum(weight)", starts="sum(weight) - min(weight) + 1")
    by_turn = materialize(by_turn.agg(*weight_aggs), "turn-numbers")
    groups = OrderedGroups.measure(by_turn, ["conversation"], ["turn"])
    turn_offsets = groups.with_running(by_turn, earlier=RunningAggregate("sum", "tied"))
    turn_offsets = materialize(turn_offsets, "turn-places")
    position = f"nvl(earlier, 0) + nvl(pmod({_TURN_HASH}, starts), 0)"
    return join_many_to_one(turns, turn_offsets, turn_key, "left").selectExpr(
        *turns.columns, f"({position}) DIV {turns_per_part} AS part"
    )


def _render(perspectives: DataFrame, template: ChatTemplate) -> DataFrame:
    begin, end, system_role = map(
        quoted, (template.begin, template.end, template.system)
    )
    role_conditions = {
        "system": f"t.role = {system_role}",
        "assistant": "t.role = speaker",
    }
    message = struct_of(
        role=first_matching_label(role_conditions, "user"),
        name=f"IF(t.role IN ({system_role}, speaker), NULL, t.role)",
        content=template.defused("t.text"),
    )
    perspectives = with_columns_computed_once(
        perspectives, messages=f"transform(turns, t -> {message})"
    )

    name = template.defused(r"regexp_replace(m.name, '\\s', '_')")
    header = rf"{begin} || m.role || nvl(' name=' || {name}, '') || '\n'"
    block = rf"{header} || m.content || {end} || '\n'"
    perspectives = with_columns_computed_once(
        perspectives, blocks=f"transform(messages, m -> {block})"
    )
    perspectives = with_columns_computed_once(
        perspectives, ends=running_sum("transform(blocks, b -> length(b))")
    )

    span = struct_of(
        start=f"ends[i] - 1 - length(m.content || {end})", end="ends[i] - 1"
    )
    is_target = "m.role = 'assistant' AND i >= repeated"
    spans = f"transform(messages, (m, i) -> IF({is_target}, {span}, NULL))"
    return perspectives.selectExpr(
        "conversation.conv_id",
        "part",
        "speaker",
        "messages",
        "array_join(blocks, '') AS text",
        f"array_compact({spans}) AS mask",
    )
