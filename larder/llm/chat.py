"""Chat formatting with round-trip validation, using only Spark SQL expressions.

Each turn is rendered verbatim, parsed back and compared with its source. A mismatch means its content collided with the
template, so it is rendered again with stronger escaping until the two match. Ordinary text is left unchanged.

The grammar is `(opening content closing)*`. Content contains no control strings; an escaped character is written as a
numeric character reference, such as `&#60;` for `<`.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    forall,
    get,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from larder.functions.values import column
from larder.llm.texts import text_or_empty
from larder.operators.joins import GROUP_ROWS, GroupSummary

TURNS_PER_PART = 512
_REFERENCE_CHARS = "&#;0123456789"


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing markers that delimit turns.

    Roles in `markers` have their own pair. Any other role uses `named_markers`, with the role's name as the first
    line of the content. Loss is computed on the texts of the `trained_roles`.
    """

    named_markers: tuple[str, str]
    markers: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        openings = [
            self.named_markers[0],
            *(opening for opening, _ in self.markers.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("each role needs its own opening marker")
        if any(
            control[:1] in _REFERENCE_CHARS or "\n" in control
            for control in self.controls
        ):
            raise ValueError(
                f"a marker may not be empty, hold a line break or start with one of {_REFERENCE_CHARS}"
            )
        if any(
            a != b and a.startswith(b) for a in self.controls for b in self.controls
        ):
            raise ValueError("no marker may be the beginning of another")

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                marker
                for pair in (self.named_markers, *self.markers.values())
                for marker in pair
            }
        )

    @property
    def escaped_chars(self) -> list[str]:
        """The characters that start a control string."""
        return sorted({control[0] for control in self.controls})


INSTRUCT = ChatTemplate(
    ("<<ROLE>>", "<</ROLE>>"),
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
)
CHATML = ChatTemplate(("<|im_start|>", "<|im_end|>"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations as `conv_id`, `part`, `formatted`, `loss_spans` and `n_escaped` (the escaped turn count).

    Each conversation yields one row per `turns_per_part` turn numbers, so a huge one is spread over many tasks; its
    parts concatenate to the full text. Spans are `(start, end)` in code points of the part's text, end exclusive.

    A null role or text is treated as empty. Rows with the same turn number are all kept, ordered by role, then text; a
    null turn sorts first. Rows with a null id form one conversation. Empty input gives an empty result, texts are never
    truncated, and other columns are ignored.
    """
    source = turns.select(
        column(id_column).alias("conv_id"),
        floor(column(turn_column) / turns_per_part).alias("part"),
        column(turn_column).alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    shuffled = source.repartition("conv_id", "part")
    rendered = shuffled.withColumn(
        "rendered", _render_with_minimal_escaping(template, col("role"), col("text"))
    )

    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    size = F.length(_concat_turn(col("rendered")))
    offset_df = rendered.withColumn(
        "offset",
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size,
    )
    sorted_turns = sort_array(collect_list(struct("offset", "role", "rendered")))
    parts = offset_df.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))

    def get_loss_span(turn: Column) -> Column:
        start = turn["offset"] + F.length(turn["rendered"]["head"])
        return struct(
            start.alias("start"),
            (start + F.length(turn["rendered"]["body"])).alias("end"),
        )

    trained_turns = F.filter(
        "turns", lambda turn: turn["role"].isin(*template.trained_roles)
    )
    return parts.select(
        "conv_id",
        "part",
        array_join(
            transform("turns", lambda turn: _concat_turn(turn["rendered"])), ""
        ).alias("formatted"),
        transform(trained_turns, get_loss_span).alias("loss_spans"),
        F.size(F.filter("turns", lambda turn: turn["rendered"]["level"] > 0)).alias(
            "n_escaped"
        ),
    )


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text into an array of unescaped `(role, text)` structs, or null if it violates the grammar."""
    pattern = "|".join(map(re.escape, template.controls))
    markers = regexp_extract_all(formatted, lit(pattern), 0)
    gaps = split(formatted, pattern)

    def every_other(values: Column, parity: int) -> Column:
        return F.filter(values, lambda _, index: index % 2 == parity)

    def parse(tokens: Column) -> Column:
        pairs = zip_with(
            every_other(tokens["markers"], 0),
            every_other(tokens["markers"], 1),
            lambda a, b: array(a, b),
        )
        turns = zip_with(
            pairs,
            every_other(tokens["gaps"], 1),
            lambda pair, text: _parse_turn(template, pair, text),
        )
        no_extra_text = forall(every_other(tokens["gaps"], 0), lambda gap: gap == "")
        return _let(
            turns,
            lambda items: when(
                no_extra_text & forall(items, lambda turn: turn.isNotNull()), items
            ),
        )

    return _let(struct(markers.alias("markers"), gaps.alias("gaps")), parse)


def masked_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""

    def extract_span(span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = (span["end"] - span["start"]).cast("int")
        return _unescape(template, formatted.substr(start, length))

    return transform(loss_spans, extract_span)


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Audit formatted conversations by computing the size and SHA-256 of their parsed turns and loss-masked text.

    Each part is parsed separately, and only multi-part conversations are shuffled again. SHA-256 cannot be computed in
    parallel, so the last step holds a conversation's entire text in one row.
    """
    turns = parse_turns(col("formatted"), template)
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss = masked_texts(col("formatted"), col("loss_spans"), template)
    parsed = struct("part", lines.alias("lines"), loss.alias("loss"))
    n_chars = F.length("formatted").cast("long")

    part_counts = parts.groupBy("conv_id").agg(count("*").alias(GROUP_ROWS))
    multi_part = GroupSummary(part_counts.filter(col(GROUP_ROWS) > 1), ["conv_id"])
    merged = multi_part.join_onto(parts, "left_semi").groupBy("conv_id")
    merged = merged.agg(
        sort_array(collect_list(parsed)), F.sum(n_chars), F.sum("n_escaped")
    )
    single_part = multi_part.join_onto(parts, "left_anti").select(
        "conv_id", array(parsed), n_chars, "n_escaped"
    )
    conversations = single_part.union(merged).toDF(
        "conv_id", "read", "formatted_chars", "n_escaped"
    )
    all_lines = flatten("read.lines")
    loss_text = array_join(flatten("read.loss"), "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def _render_with_minimal_escaping(
    template: ChatTemplate, role: Column, text: Column
) -> Column:
    """Render a turn at the lowest escaping level that round-trips. Higher levels are evaluated lazily."""
    expected = array(struct(role.alias("role"), text.alias("text")))

    def keep_if_valid(rendered: Column) -> Column:
        return when(parse_turns(_concat_turn(rendered), template) == expected, rendered)

    attempts = [
        _let(_render(template, role, text, level), keep_if_valid)
        for level in range(len(_escape_replacements(template)))
    ]
    return coalesce(*attempts, raise_error("the chat template cannot represent a turn"))


def _render(template: ChatTemplate, role: Column, text: Column, level: int) -> Column:
    escapes = _escape_replacements(template)[level]
    escaped_role = _replace_all(role, [*escapes, ("\n", _char_reference("\n"))])
    head = concat(lit(template.named_markers[0]), escaped_role, lit("\n"))
    tail = lit(template.named_markers[1])
    for name, (opening, closing) in template.markers.items():
        head = when(role == name, opening).otherwise(head)
        tail = when(role == name, closing).otherwise(tail)
    body = _replace_all(text, escapes)
    return struct(
        head.alias("head"),
        body.alias("body"),
        tail.alias("tail"),
        lit(level).alias("level"),
    )


def _escape_replacements(template: ChatTemplate) -> list[list[tuple[str, str]]]:
    """Return the replacements per level: none; whole control strings; any character that starts one or a reference."""
    return [
        [],
        [
            (control, _char_reference(control[0]) + control[1:])
            for control in template.controls
        ],
        [(char, _char_reference(char)) for char in ["&", *template.escaped_chars]],
    ]


def _parse_turn(template: ChatTemplate, marker_pair: Column, content: Column) -> Column:
    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), _unescape(template, text).alias("text"))

    def is_enclosed_by(markers: tuple[str, str]) -> Column:
        return (marker_pair[0] == markers[0]) & (marker_pair[1] == markers[1])

    lines = split(content, "\n", 2)
    is_named = is_enclosed_by(template.named_markers) & content.contains("\n")
    parsed = when(is_named, build_turn(_unescape(template, lines[0]), get(lines, 1)))
    for role, markers in template.markers.items():
        parsed = parsed.when(is_enclosed_by(markers), build_turn(lit(role), content))
    return parsed


def _unescape(template: ChatTemplate, text: Column) -> Column:
    return _replace_all(
        text,
        [
            (_char_reference(char), char)
            for char in [*template.escaped_chars, "\n", "&"]
        ],
    )


def _char_reference(char: str) -> str:
    return f"&#{ord(char)};"


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )


def _concat_turn(rendered: Column) -> Column:
    return concat(rendered["head"], rendered["body"], rendered["tail"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]
