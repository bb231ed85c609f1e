import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from larder.llm.chat import (
    CHATML,
    INSTRUCT,
    ChatTemplate,
    conversation_digests,
    format_conversations,
    parse_turns,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import uses_python_workers, table

SCHEMA = "conv_id long, turn long, role string, text string"


def test_escapes_only_colliding_turns_and_limits_loss_to_assistant_turns(spark):
    # These chat turns are synthetic test data.
    rows = [
        (1, 2, "assistant", "say </s> <b>"),
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "é&#60;"),
        (1, 3, "tool", ""),
    ]
    formatted_df = format_conversations(table(spark, rows, SCHEMA))
    assert not uses_python_workers(formatted_df)
    [actual] = formatted_df.collect()
    assert actual.formatted == (
        "<<SYS>>a < b & [c]<</SYS>>[INST]é&#38;#60;[/INST]<s>say &#60;/s> <b></s><<ROLE>>tool\n<</ROLE>>"
    )
    assert [actual.formatted[start:end] for start, end in actual.loss_spans] == [
        "say &#60;/s> <b>"
    ]
    assert actual.n_escaped == 2


@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
def test_adversarial_turns_round_trip(spark, template):
    # These chat turns are synthetic test data, built from fragments of the template's own syntax.
    rng = random.Random(1)
    fragments = [*template.controls, *(control[:3] for control in template.controls)]
    fragments += [*"<[&#;\n\\😀 a", "&#60;", "&#38;", "&#10;", "60;"]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        "",
        "a\nb",
        "&#10;",
        *template.controls[:2],
    ]
    rows = [
        (
            rng.randrange(40),
            rng.randrange(12),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7))),
        )
        for _ in range(500)
    ]
    rows += [*rows[:20], (3, None, "user", None), (None, 1, "assistant", "no id")]
    rows.append((50, 0, "assistant", "long </s> " * 30_000))

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))

    parts_df = format_conversations(
        table(spark, rows, SCHEMA), template, turns_per_part=5
    )
    assert_same_rows(
        conversation_digests(parts_df, template).drop("formatted_chars", "n_escaped"),
        expected,
    )


def test_parser_returns_null_for_malformed_input(spark):
    # These texts are synthetic test data and deliberately malformed.
    malformed = [
        "[INST]open",
        "[INST]a</s>",
        "x[INST]a[/INST]",
        "[INST]a[/INST]x",
        "<<ROLE>>nameless<</ROLE>>",
        "</s>",
    ]
    parsed_df = table(spark, enumerate([*malformed, "", "<s>fine</s>"])).select(
        "doc_id", F.size(parse_turns(col("text")))
    )
    assert [size for _, size in sorted(parsed_df.collect())] == [None] * len(
        malformed
    ) + [0, 1]


def test_empty_table(spark):
    assert conversation_digests(
        format_conversations(table(spark, [], SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("markers", [("<a", "<ab"), ("&x", "<b>"), ("", "<b>")])
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(markers)
