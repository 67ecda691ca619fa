"""Tests for chat formatting. All conversations are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm import chatml
from forgepulse.llm.chat import format_conversations, locate_turns
from forgepulse.llm.chatml import Turn
from forgepulse.llm.tables import TABLE_SCHEMAS
from tests.llm.corpora import table, with_conflicting_columns

TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "\n",
    "n",
    "assistant",
    "\ue000",
    "😀",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)
DIALOGUE = [
    Turn("user", "Two and two?"),
    Turn("assistant", "<think>add</think>Four."),
    Turn("user", "Doubled?"),
    Turn("assistant", "<think>twice</think>Eight."),
]


def get_loss_span_texts(text, spans):
    return [text[span.text_start : span.text_end] for span in spans if span.loss]


def formatted(spark, rows, **options):
    turns = with_conflicting_columns(table(spark, rows, TABLE_SCHEMAS["conversations"]))
    examples = format_conversations(turns, **options)
    return examples.orderBy(
        "conv_id", examples.section.asc_nulls_last(), "example"
    ).collect()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(Turn, TEXTS | st.just("assistant"), TEXTS), min_size=1, max_size=5
    )
)
def test_conversations_round_trip(turns):
    [(text, spans, rewrites_history)] = locate_turns(
        turns, chatml.render, ["assistant"]
    )
    assert chatml.parse(text) == turns and not rewrites_history
    assert text.count(chatml.TURN_START) == text.count(chatml.TURN_END) == len(turns)
    assert [text[span.start : span.end] for span in spans] == [
        chatml.render([t]) for t in turns
    ]
    assistant_texts = [turn.text for turn in turns if turn.role == "assistant"]
    assert (
        list(map(chatml.unescape, get_loss_span_texts(text, spans))) == assistant_texts
    )


def test_locates_turns_in_custom_template_with_preamble_and_trimming():
    def template(turns):
        return "<s>" + "".join(
            f"[{role}] {text.strip()} [/{role}]" for role, text in turns
        )

    turns = [Turn("user", "[assistant] hi"), Turn("assistant", "  [/assistant] ")]
    [(text, spans, _)] = locate_turns(turns, template, ["assistant"])
    assert get_loss_span_texts(text, spans) == ["[/assistant]"]
    assert text[: spans[1].text_start] == "<s>[user] [assistant] hi [/user][assistant] "


def test_splits_examples_when_template_rewrites_history(spark):
    def render_without_past_reasoning(turns):
        history = [
            Turn(role, text.rpartition("</think>")[2]) for role, text in turns[:-1]
        ]
        return chatml.render([*history, turns[-1]])

    rows = [(1, i, *turn) for i, turn in enumerate(DIALOGUE)]
    first, second = formatted(spark, rows, template=render_without_past_reasoning)
    assert (first.rewrites_history, second.rewrites_history) == (False, True)
    assert get_loss_span_texts(first.text, first.spans) == [DIALOGUE[1].text]
    assert get_loss_span_texts(second.text, second.spans) == [DIALOGUE[3].text]
    assert "Four." in second.text and "add" not in second.text


def test_detects_history_rewrite_across_section_boundary(spark):
    def render_with_eos(turns):
        return chatml.render(turns) + ("<eos>" if turns[-1].role == "assistant" else "")

    rows = [(1, i, *turn) for i, turn in enumerate(DIALOGUE)]
    first, second = formatted(spark, rows, template=render_with_eos, section_turns=2)
    assert (first.rewrites_history, second.rewrites_history) == (False, True)
    assert get_loss_span_texts(second.text, second.spans) == [DIALOGUE[3].text]


def test_sections_include_system_turn_and_previous_exchange_as_context(spark):
    roles = [
        "system",
        *["user", "assistant", "tool", "assistant", "user", "assistant"] * 4,
    ]
    turns = [Turn(role, f"{i:02}") for i, role in enumerate(roles)]
    turn_numbers = {1: range(25), None: [*(2**i for i in range(24)), None]}
    rows = [
        (key, n, *turn)
        for key, numbers in turn_numbers.items()
        for n, turn in zip(numbers, turns)
    ]
    examples = formatted(spark, rows, section_turns=4)
    for conv_id in turn_numbers:
        start = 0
        for row in (row for row in examples if row.conv_id == conv_id):
            end = start + len(row.spans)
            context_start = max(
                (i for i in range(start) if roles[i] == "user"), default=1
            )
            assert chatml.parse(row.text) == [turns[0], *turns[context_start:end]]
            assistant_texts = [
                text for role, text in turns[start:end] if role == "assistant"
            ]
            assert get_loss_span_texts(row.text, row.spans) == assistant_texts
            start = end
        assert start == len(turns)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 600_000
    rows = [
        (1, 1, "user", "b"),
        (1, None, "user", "unnumbered"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
    ]
    actual = [
        (row.conv_id, row.section, chatml.parse(row.text))
        for row in formatted(spark, rows)
    ]
    assert actual == [
        (None, 0, [("assistant", long_text)]),
        (
            1,
            0,
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("user", "unnumbered"),
            ],
        ),
    ]
    assert formatted(spark, []) == []


def test_splits_sections_by_turn_count_not_turn_number(spark):
    turn_numbers = [-(2**63), 511, 512, 2**63 - 1]
    rows = [(1, number, *turn) for number, turn in zip(turn_numbers, DIALOGUE)]
    rows += [(2, 70_000 + 1000 * i, "user", "a") for i in range(10)]
    rows += [(2, None, "user", "unnumbered")]
    unsplit_example, *split_examples = formatted(spark, rows, section_turns=4)
    assert chatml.parse(unsplit_example.text) == DIALOGUE
    assert [(row.section, len(row.spans)) for row in split_examples] == [
        (0, 4),
        (1, 4),
        (2, 2),
        (None, 1),
    ]


def test_splits_long_conversation_into_bounded_examples_without_dropping_turns(spark):
    rows = [(1, min(i, 30), "assistant", f"{i:03}") for i in range(100)]
    examples = formatted(spark, rows, section_turns=8)
    assert max(len(row.spans) for row in examples) == 8
    loss_texts = [
        text for row in examples for text in get_loss_span_texts(row.text, row.spans)
    ]
    assert loss_texts == [text for *_, text in rows]
