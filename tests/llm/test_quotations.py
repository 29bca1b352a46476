"""Test that quotes are traced to their source messages and removed. All inline messages are synthetic."""

import random
import re
import textwrap
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from tendermill.llm import queries
from tendermill.llm.quotations import (
    MAX_ARRAY_BYTES,
    format_conversations,
    thread_messages,
)
from tests.comparing import get_executed_plan
from tests.llm.made_up import (
    sort_rows,
    read_parquet_rows,
    make_text,
    collect_sorted_tuples,
)


def conversations(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )


def quoting(text):
    return textwrap.indent(text, "> ", lambda line: True)


def test_traces_nested_partial_and_rewrapped_quotes_to_their_sources(spark):
    texts = [
        "Which oven do you use? Mine burns the crust every time. Thanks.",
        "Shopping list\n- rye flour\n- sea salt",
        "On Monday, Kim wrote:\r\n\r\n> mine BURNS the\r\n> crust every time!\r\n\r\nLower the rack.",
        ">> Mine burns the crust every time.\n> Lower the rack.\nThat worked.",
        "> - sea salt\nGot it.\n > > Which oven do you use?\nNo idea.",
        "> A long saying from a book that nobody here has written down. Thanks.\nWell put, and 2 > 1.",
        "> Somebody else said this in private.\n> > Which oven do you use?\nA gas one.",
        "> Not said until later.",
        "Not said until later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    threaded_df = thread_messages(
        conversations(
            spark, [*rows, (2, 9, "user", "> Lower the rack.\nWrong thread.")]
        )
    )
    ordered_rows = threaded_df.orderBy("conv_id", "position").collect()
    assert [(row.turn, row.reply_to, row.depth, row.text) for row in ordered_rows] == [
        (0, None, 0, texts[0]),
        (2, 0, 1, "Lower the rack."),
        (3, 2, 2, "That worked."),
        (6, 0, 1, "> Somebody else said this in private.\nA gas one."),
        (1, None, 0, texts[1]),
        (4, 1, 1, "Got it.\nNo idea."),
        (5, None, 0, texts[5]),
        (7, None, 0, texts[7]),
        (8, None, 0, texts[8]),
        (9, None, 0, "> Lower the rack.\nWrong thread."),
    ]
    assert [row.turn for row in ordered_rows if row.untraced] == [6, 5, 7, 9]
    parts_df = format_conversations(threaded_df, part_messages=2, template="%s: %s;")
    assert collect_sorted_tuples(
        parts_df.where("conv_id = 1 AND part = 1"), "turns", "replies_to", "text"
    ) == [
        (
            [3, 6],
            [2, 0],
            "user: That worked.;user: > Somebody else said this in private.\nA gas one.;",
        )
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(parts_df))


def test_preserves_code_and_untraced_quotes(spark):
    answer = "Try:\n```python\n>>> 1 + 1\n```\n>= 5 is fine\n\n> Note: back up first\n"
    attributed_reply = f"{'A very long name ' * 30}wrote:\n> 1 + 1\n>\n{answer}"
    rows = [
        (1, turn, "user", text)
        for turn, text in enumerate(["1 + 1", answer, attributed_reply])
    ]
    threaded_rows = collect_sorted_tuples(
        thread_messages(conversations(spark, rows)),
        "turn",
        "reply_to",
        "untraced",
        "text",
    )
    assert threaded_rows == [
        (0, None, 0, "1 + 1"),
        (1, None, 2, answer),
        (2, 0, 2, answer.strip()),
    ]


def reference_threads(texts):
    """Yield (turn, parent, depth, untraced count, text) in reply order, assuming each quote matches a whole passage or has no source."""
    first_turn_by_passage, messages = {}, []
    for turn, text in enumerate(texts):
        sources = []
        retained_passages = []
        untraced_count = 0
        for level, lines in groupby(
            text.split("\n"), lambda line: re.match("[ >]*", line)[0].count(">")
        ):
            passage = "\n".join(lines)
            normalized = "".join(filter(str.isalnum, passage.lower()))
            if level and first_turn_by_passage.get(normalized, turn) < turn:
                sources.append((-level, first_turn_by_passage[normalized]))
            else:
                retained_passages.append(passage)
                untraced_count += level > 0
            if not level:
                first_turn_by_passage.setdefault(normalized, turn)
        messages.append(
            (
                max(sources)[1] if sources else None,
                untraced_count,
                "\n".join(retained_passages).strip() if sources else text,
            )
        )

    def walk(parent, depth):
        for turn, (reply_to, *rest) in enumerate(messages):
            if reply_to == parent:
                yield turn, parent, depth, *rest
                yield from walk(turn, depth + 1)

    return walk(None, 0)


def test_parsing_linking_and_ordering_match_reference(spark):
    rng = random.Random(2)

    def make_passage(level):
        lines = textwrap.wrap(
            rng.choice((str, str.upper))(make_text(rng.randrange(8), 24)),
            rng.randint(60, 200),
        )
        return "\n".join(rng.choice((">", "> ", " >")) * level + line for line in lines)

    def make_message():
        return "\n".join(
            make_passage(level)
            for level, _ in groupby(
                rng.choices((0, 0, 1, 1, 2, 3), k=rng.randint(1, 5))
            )
        )

    threads = [[make_message() for _ in range(rng.randint(1, 12))] for _ in range(60)]
    rows = [
        (n, turn, "user", text)
        for n, texts in enumerate(threads)
        for turn, text in enumerate(texts)
    ]
    expected = [
        (n, position, *message)
        for n, texts in enumerate(threads)
        for position, message in enumerate(reference_threads(texts))
    ]
    threaded_df = thread_messages(conversations(spark, rows))
    columns = "conv_id", "position", "turn", "reply_to", "depth", "untraced", "text"
    assert collect_sorted_tuples(threaded_df, *columns) == sort_rows(expected)


def test_large_conversation_without_quotes_is_ordered_by_turn(spark):
    columns = (
        "if(id % 3 = 0, 0, id) AS conv_id",
        "-id AS turn",
        "'user' AS role",
        "'hi' AS text",
    )
    messages_df = spark.range(30_000).selectExpr(*columns)
    assert (
        thread_messages(messages_df)
        .where("position = if(conv_id = 0, 9999 + turn / 3, 0) AND depth = 0")
        .count()
        == 30_000
    )


@pytest.mark.parametrize("array_bytes", [MAX_ARRAY_BYTES, 200_000])
def test_traverses_chain_star_and_random_trees_depth_first(spark, array_bytes):
    rng = random.Random(1)
    trees = [[None, *range(60)], [None] + [0] * 60, [None]]
    trees += [
        [rng.choice([None, *range(turn)]) for turn in range(size)]
        for size in (5, 17, 40)
    ]

    def walk(conv_id, parent, depth):
        for turn in (
            turn for turn, reply_to in enumerate(trees[conv_id]) if reply_to == parent
        ):
            yield conv_id, turn, parent, depth
            yield from walk(conv_id, turn, depth + 1)

    def make_message(turn, parent):
        quote = "" if parent is None else quoting(textwrap.fill(make_text(parent, 30)))
        return f"{quote}\n{make_text(turn, 30)}"

    rows = [
        (n, turn, "user", make_message(turn, parent))
        for n, tree in enumerate(trees)
        for turn, parent in enumerate(tree)
    ]
    expected = [
        (*node, position)
        for n in range(len(trees))
        for position, node in enumerate(walk(n, None, 0))
    ]
    threaded_df = thread_messages(conversations(spark, rows), array_bytes)
    assert collect_sorted_tuples(
        threaded_df, "conv_id", "turn", "reply_to", "depth", "position"
    ) == sort_rows(expected)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(make_text(line, 10) for line in range(10_000))
    rows = [
        (None, 0, None, "Who am I?"),
        (None, 1, "user", "> Who am I?\nNobody."),
        (1, None, "user", "> Twice.\nLast."),
        (1, 0, "user", "Twice."),
        (1, 0, "user", "Twice."),
        (1, 1, "user", None),
        (1, 1, "assistant", ""),
        (2, 0, "user", long_text),
        (2, 1, "user", f"{quoting(long_text)}\nToo long."),
    ]
    conflicting_columns = {
        name: lit("extra")
        for name in ("message", "body", "parent", "position", "depth", "level")
    }
    threaded_df = thread_messages(
        conversations(spark, rows).withColumns(conflicting_columns)
    )
    assert collect_sorted_tuples(
        threaded_df, "conv_id", "position", "turn", "reply_to", "text"
    ) == [
        (1, 0, 0, None, "Twice."),
        (1, 1, None, 0, "Last."),
        (1, 2, 1, None, ""),
        (1, 3, 1, None, ""),
        (2, 0, 0, None, long_text),
        (2, 1, 1, 0, "Too long."),
        (None, 0, 0, None, "Who am I?"),
        (None, 1, 1, 0, "Nobody."),
    ]
    [(transcript,)] = collect_sorted_tuples(
        format_conversations(threaded_df).where("conv_id IS NULL"), "text"
    )
    assert transcript == "<|unknown|>\nWho am I?<|end|>\n<|user|>\nNobody.<|end|>\n"


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(thread_messages(conversations(spark, []))).collect() == []
    )


def test_stored_conversations_without_quotes_preserve_order_and_text(spark, stored_dir):
    expected = {}
    for row in sorted(
        read_parquet_rows(stored_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected[row["conv_id"]] = (
            expected.get(row["conv_id"], "")
            + f"<|{row['role']}|>\n{row['text']}<|end|>\n"
        )
    assert (
        dict(
            collect_sorted_tuples(
                queries.chat_transcripts(spark, stored_dir), "conv_id", "text"
            )
        )
        == expected
    )
