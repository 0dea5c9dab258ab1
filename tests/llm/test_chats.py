"""Test chat snapshot deduplication and rendering. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.support import assert_rows_equal, random_text, collect_records, table
from topictide.llm.chats import ChatTemplate, format_chats

PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


def create_chat_log(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return table(spark, rows, **types)


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(5)
    turns = [("user", "hi"), ("user", "ho"), ("assistant", "hi")]
    chats = [rng.choices(turns, k=rng.randint(1, 6)) for _ in range(80)]
    chats += chats[:20]
    rows = [
        (conv_id, conv_id % 4 + position * (1 + conv_id % 3), *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    expected = {
        (chats.index(chat), len(chat), chats.count(chat)): "".join(
            f"[{r}]{t};" for r, t in chat
        )
        for chat in chats
        if not any(other != chat and other[: len(chat)] == chat for other in chats)
    }
    actual = defaultdict(str)
    for row in collect_records(
        format_chats(create_chat_log(spark, rows), PLAIN_TEMPLATE, part_turns).orderBy(
            "part"
        )
    ):
        actual[row["conv_id"], row["n_turns"], row["n_copies"]] += row["text"]
    assert actual == expected


def test_nulls_ties_duplicates_and_long_texts(spark):
    long_text = random_text(1, 50_000)
    rows = [
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
        (1, None, "system", "s"),
        (2, 7, "system", "s"),
        (3, 0, "user", "q"),
        (3, 0, "assistant", long_text),
        (None, 0, "user", "stray"),
    ]
    expected = [
        (1, 0, 3, 1, "[system]s;[user]a;[unknown];"),
        (3, 0, 2, 1, f"[assistant]{long_text};[user]q;"),
    ]
    assert_rows_equal(
        format_chats(create_chat_log(spark, rows), PLAIN_TEMPLATE), expected
    )


def test_empty_table_extra_columns_and_no_python_udfs(spark, capsys):
    assert format_chats(create_chat_log(spark, [])).count() == 0
    extra_exprs = [
        f"'x' AS {name}" for name in ("part", "length", "digest", "n_turns", "count")
    ]
    rendered_df = format_chats(
        create_chat_log(spark, [(1, 0, "user", "hi")]).selectExpr("*", *extra_exprs)
    )
    assert_rows_equal(rendered_df, [(1, 0, 1, 1, "<|im_start|>user\nhi<|im_end|>\n")])
    rendered_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
