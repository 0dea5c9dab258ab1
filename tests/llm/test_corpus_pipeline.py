"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_rows_equal,
    random_text,
    collect_records,
    table,
)
from topictide.llm.bpe import read_tokenizer

FOOTER = random_text(1, 20)
ITEM = random_text(2, 30)
STORY = random_text(3, 200)
LONG = random_text(4, 20_000)
EXTRA_COLUMNS = [*CONFLICTING_COLUMNS, "score", "kept_text", "contaminated", "document"]
# (doc_id, input text, expected text or None if the document is dropped)
CASES = [
    (1, f"{random_text(5, 50)}\n{FOOTER}", f"{random_text(5, 50)}\n{FOOTER}"),
    (2, f"{random_text(6, 50)}\n{FOOTER}!", random_text(6, 50)),
    (3, FOOTER, None),
    (4, STORY, STORY),
    (4, STORY, None),
    (5, STORY.replace("a ", "a\n") + " the end", None),
    (6, f"{random_text(7, 100)} {ITEM}", None),
    (None, f"{LONG} {ITEM}", f"{LONG} {ITEM}"),
    (7, None, None),
    (8, "", None),
    (9, "1234 ?!", None),
]


def write_tables(data_dir, cases):
    types = {"doc_id": pa.int64(), "n_chars": pa.int64()}
    types |= dict.fromkeys(["text", "lang", *EXTRA_COLUMNS], pa.string())
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "n_chars": 0,
            **dict.fromkeys(EXTRA_COLUMNS, "kept"),
        }
        for doc_id, text, _ in cases
    ]
    rows += [
        {**row, "doc_id": 99, "text": "Совсем другой язык", "lang": None}
        for row in rows[:1]
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(types)), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return list(types)


@pytest.mark.parametrize("cases", [CASES, []], ids=["planted", "empty"])
def test_applies_all_stages_and_preserves_other_columns(spark, tmp_path, cases):
    columns = write_tables(tmp_path, cases)
    reference = Tokenizer.from_str(read_tokenizer())
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*columns, "token_ids", "n_tokens"]
    expected = [
        (
            doc_id,
            cleaned,
            len(cleaned),
            reference.encode(cleaned, add_special_tokens=False).ids,
        )
        for doc_id, _, cleaned in cases
        if cleaned
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_chars", "token_ids"), expected
    )
    assert all(
        row[name] == "kept"
        for row in collect_records(result_df)
        for name in EXTRA_COLUMNS
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    rows = [(1, "words", None), (2, "123", None)]
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    assert_rows_equal(corpus_pipeline.filter_language(spark, docs, ""), rows[:1])
