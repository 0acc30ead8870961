"""Test that token files round-trip exactly and have the expected Parquet footer metadata."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.compare import get_physical_plan
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, document, generate_text
from tiffin.llm.encoding import TextEncoder, get_tokenizer_path
from tiffin.llm.token_files import TokenFileLayout, read_token_files, write_token_files

ROWS = [
    *(document(n * 37 % 400, generate_text(n, 150)) for n in range(400)),
    *EDGE_CASE_DOCUMENTS,
]
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\u00a0",
    "\x1c",
    "'s",
    "e",
    "\u0301",
    "Σ",
    "İ",
    "12",
    "<|endoftext|>",
    "한",
]


@pytest.mark.parametrize(
    ("encoding", "named"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_all_rows_sorted_with_configured_layout(
    spark, table, tokenizer_path, tmp_path, many_tasks, encoding, named
):
    output_dir = tmp_path / "tokens"
    layout = TokenFileLayout(encoding, 16 << 10, 2 << 10, page_rows=4)
    write_token_files(
        table(ROWS), str(output_dir), tokenizer_path, 1, ["source"], layout
    )
    files = [pq.ParquetFile(path) for path in sorted(output_dir.glob("*.parquet"))]
    written = [row for file in files for row in file.read().to_pylist()]

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = (
        (row[0], row[3], (*tokenizer.encode(row[1] or "").ids, 1)) for row in ROWS
    )
    actual = ((row["doc_id"], row["source"], tuple(row["ids"])) for row in written)
    assert Counter(actual) == Counter(expected)
    assert all(row["n_tokens"] == len(row["ids"]) for row in written)
    doc_ids = [-1 if row["doc_id"] is None else row["doc_id"] for row in written]
    assert doc_ids == sorted(doc_ids)

    row_groups = [
        file.metadata.row_group(n) for file in files for n in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files) > 1
    for row_group in row_groups:
        assert (
            named in row_group.column(3).encodings
            and row_group.column(3).has_offset_index
        )
        assert row_group.column(0).has_column_index

    filtered = read_token_files(spark, str(output_dir), (10, 12)).select(
        "doc_id", "n_tokens"
    )
    assert sorted(row.doc_id for row in filtered.collect()) == [10, 11, 12]
    assert "GreaterThanOrEqual(doc_id,10)" in get_physical_plan(
        filtered
    ) and "ids:" not in get_physical_plan(filtered)


def test_empty_input_writes_readable_table_and_overwrite_fails(
    spark, table, tokenizer_path, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(table([]), output_dir, tokenizer_path, 1)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(table(ROWS), output_dir, tokenizer_path, 1)
    with pytest.raises(ValueError, match="ids"):
        write_token_files(table(ROWS), output_dir, tokenizer_path, 1, ["ids"])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(database=None, deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            )
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_ids_match()


@pytest.mark.parametrize("awkward", ["~", "a~b", "~~", "～"])
def test_separator_collisions_do_not_change_token_ids(tokenizer_path, awkward):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    # NFKC maps the fullwidth tilde to the separator, so the collision only appears in the token IDs.
    tokenizer.normalizer = normalizers.NFKC()
    texts = [
        f"{generate_text(1, 100)} {awkward} {generate_text(2, 100)}",
        generate_text(3, 100),
    ]
    encoded = TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert encoded.to_pylist() == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]
