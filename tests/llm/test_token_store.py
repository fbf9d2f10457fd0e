import pyarrow.parquet as pq
import pytest

from newsmill.llm import queries
from newsmill.llm.token_store import TokenStore
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import document, id_checksum, library_ids


@pytest.fixture(scope="module")
def folder(spark, sample, tokenizer, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    TokenStore(spark, str(store_dir)).write(sample.frame, tokenizer, 0, 100_000, 20_000)
    return store_dir


def test_documents_round_trip_in_id_order(spark, corpus):
    expected, start = [], 0
    for row in sorted(
        corpus.rows, key=lambda row: (row["doc_id"] is None, row["doc_id"])
    ):
        ids = [*library_ids(row["text"]), 0]
        expected.append((row["doc_id"], start, len(ids), id_checksum(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, corpus.tables_dir), expected)


def test_texts_with_same_id_are_stored_contiguously(spark, corpus_of):
    documents = [
        document(5, "one text"),
        document(9, "last"),
        document(5, "and another text"),
    ]
    stored = rows(queries.stored_token_ids(spark, corpus_of(documents).tables_dir))
    assert [start for _, start, _, _ in stored] == [
        0,
        stored[0][2],
        stored[0][2] + stored[1][2],
    ]
    assert {row[3] for row in stored} == {
        id_checksum([*library_ids(r[1]), 0]) for r in documents
    }


def test_files_are_sorted_encoded_and_indexed(folder, sample):
    files = [pq.ParquetFile(path) for path in sorted(folder.glob("tokens/*.parquet"))]
    ids = [n for file in files for n in file.read(["doc_id"])["doc_id"].to_pylist()]
    assert ids == sorted(row["doc_id"] for row in sample.rows)
    for file in files:
        row_groups = map(file.read_row_group, range(file.num_row_groups))
        offset_buckets = [
            {n // 100_000 for n in group["shard_start"].to_pylist()}
            for group in row_groups
        ]
        assert len(offset_buckets) > 1 and offset_buckets == [
            {n} for n in range(len(offset_buckets))
        ]
    doc_id, *_, token_ids = map(files[0].metadata.row_group(0).column, range(5))
    assert (
        "DELTA_BINARY_PACKED" in doc_id.encodings
        and "RLE_DICTIONARY" in token_ids.encodings
    )
    assert doc_id.has_column_index and token_ids.has_offset_index


def test_reads_arbitrary_token_ranges(spark, folder):
    store = TokenStore(spark, str(folder))
    stream = [
        n for _, ids in rows(store.documents(), "start", "token_ids") for n in ids
    ]
    second_shard_start = rows(store.shards(), "start")[1][0]
    end = len(stream)
    for low, high in [
        (3, 9),
        (second_shard_start - 5000, second_shard_start + 1),
        (end - 2, end + 9),
        (5, 5),
    ]:
        pieces = rows(store.token_range(low, high), "start", "token_ids")
        assert [n for _, ids in pieces for n in ids] == stream[low:high]


def test_reads_use_predicate_pushdown_and_column_pruning(spark, folder, capsys):
    documents_df = TokenStore(spark, str(folder)).documents()
    documents_df.filter("doc_id = 5").select("start", "n_tokens").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,5)" in plan and "token_ids" not in plan
