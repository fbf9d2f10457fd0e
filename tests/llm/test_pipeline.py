from collections import Counter

import corpus_pipeline
from newsmill.workspace import save_intermediate
from tests.llm.test_mixing import compute_expected_targets, words
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_simhash import expected_rows


def test_each_stage_consumes_previous_stage_output(spark, odd):
    docs_df, outputs = odd.frame, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = save_intermediate(stage(spark, docs_df, odd.tables_dir), name)
        assert docs_df.dtypes == odd.frame.dtypes
        outputs[name] = [row.asDict() for row in docs_df.collect()]
    id_counts = [
        Counter(row["doc_id"] for row in rows) for rows in (odd.rows, *outputs.values())
    ]
    assert id_counts[0] - id_counts[1] == Counter([1, 2, 3, 4])
    assert id_counts[1] - id_counts[2] == Counter([5, -7, None, *[12] * 6])
    assert set(id_counts[3]) == {
        canonical_id for *_, canonical_id in expected_rows(outputs["exact_dedup"])
    }
    assert 8 in id_counts[2] - id_counts[3]
    for source, target in compute_expected_targets(outputs["simhash_near_dedup"])[
        1
    ].items():
        source_rows = [
            row for row in outputs["source_mixing"] if row["source"] == source
        ]
        assert abs(sum(words(row["text"]) for row in source_rows) - target) <= 0.5
        assert all(row["n_chars"] == len(row["text"]) for row in source_rows)
    assert_valid_packing(
        corpus_pipeline.run(spark, odd.tables_dir).collect(), outputs["source_mixing"]
    )


def test_clean_documents_pass_language_filter(spark, sample):
    filtered_df = corpus_pipeline.identify_language(
        spark, sample.frame, sample.tables_dir
    )
    assert filtered_df.count() == len(sample.rows)


def test_empty_corpus_produces_no_pieces(spark, empty):
    pieces_df = corpus_pipeline.run(spark, empty.tables_dir)
    assert pieces_df.count() == 0 and {"doc_id", "sequence_id", "token_ids"} <= set(
        pieces_df.columns
    )
