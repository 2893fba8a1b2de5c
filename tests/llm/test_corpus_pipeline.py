"""End-to-end tests for the corpus pipeline, checking that each stage's output feeds the next."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sideline.llm.pieces import load_piece_model
from sideline.runtime import stored
from sideline.sources.tables import read_table
from tests.llm.test_minhash import brute_force_groups


def test_each_stage_produces_expected_output(spark, data_dir, duck, monkeypatch):
    stage_outputs = []

    def store_and_capture(df):
        stage_outputs.append(stored(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    assert corpus_pipeline.run(spark, data_dir) is stage_outputs[-1]
    high_quality, non_toxic, deduplicated, mixed, encoded = (
        df.toPandas() for df in stage_outputs
    )
    documents, labels = (
        duck.sql(f"FROM {name}").df() for name in ("documents", "labels")
    )
    for output in (high_quality, non_toxic, deduplicated, mixed):
        assert list(output) == list(documents) and len(output.merge(documents)) == len(
            output
        )

    def retention_rate(condition, output):
        return labels.query(condition).doc_id.isin(output.doc_id).mean()

    assert retention_rate("quality == 0", high_quality) <= 0.05
    assert retention_rate("quality == 1 and toxic == 1", non_toxic) <= 0.3
    assert retention_rate("quality == 1 and toxic == 0", non_toxic) >= 0.98
    expected_groups = brute_force_groups(
        list(zip(non_toxic.doc_id, non_toxic.text, strict=True))
    )
    assert sorted(deduplicated.doc_id) == sorted(
        id_ for id_, _, _, is_kept in expected_groups if is_kept
    )
    assert (
        set(mixed.doc_id) < set(deduplicated.doc_id)
        and mixed.doc_id.value_counts().max() == 2
    )

    processor = SentencePieceProcessor(model_proto=load_piece_model().serialized)
    decoded = [processor.decode(list(map(int, ids))) for ids in encoded.token_ids]
    assert sorted(decoded) == sorted(mixed.text)


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, tiny_data_dir, table):
    schema = read_table(spark, tiny_data_dir, "documents").schema
    rows = [(None,) * 5, (1, None, None, None, None), (2, "", "en", "", 0)] * 2
    input_df = table(schema, *rows).selectExpr(
        "*", "1 AS score", "2 AS n_tokens", "3 AS kept"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, input_df, tiny_data_dir)
        assert output_df.columns == input_df.columns and set(
            output_df.collect()
        ) <= set(input_df.collect())
    assert (
        corpus_pipeline.tokenize(spark, input_df, tiny_data_dir)
        .where("n_tokens = 0")
        .count()
        == 6
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(schema), tiny_data_dir).collect() == []
