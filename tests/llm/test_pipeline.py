"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import corpus_pipeline
from ebbline.llm import stages
from ebbline.llm.inputs import SCHEMAS
from ebbline.sources.frames import create_small_df
from ebbline.sources.scratch import materialize
from tests.llm.corpus import edge_case_rows, generate_text, add_clashing_columns
from tests.support import to_sorted_tuples

BENCHMARK_ITEM = generate_text(500, 30)


def write_tables(spark, data_dir, **tables) -> str:
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 40)) for n in range(60)]
    toxic_rows = [(n, f"{generate_text(n, 40)} vermin") for n in range(60, 80)]
    injected_rows = [
        (80, clean_rows[0][1].replace(" ", "  ")),
        (81, f"{generate_text(81, 99)} {BENCHMARK_ITEM}"),
        (82, "Write to al@example.org"),
    ]
    rows = [
        (*row, None, "web", 1)
        for row in [
            *clean_rows,
            *toxic_rows,
            *injected_rows,
            *edge_case_rows(generate_text(83, 20)),
        ]
    ]
    labels = [(n, None, int(n >= 60)) for n in range(80)]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(0, BENCHMARK_ITEM), (1, None)],
    )

    docs, dropped_ids = (
        add_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in to_sorted_tuples(
                    input_docs.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            ]
        )
    assert dropped_ids == [
        list(range(60, 80)),
        [None, 80, 901, 902, 903, 904],
        [81],
        [],
    ]
    assert to_sorted_tuples(
        docs.filter("n_chars != 1"), "doc_id", "text", "n_chars"
    ) == [(82, "Write to [EMAIL]", 16)]
    assert to_sorted_tuples(
        stages.pack_sequences(spark, docs, data_dir), "doc_id"
    ) == to_sorted_tuples(docs, "doc_id")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run_pipeline(
        spark, write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert packed_df.isEmpty() and packed_df.columns[-2:] == ["sequence_id", "offset"]
