import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

import corpus_pipeline
from starledger.llm import queries
from starledger.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from starledger.sources.outputs import write_table
from tests.llm.corpora import generate_words, with_conflicting_columns


def write_data_folder(folder, **rows_by_table: list[tuple]) -> str:
    for source in (BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES):
        schema = to_arrow_schema(source.schema)
        records = [
            dict(zip(schema.names, row)) for row in rows_by_table.get(source.name, [])
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), source.path(folder))
    return str(folder)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    text_a, text_b, text_c, benchmark_text, long_text = (
        " ".join(generate_words(rng, count, "abcdef"))
        for count in (100, 100, 100, 30, 30_000)
    )
    texts = [text_a, None, "1 2 3", text_a.replace(" ", "\n"), text_b, f"{text_b} fade"]
    texts += [f"{text_c} {benchmark_text}", long_text]
    rows = [(doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)]
    rows += [
        rows[0],
        (None, text_c[:200], None, "web", 200),
        (8, "日本語のテキスト", None, "web", 8),
    ]
    data_dir = write_data_folder(
        tmp_path, documents=rows, benchmark=[(1, benchmark_text), (2, None)]
    )

    docs = with_conflicting_columns(DOCUMENTS.read(spark, data_dir))
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = write_table(stage(spark, docs, data_dir), f"{data_dir}/{name}")
        ids_by_stage[name] = sorted((row.doc_id for row in docs.collect()), key=str)
    assert set(ids_by_stage.pop("packing")) == {0, 4, 7, None}
    assert ids_by_stage == {
        "language_id": [0, 0, 3, 4, 5, 6, 7, None],
        "exact_dedup": [0, 4, 5, 6, 7, None],
        "jaccard_join": [0, 4, 6, 7, None],
        "decontamination": [0, 4, 7, None],
    }


def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_data_folder(tmp_path)
    jobs = [
        corpus_pipeline.run,
        queries.near_duplicate_groups,
        queries.exact_duplicate_groups,
        queries.corpus_languages,
        queries.personal_data_spans,
        queries.benchmark_contamination,
        queries.token_file_index,
        queries.url_verdicts,
        queries.language_model_scores,
        queries.packed_pieces,
        lambda session, folder: queries.chat_digests(
            CONVERSATIONS.read(session, folder)
        ),
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert not any(pool.map(lambda job: job(spark, data_dir).collect(), jobs))
