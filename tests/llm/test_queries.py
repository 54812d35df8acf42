"""End-to-end tests for the predefined queries and the corpus pipeline."""

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortwise.llm import queries
from cohortwise.plans.frames import create_local_dataframe
from cohortwise.plans.staging import stage
from cohortwise.sources.tables import table_path
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    embeddings,
    junk,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}


def assert_equals_sql(actual_df, sql, data_dir, table):
    with duckdb.connect() as connection:
        connection.register(
            table,
            queries.read_corpus_table(
                actual_df.sparkSession, data_dir, table
            ).toArrow(),
        )
        expected = connection.sql(sql)
        assert_same_rows(
            collect_rows(actual_df.select(*expected.columns)), expected.fetchall()
        )


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        pytest.param(
            queries.nearest_vectors,
            queries.NEAREST_VECTORS_SQL,
            "embeddings",
            id="nearest",
        ),
        pytest.param(
            queries.archived_pages, queries.PAGE_STORAGE_SQL, "pages", id="archived"
        ),
        pytest.param(
            queries.source_mix, queries.SOURCE_TARGETS_SQL, "documents", id="mix"
        ),
    ],
)
def test_query_matches_reference_sql(spark, realistic_dir, query, sql, table):
    assert_equals_sql(query(spark, realistic_dir), sql, realistic_dir, table)


def test_duplicate_embeddings_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    centroids = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(40)]
    rows = [
        (n, [x + rng.gauss(0, 0.1) for x in rng.choice(centroids)], n % 2)
        for n in range(200)
    ]
    embeddings(spark, rows, "float").write.parquet(table_path(tmp_path, "embeddings"))
    assert_equals_sql(
        queries.duplicate_embeddings(spark, tmp_path),
        queries.COSINE_LINKS_SQL,
        tmp_path,
        "embeddings",
    )


def test_token_queries_match_reference_tokenizers(
    spark, realistic_dir, tokenizer, encoding
):
    texts = collect_rows(
        queries.read_corpus_table(spark, realistic_dir, "documents").select(
            "doc_id", "text"
        )
    )

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    counts = [
        (n, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for n, text in texts
    ]
    assert_same_rows(
        collect_rows(queries.token_counts(spark, realistic_dir)),
        [(*row, row[2] > 512) for row in counts],
    )
    encoded = [(n, encoding.encode_ordinary(text), text) for n, text in texts]
    expected = [
        (n, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for n, ids, text in encoded
    ]
    assert_same_rows(
        collect_rows(queries.token_digests(spark, realistic_dir)), expected
    )


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "fold", "folds"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 2, 4),
        (queries.document_quality, "labels", "quality", "predicted", 1, 3),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, realistic_dir, tmp_path, query, table, truth, prediction, fold, folds
):
    tables = {
        name: queries.read_corpus_table(spark, realistic_dir, name)
        for name in ("documents", "labels")
    }
    true_labels = dict(collect_rows(tables[table].select("doc_id", truth)))
    actual = query(spark, realistic_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in actual
    )
    is_correct = [
        row[prediction] == true_labels[row.doc_id]
        for row in actual
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0

    is_held_out = F.col("doc_id").isin([row.doc_id for row in actual if row.held_out])
    corrupted_label = F.when(
        is_held_out, F.lit("0").cast(dict(tables[table].dtypes)[truth])
    ).otherwise(F.col(truth))
    for name, df in {
        **tables,
        table: tables[table].withColumn(truth, corrupted_label),
    }.items():
        df.repartition(3).write.parquet(table_path(tmp_path, name))
    assert_same_rows(collect_rows(query(spark, tmp_path)), map(tuple, actual))


def test_low_quality_documents_are_less_similar_to_target(spark, realistic_dir):
    labels_df = queries.read_corpus_table(spark, realistic_dir, "labels")
    scored_df = queries.target_likeness(spark, realistic_dir).join(labels_df, "doc_id")
    medians = dict(collect_rows(scored_df.groupBy("quality").agg(F.median("score"))))
    assert medians[0] > medians[1] + 0.5


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path, encoding):
    rng = random.Random(2)
    clean_rows = [
        (n, prose(rng, 150), "aa", ["books", "web", None][n % 3]) for n in range(150)
    ]
    clean_rows += [
        (None, prose(rng, 150), None, "web"),
        (150, prose(rng, 30_000), "aa", "web"),
    ]
    low_quality_rows = [(200 + n, junk(rng, 150), "aa", "web") for n in range(90)]
    duplicate_rows = [
        clean_rows[0],
        (300, clean_rows[1][1], "aa", "web"),
        (301, clean_rows[2][1] + " kamo.", "aa", "books"),
    ]
    unknown_language_rows = [
        (400 + n, text, None, "web")
        for n, text in enumerate([*EDGE_CASE_TEXTS[:4], "12 34", "ไทย ไทย"])
    ]
    labels = [
        (n, int(n < 200), 0) for n, *_ in clean_rows[:120] + low_quality_rows[:70]
    ]
    create_local_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        table_path(tmp_path, "labels")
    )
    outputs = [
        with_conflicting_columns(
            documents(
                spark,
                clean_rows + low_quality_rows + duplicate_rows + unknown_language_rows,
            )
        )
    ]
    for name, transform in corpus_pipeline.STAGES:
        outputs.append(stage(transform(spark, outputs[-1], tmp_path), name))

    assert all(df.columns == outputs[0].columns for df in outputs[:-1])
    language_filtered, quality_filtered, deduplicated, mixed = (
        [row[:4] for row in collect_rows(df)] for df in outputs[1:-1]
    )
    assert_same_rows(language_filtered, clean_rows + low_quality_rows + duplicate_rows)
    assert_same_rows(quality_filtered, clean_rows + duplicate_rows)
    assert_same_rows(deduplicated, clean_rows)
    copy_counts = Counter(mixed)
    assert set(mixed) <= set(clean_rows) and {
        copy_counts[row] for row in clean_rows if row[3] == "books"
    } == {3}
    tokenized = collect_rows(outputs[-1].select("doc_id", "token_ids"))
    assert_same_rows(
        tokenized, [(n, encoding.encode_ordinary(text)) for n, text, *_ in mixed]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path, vocabulary_file):
    documents(spark, []).write.parquet(table_path(tmp_path, "documents"))
    create_local_dataframe(spark, [], LABELS_SCHEMA).write.parquet(
        table_path(tmp_path, "labels")
    )
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
