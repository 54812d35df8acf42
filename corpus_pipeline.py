"""Build a tokenised training mix from raw documents.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` applied to the full output of the previous stage.
All but the last return rows of ``docs`` unchanged, including any extra columns; empty input gives empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cohortwise.llm import jaccard, language, mixing, quality
from cohortwise.llm.queries import SOURCE_WEIGHTS, encode_and_decode, read_corpus_table
from cohortwise.plans.staging import stage
from cohortwise.session import build_session
from cohortwise.sources.output import validate_overwrite_path, write_parquet


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the corpus languages.

    Documents with a null ``lang`` are classified like any other. If every ``lang`` is null, the result is empty.
    """
    return language.filter_known_languages(docs, language.fit_language_filters(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop documents that score below 0.5.

    Null text is treated as empty. If no document has a label, all are kept.
    """
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near duplicates, keeping one row with each group's smallest id.

    Null and blank texts are never treated as duplicates.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights, dropping documents or repeating them up to three times with the same id.

    A null source counts as a separate source. Null and blank texts are dropped.
    """
    return mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and of the decoded text. Null text produces no ids."""
    return encode_and_decode(docs)


STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to a tokenised training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_path",
        help="where to write the token ids; earlier output there is replaced",
    )
    args, spark = parser.parse_args(), build_session()
    validate_overwrite_path(spark, args.output_path)
    write_parquet(run(spark, args.data_dir), args.output_path)


if __name__ == "__main__":
    main()
