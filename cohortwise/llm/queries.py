"""Queries that apply each operator to a full table in a data directory, as ``(spark, data_dir) -> DataFrame``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import bpe, jaccard, language, mixing, quality, warc
from cohortwise.llm.embedding_dedup import find_embedding_duplicates
from cohortwise.llm.lm_scoring import cross_entropy_difference
from cohortwise.llm.token_counts import with_token_counts
from cohortwise.llm.top_k import top_inner_products
from cohortwise.llm.vectors import is_finite
from cohortwise.plans.staging import create_scratch_dir
from cohortwise.sources import folders
from cohortwise.sources.tables import table_path

CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (5, 2, 1)

# DuckDB reference queries for the parts of each result that are easy to express in SQL. Tests compare against these.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM (
    SELECT asking.vec_id AS query_id, item.vec_id, list_inner_product(asking.steps, item.steps)::BIGINT AS score
    FROM vectors asking JOIN vectors item ON asking.vec_id <> item.vec_id
    WHERE asking.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""
COSINE_LINKS_SQL = """
SELECT own.vec_id, count(other.vec_id) AS n_links
FROM embeddings own
LEFT JOIN embeddings other
  ON own.label = other.label AND own.vec_id <> other.vec_id
 AND list_cosine_similarity(own.embedding::DOUBLE[], other.embedding::DOUBLE[]) >= 0.93
GROUP BY own.vec_id
"""
PAGE_STORAGE_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type
FROM pages
"""
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
),
-- The words per unit of weight if all sources that reach their cap sooner than this one are capped.
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
           / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` without enforcing a schema."""
    return spark.read.parquet(folders.escape_glob(table_path(data_dir, name)))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds '{name}', or set TOKENIZER_DIR to it"
        )
    return os.path.join(directory, name)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given deterministic fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth vector, after quantising to steps of 1/256."""
    quantised = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * 256)
    )
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.filter(is_finite(F.col("embedding"))).select(
        "vec_id", quantised.alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = with_token_counts(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents when fitting the filters."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    filters = language.fit_language_filters(docs.filter(~held_out))
    return language.with_language(docs, filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a third of the labels when training the model."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, with SHA-256 digests of the ids and of the decoded bytes."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.with_round_trip(docs, ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for comparing tokenised corpora."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors linked by a cosine similarity of at least 0.93, and pick one to keep per cluster."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, using high-quality, non-toxic documents as the target."""
    target_ids = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), target_ids
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archives = warc.write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        create_scratch_dir(spark, "archives"),
    )
    records = warc.resolve_revisits(warc.read_warc(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("text_digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled from each document for a corpus-sized mix, with at most three copies per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
