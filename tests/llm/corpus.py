"""Helpers for building small test corpora. All texts, languages and vectors are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.plans.frames import create_local_dataframe

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
EMBEDDINGS_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}

SYLLABLES = {
    "aa": "ka mo ri ta nu se ko mi ha to ru na".split(),
    "bb": "sch ung ei ber keit ach ö ver lich tz ge na".split(),
    "cc": "ció mente os ar ñ que ga ie do rr ez ta".split(),
    "dd": "по ни ко ра ст ль ва ще ды юн".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "1234 -- 56",
    "it's  they'LL 'tis ''s x'sy 9'd\n've 'm'm",
    "trailing space ",
    "   mixed　 white\x1c\x85space  \n",
    "naïve é ミル 😀😀 ½ ٣ \x00 İẞ",
    "a<|endoftext|> b <|endoftext|><|endoftext|>",
]
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score Predicted lang_pred n_tokens n_bytes token_ids decoded id node digest vector norm block rank size target "
    "taken copies unit origin key row repeat kept class_id n_links chunk draw features page payload weight"
).split() + ["odd.name `x`"]


def prose(chance: random.Random, words: int, lang: str = "aa") -> str:
    """Generate random sentences in one of the synthetic languages."""

    def generate_word() -> str:
        return "".join(
            chance.choices(SYLLABLES[lang], k=chance.randint(1, 3))
        ) + chance.choice([""] * 9 + [",", "."])

    return " ".join(generate_word() for _ in range(words)).capitalize()


def junk(chance: random.Random, words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    base_words = prose(chance, words).split()
    return " ".join(
        chance.choice(
            [
                [f"{w.upper()}!!" for w in base_words],
                [f"{w} | $$" for w in base_words],
                base_words[:1] * words,
            ]
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) rows. Trailing columns may be omitted."""
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def embeddings(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "double"
) -> DataFrame:
    """Create an embeddings DataFrame from (vec_id, embedding, label) rows."""
    return create_local_dataframe(
        spark, rows, {**EMBEDDINGS_SCHEMA, "embedding": f"array<{element_type}>"}
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def compute_degrees_and_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> tuple[list[int], Mapping[int, set[int]]]:
    """Return the degree and connected component of each node. Nodes are numbered from 0."""
    degrees = [0] * n_nodes
    components = {node: {node} for node in range(n_nodes)}
    for left, right in edges:
        degrees[left] += 1
        degrees[right] += 1
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return degrees, components


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
