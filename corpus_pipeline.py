"""Corpus preprocessing pipeline: filter toxic documents, deduplicate (exact, near and substring), and pack sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
preserve every column of ``docs``, including extra columns with arbitrary names. Null and empty texts are treated as the
same non-toxic text and deduplicated to one row. Long texts are not truncated, duplicate rows are removed in the second
stage, and empty input produces empty output. See each operator's docstring for how it orders null and tied ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import NumericType

from dawncast.llm import exact_dedup, queries, simhash, toxicity
from dawncast.llm.repeated_passages import remove_repeated_passages
from dawncast.session import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the ``labels`` table in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, queries.fit_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping one row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update ``n_chars`` if numeric, and drop texts that lose every word."""
    cleaned = remove_repeated_passages(docs, queries.PASSAGE_WORDS)
    is_modified = col("n_removed") > 0
    columns = {
        name: col("text") if name == "text" else col("source_row")[name]
        for name in docs.columns
    }
    if "n_chars" in columns and isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    remaining = cleaned.filter(~is_modified | (col("n_removed") < col("n_words")))
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and split them into chunks, packing related texts into the same sequences."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to ``<stage>.parquet`` and read back by the next stage.

    ``output_dir`` must not contain existing results. It defaults to a new directory on the session's shared storage.
    """
    base_dir = output_dir or new_scratch_path(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{base_dir}/{name}.parquet", compression="zstd"
        )
        docs = queries.read_table(spark, base_dir, name)
    return docs
