"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings.

Each query returns an audit table, with large text and token ID columns replaced by hashes so runs can be compared.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    isnotnull,
    length,
    lower,
    sha2,
    size,
)

from dawncast.llm import (
    bpe,
    exact_dedup,
    packing,
    pivot_index,
    ranked_search,
    simhash,
    token_files,
    toxicity,
)
from dawncast.llm.cross_entropy import cross_entropy_difference
from dawncast.llm.filter_audit import audit_filters, text_metrics
from dawncast.llm.repeated_passages import remove_repeated_passages
from dawncast.llm.token_counts import count_tokens
from dawncast.llm.tokenizing import vocabulary_path
from dawncast.session import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
PASSAGE_WORDS = 50
TOXICITY_THRESHOLD = 0.7
MIN_COSINE = 0.98
N_MATCHES = 20
TOKEN_LIMIT = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet file or directory from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic one-third holdout set, whose labels must not be used for training."""
    return crc32(doc_id.cast("string")) % 3 == 1


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels for ``docs``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out(col("doc_id"))))


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token ``ids`` and their checksum."""
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    lang_col = "lang" if "lang" in docs.columns else None
    pieces = packing.pack_by_retrieval(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, group_col=lang_col
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def bm25_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 1,024-token sequences and return the position of each document piece."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its connected component of near-duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token shards, read them back and return a per-document summary."""
    shard_dir = output_dir or new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, shard_dir, vocabulary_path(TOKENIZER_FILE, tokenizer_dir), end_id=2
    )
    return token_files.read_token_files(spark, shard_dir).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, vocabulary_path(RANKS_FILE, tokenizer_dir), also_decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus; lower is better."""
    high_quality = (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .groupBy("doc_id")
        .count()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Avoid a broadcast join because the labels table grows with the corpus.
    labelled_docs = docs.join(high_quality.hint("shuffle_hash"), "doc_id", "left")
    return cross_entropy_difference(labelled_docs, is_target=isnotnull("count"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, with a holdout flag for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, fit_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the smallest ID reachable via those matches."""
    return pivot_index.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID to keep, ignoring ASCII case."""
    groups = exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents and return word counts and a hash of each remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        PASSAGE_WORDS,
        keep_spacing=False,
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item as candidates for contamination checks."""
    index = ranked_search.build_index(read_table(spark, data_dir, "documents"))
    return ranked_search.search(
        index, read_table(spark, data_dir, "benchmark"), N_MATCHES
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def filter_interactions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Audit every ordering of the length, repetition, uppercase, symbol and duplicate filters, per language."""
    metrics = text_metrics("text")
    filters = {
        "A": metrics["n_words"] < 200,
        "B": 100 * metrics["n_distinct_words"] < 50 * metrics["n_words"],
        "C": 100 * metrics["n_capitals"] > 3 * length("text").cast("long"),
        "D": col("text").rlike(r"[#$%&*|]"),
    }
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return audit_filters(
        spark, f"{data_dir}/documents.parquet", filters, "E", labels, state_dir
    )


# Naive DuckDB SQL reference implementations of some of the queries above. Tests compare them with the Spark results.

EXACT_COPIES_SQL = """
WITH digested AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM digested
WINDOW copies AS (PARTITION BY text_sha256)
"""

PASSAGE_REMOVAL_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS passage
    FROM numbered
), judged AS (
    SELECT *, coalesce(place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT split.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row_no)
GROUP BY row_no, split.doc_id
"""

BENCHMARK_MATCHES_SQL = r"""
WITH split AS (
    SELECT * EXCLUDE (text), unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT true AS is_document, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
        UNION ALL SELECT false, row_number() OVER (), item_id, text FROM benchmark
    )
), counted AS MATERIALIZED (
    SELECT *, count(*) AS tf FROM split GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT row_no) AS n_documents, sum(tf)::BIGINT AS n_terms FROM counted WHERE is_document
), postings AS (
    SELECT row_no, id, term, tf,
        floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        75 + 25 * sum(tf) OVER (PARTITION BY row_no) * n_documents // n_terms AS relative_length
    FROM counted, corpus
    WHERE is_document
), scored AS (
    SELECT item.row_no AS item_no, item.id AS item_id, p.id AS doc_id,
        sum(item.tf * weight * (1000000000 * p.tf // (1000 * p.tf + 12 * relative_length)))::BIGINT AS score
    FROM counted item JOIN postings p USING (term)
    WHERE NOT is_document
    GROUP BY item.row_no, item.id, p.row_no, p.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
"""

FILTER_INTERACTIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        if(len(words) < 200, 'A', '') || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
            || if(100 * length(regexp_replace(body, '[^A-Z]+', '', 'g')) > 3 * length(body), 'C', '')
            || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
            || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM split
), alike AS (
    SELECT *, count(*) AS n FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), steps AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.l, b.l, c.l, d.l, e.l]) = 5
), applied AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM alike, steps
), counted AS (
    SELECT part, filter_order, step,
        sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept, sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
        sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
        sum(if(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT gone AND good, n, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT gone AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM applied
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""
