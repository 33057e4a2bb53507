"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.llm import (
    chat,
    decontamination,
    hard_negatives,
    licences,
    manifest,
    minhash,
    packing,
    quality,
    repeats,
    sharding,
    top_k,
    toxicity,
)
from halfhourly.llm.frames import stored, to_utf8_bytes
from halfhourly.llm.token_counts import count_tokens
from halfhourly.llm.vectors import quantise
from halfhourly.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
N_SHARDS = 16
PASSAGE_WORDS = 50

# The DuckDB SQL equivalent of ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from toxicity model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.Model:
    return toxicity.fit(
        documents, read(spark, data_dir, "labels").where(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out."""
    documents = read(spark, data_dir, "documents")
    scored = toxicity.with_toxicity(
        documents, fit_toxicity_model(spark, documents, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with the spans to train on."""
    rendered = chat.rotate_perspectives(read(spark, data_dir, "conversations"))
    return rendered.withColumn("n_turns", F.size("messages")).drop("messages")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a 0.85 similarity threshold."""
    settings = minhash.MinHashSettings(shingle_words=3, threshold=0.85)
    return minhash.near_duplicates(read(spark, data_dir, "documents"), settings)


def pack_documents(documents: DataFrame, with_ids: bool) -> DataFrame:
    """Return each piece's training sequence position, token id checksum and, optionally, ids."""
    pieces = packing.tokenise_into_pieces(documents, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    meta_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_cols = ["ids"] if with_ids else []
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *meta_cols, *token_cols
    )
    return packing.pack(pieces, SEQUENCE_TOKENS).select(
        *meta_cols, "sequence_id", "offset", *token_cols
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return pack_documents(read(spark, data_dir, "documents"), with_ids=False)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences named or quoted in each document."""
    return licences.scan_licences(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantised inner product."""
    vector = quantise("embedding", 256).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than a training sequence."""
    counts = count_tokens(read(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched items and minimum edit distance."""
    documents = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.with_leaks(documents, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.array_min("leaks.distance").alias("edit_distance"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after adding a 17th."""
    metadata = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = sharding.shard_for_key("doc_id", N_SHARDS + 1).alias("grown_shard")
    sharded = sharding.with_shards(metadata, "doc_id", N_SHARDS)
    return sharded.select(*metadata.columns, "shard", "slot", new_shard)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per document, the effect of removing all repeated substrings of 400+ bytes.

    Also flag documents with repeated passages of 50+ words, and return ``text`` with those removed.
    """
    documents = read(spark, data_dir, "documents")
    annotated = repeats.with_repeats_and_passages(
        documents, repeats.RepeatSettings(400), PASSAGE_WORDS
    )
    n_removed = F.aggregate(
        "repeats", F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    return annotated.select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(repeats.bytes_without_repeats(), 256).alias("kept_sha256"),
        F.expr("text IS DISTINCT FROM without_passages AS has_repeated_passage"),
        F.col("without_passages").alias("text"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, holding out 20% of labels from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    features = quality.with_statistics(read(spark, data_dir, "documents"))
    features = stored(features.select("doc_id", "statistics"), "statistics")
    model = quality.fit(features, read(spark, data_dir, "labels").where(~held_out))
    scored = quality.with_quality_score(features, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five positives, each with three hard negatives, for every 50th labelled embedding."""
    vectors = embeddings.select(
        "vec_id", "label", quantise("embedding", 256).alias("vector")
    )
    return hard_negatives.mine_hard_negatives(vectors.where("vec_id % 50 = 0"), vectors)


def verify_copy(documents: DataFrame, copy: DataFrame) -> DataFrame:
    """Verify each row of a copy against the documents' manifest, adding a digest of its proof."""
    verified = manifest.verify(manifest.build(documents), copy)
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    with_digest = verified.withColumn("proof", F.sha2(F.array_join(siblings, ""), 256))
    return with_digest.withColumnRenamed("proof", "proof_sha256")
