"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of name. Every stage processes texts of any
length without truncation, accepts null ids and texts, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.llm import decontamination, minhash, queries, repeats, toxicity
from halfhourly.llm.frames import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``.

    Rows with null or empty text are kept. Duplicate rows are kept or dropped together, and a long
    document is scored by its most toxic chunk.
    """
    model = queries.fit_toxicity_model(spark, docs, sf_dir)
    scored_df = toxicity.with_toxicity(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.where("predicted = 0 OR nvl(text, '') = ''").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts at 80% five-word shingle similarity, keeping the smallest id.

    Rows with blank text or a null id never match other rows and are kept. Exact duplicate rows are
    reduced to one.
    """
    return minhash.drop_near_duplicates(
        docs, minhash.MinHashSettings(shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage, and drop documents left empty.

    Both copies of a duplicate row are dropped if it meets the minimum passage length; shorter and
    null texts are kept. If present, ``n_chars`` is capped at the remaining text length.
    """
    trimmed_df = repeats.drop_repeated_passages(docs, queries.PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return trimmed_df
    n_chars = F.when(F.length("text") < F.col("n_chars"), F.length("text"))
    return trimmed_df.withColumn("n_chars", n_chars.otherwise(F.col("n_chars")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Rows without text are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk's token ids and position.

    A row without text yields a single end-of-document token, a long document is split into several
    chunks, and duplicate rows are each packed.
    """
    return queries.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
