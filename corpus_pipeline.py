"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of input
tables. All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stationlake.llm.mixing import plan_mix
from stationlake.llm.packing import SEQUENCE_LENGTH, pack_pieces
from stationlake.llm.queries import END_ID, VOCABULARY, read_table
from stationlake.llm.repeats import remove_repeats
from stationlake.llm.simhash import drop_near_duplicates
from stationlake.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from stationlake.llm.toxicity import drop_toxic, fit_toxicity
from stationlake.storage.scratch import stored

# Approximate size of a 50-word passage, assuming short words.
PASSAGE_BYTES = 250


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id in each SimHash group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop any documents left empty."""
    return remove_repeats(docs, PASSAGE_BYTES)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row per sampled document copy."""
    return plan_mix(docs).documents()


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, then pack the chunks into training sequences."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(VOCABULARY), SEQUENCE_LENGTH, END_ID
    )
    return pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
