"""Turn landed documents into packed training sequences.

Five stages, each written to the shared folder before the next one reads it: documents in no
recognisable language go, exact copies go, one document of every near-duplicate group stays,
strings that still occur in several places are cut out, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliogrid.llm import exact_dedup, jobs, language_id, near_dedup, packing, substring_dedup
from heliogrid.llm.frames import stored
from heliogrid.session import run_folder

# A language is doubtful when the runner-up needs less than half a percent more bytes; texts
# with under 100 bytes of letters say too little to be doubted.
DOUBTFUL_MARGIN = 0.005
LEAST_LETTER_BYTES = 100

# Of 100 passages of 51 words, 99 take 250 bytes or more.
REPEATED_BYTES = 250


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or whose language is doubtful."""
    return language_id.keep_identified(docs, language_id.language_samples(docs), DOUBTFUL_MARGIN, LEAST_LETTER_BYTES)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs, run_folder(spark, "digest_index"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of about 50 words or more that occur elsewhere too."""
    return substring_dedup.drop_repeated_strings(docs, REPEATED_BYTES)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack_documents(docs, jobs.word_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
