"""From raw documents to a training mix: language, duplicates, benchmark text, secrets, source weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.llm.language import fit_languages, identify_language
from roadgrid.llm.mixing import mix_sources
from roadgrid.llm.overlap import find_benchmark_text, is_contaminated
from roadgrid.llm.secret_scan import find_secrets, redact
from roadgrid.llm.simhash import near_duplicates
from roadgrid.sources.saved import saved


#: Languages of the training mix.
LANGUAGES = ("en",)


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in one of LANGUAGES, whatever their label says.

    Null texts and texts without a letter have no language and go. Equal rows stay or go together.
    """
    found = identify_language(docs, fit_languages(docs))
    return found.where(F.col("lang_pred").isin(*LANGUAGES)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows with the same id stay or go together; rows with a null id stay.
    """
    groups = near_duplicates(docs, shingle=3, max_bits=2)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text. Null texts have none; equal rows stay or go together."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(~is_contaminated()).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays, null texts and repeated rows too."""
    found = find_secrets(docs)
    return (
        found.withColumn("text", redact(F.col("text"), F.col("secrets")))
        .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the mix takes words of; `taken` says how many, repeats counted. Null texts have no words."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_contaminated),
    ("secrets", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
