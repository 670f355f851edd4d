"""The corpus operators applied to whole tables: functions of (spark, data_dir) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.llm.collocations import find_collocations
from roadgrid.llm.language import fit_languages, identify_language
from roadgrid.llm.mixing import mix_sources
from roadgrid.llm.ngram_model import score_texts
from roadgrid.llm.overlap import find_benchmark_text, is_contaminated
from roadgrid.llm.repeated_text import remove_repeats
from roadgrid.llm.secret_scan import BASE_RULES, find_secrets
from roadgrid.llm.simhash import near_duplicates
from roadgrid.sources.saved import new_path
from roadgrid.llm.token_files import default_tokenizer, read_token_files, write_token_files
from roadgrid.llm.toxicity import fit_toxicity, score_toxicity
from roadgrid.llm.url_rules import judge_urls
from roadgrid.llm.vector_search import top_matches

#: Sites that a crawl lets in or keeps out, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number of every id, to hold documents out of training."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, where they are, and a digest of the base kinds' places."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select(
        "doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of one fold in four."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 3, 1 and 2 in turn."""
    mixed = mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold text of the benchmark's items, and how much of it."""
    found = find_benchmark_text(
        table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that never saw one fold in five."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under an n-gram model that never saw one fold in ten."""
    held_out = fold("doc_id", 10) == 0
    scored = score_texts(table(spark, data_dir, "documents").select("doc_id", "text"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return top_matches(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the passages of 100 bytes and more that occur earlier."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, written to compressed files and read back: where they start, how many, a checksum."""
    path = new_path(spark)
    write_token_files(table(spark, data_dir, "documents"), path, default_tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return find_collocations(table(spark, data_dir, "documents"))
