"""Allow and block rules on URLs, matched by host and path prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column, labels: Column) -> Column:
    """The host and its parent domains, of at most `labels` labels."""
    parts = F.split(host, r"\.", -1)
    longest = F.least(F.size(parts), labels)
    return F.transform(
        F.sequence(F.lit(1), longest), lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), ".")
    )


def path_folders(path: Column, depth: Column) -> Column:
    """The empty prefix and the prefixes that end with a slash, of at most `depth` slashes."""
    parts = F.split(path, "/", -1)
    deepest = F.least(F.size(parts) - 1, depth)
    return F.transform(
        F.sequence(F.lit(0), deepest),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row, replacing columns of these names.

    `rules` has columns host, path and verdict ("allow" or "block"). A rule
    fits its host and all subdomains if the URL's path starts with the rule's
    path. The longest fitting rule decides (by characters of host and path,
    then of host; at a tie "block" wins); where none fits, `rule` is null and
    the verdict is `otherwise`. A URL that is null or has no `://` has an empty
    host and path, which no rule fits. Rules with a null field are ignored.

    Each distinct host and path is expanded into its parent domains times its
    folders, no deeper than some rule goes. These meet the rules in an equality
    join on 32 bits of their SHA-256 digest, and the full digest confirms.
    """
    digest = lambda host, folder: F.sha2(F.concat_ws("\n", host, folder), 256)
    rules = rules.select("host", "path", "verdict").dropna().where("host <> ''").distinct().select(
        lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        F.regexp_extract("path", "^(?s)(.*/)?", 0).alias("folder"),
    ).withColumn("rule_digest", digest(F.col("rule_host"), F.col("folder")))
    labels, depth = rules.agg(
        F.max(F.size(F.split("rule_host", r"\.", -1))), F.max(F.size(F.split("folder", "/", -1)) - 1)
    ).first()

    urls = pages.select(url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    expressions = (
        urls.where(F.lit(bool(labels)) & (F.col("host") != ""))
        .withColumn("suffix", F.explode(host_suffixes(F.col("host"), F.lit(labels or 0))))
        .withColumn("folder", F.explode(path_folders(F.col("path"), F.lit(depth or 0))))
        .select("host", "path", digest(F.col("suffix"), F.col("folder")).alias("digest"))
    )
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"),
    )
    decided = (
        expressions.withColumn("short", F.left("digest", F.lit(8)))
        .join(rules.withColumn("short", F.left("rule_digest", F.lit(8))), "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", F.col("rule_path")))
        .groupBy(F.struct("host", "path").alias("url")).agg(F.max(rank).alias("__best"))
        .select(F.col("url.host").alias("__host"), F.col("url.path").alias("__path"), "__best")
    )
    return (
        pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
        .join(decided, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")), "left")
        .withColumns({"rule": F.col("__best.rule"), "verdict": F.coalesce("__best.verdict", F.lit(otherwise))})
        .drop("__host", "__path", "__best")
    )
