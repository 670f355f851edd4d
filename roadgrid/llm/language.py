"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.ngrams import hashed_ngrams
from roadgrid.llm.samples import label_sample

ORDERS = (1, 2, 3)
BITS = 16


class LanguageModel:
    """Log-probabilities of n-gram buckets (rows) by language (columns), and the languages' log-priors."""

    def __init__(self, languages: list[str], priors: np.ndarray, log_probabilities: np.ndarray):
        self.languages = languages
        self.priors = priors
        self.log_probabilities = log_probabilities

    def log_scores(self, texts: pd.Series) -> np.ndarray:
        """Joint log-probability of every text (rows) and language (columns)."""
        scores = np.tile(self.priors, (len(texts), 1))
        for owners, starts, ngrams in hashed_ngrams(texts, ORDERS, BITS):
            for ids in ngrams:
                np.add.at(scores, owners, np.add.reduceat(self.log_probabilities[ids], starts, axis=0, dtype=np.float64))
        return scores


def fit_languages(
    docs: DataFrame, sample_per_language: int = 4000, smoothing: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """Learn a model from about `sample_per_language` labelled rows of each language.

    Rows with a null text or language are not learned from. The n-grams are
    counted in the tasks that read the texts; the driver gets the counts of at
    most 2**16 buckets a language.
    """
    sample, counts = label_sample(
        docs.select(id_col, text_col, lang_col).where(F.col(text_col).isNotNull()), lang_col, id_col, sample_per_language
    )
    languages = sorted(counts)
    place = {language: k for k, language in enumerate(languages)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(place), (1 << BITS) + 1), dtype=np.int64)
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for _, _, ngrams in hashed_ngrams(texts, ORDERS, BITS):
                    for ids in ngrams:
                        total[place[language]] += np.bincount(ids, minlength=total.shape[1])
        language, bucket = np.nonzero(total[:, :-1])
        yield pd.DataFrame({"language": language, "bucket": bucket, "n": total[language, bucket]})

    found = (
        sample.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .mapInPandas(count, "language int, bucket int, n long")
        .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    ) if languages else pd.DataFrame({"language": [], "bucket": [], "n": []}, dtype="int64")
    matrix = np.full(((1 << BITS) + 1, len(languages)), smoothing)
    matrix[found["bucket"], found["language"]] += found["n"]
    matrix = np.log(matrix / matrix[:-1].sum(axis=0)) if languages else matrix
    matrix[-1] = 0.0
    priors = np.log(np.array([counts[language] for language in languages], dtype=float) / max(1, sum(counts.values())))
    return LanguageModel(languages, priors, matrix.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and `score`, the language's posterior probability, replacing columns of these names.

    A text that is null or has no letter is `und` with score 0, as is every
    text if the model has no language. Equal scores go to the first language
    by name. The log-probability matrix (256 KB a language) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(**shared.value)
        names = np.array(model.languages, dtype=object)
        for texts in batches:
            scores = model.log_scores(texts)
            best = scores.argmax(axis=1)
            top = scores[np.arange(len(best)), best]
            yield pd.DataFrame({"language": names[best], "score": 1 / np.exp(scores - top[:, None]).sum(axis=1)})

    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    return (
        docs.withColumn("lang_pred", predict(F.col(text_col)) if model.languages else F.lit(None).cast("struct<language:string,score:double>"))
        .withColumns({
            "lang_pred": F.when(known, F.col("lang_pred.language")).otherwise("und"),
            "score": F.when(known, F.col("lang_pred.score")).otherwise(0.0),
        })
    )
