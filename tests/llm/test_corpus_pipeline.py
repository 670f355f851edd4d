"""Every stage of the corpus pipeline on made-up documents, odd rows and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = ["the river runs through the old town and the people walk there", "she said that they would come home with the children soon",
           "this is what we thought about when the weather was good"]
GERMAN = ["der fluss fließt durch die alte stadt und die leute gehen dort", "sie sagte dass sie bald mit den kindern nach hause kommen",
          "das ist es woran wir dachten als das wetter gut war"]
EXAM = "which of these planets is the largest one that moves around our own sun today"


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = f"{scratch}/pipeline"
    spark.createDataFrame([("q1", EXAM), (None, None), ("q2", "")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def frame(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, None if text is None else len(text)) for i, text, lang, source in rows], COLUMNS)


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def stage(name):
    return dict(STAGES)[name]


def test_language_stage_keeps_the_chosen_languages(spark, folder):
    rows = [(i, f"{text} {i}", lang, "web") for i, (text, lang) in enumerate([*[(t, "en") for t in ENGLISH], *[(t, "de") for t in GERMAN]] * 4)]
    wrong_label = (90, ENGLISH[0] + " and then", "de", "web")
    docs = frame(spark, [*rows, wrong_label, (91, None, "en", "web"), (92, "12 !", "en", "web"), (92, "12 !", "en", "web")])
    assert ids(stage("language")(spark, docs, folder)) == [*[i for i, _, lang, _ in rows if lang == "en"], 90]


def test_other_stages_decide_as_they_say(spark, folder):
    copy = ENGLISH[1] + " again"
    docs = frame(spark, [(1, ENGLISH[0], "en", "web"), (2, copy, "en", "web"), (3, copy.upper(), "en", None), (4, f"answer: {EXAM}", "en", "web"),
                         (5, "the token = abc123def456 is made up", "en", "web"), (6, None, None, None)])
    assert ids(stage("near duplicates")(spark, docs, folder)) == [1, 2, 4, 5, 6]
    assert ids(stage("benchmark text")(spark, docs, folder)) == [1, 2, 3, 5, 6]
    masked = {r.doc_id: (r.text, r.n_chars) for r in stage("secrets")(spark, docs, folder).collect()}
    assert "abc123def456" not in masked[5][0] and len(masked[5][0]) == masked[5][1] and masked[1][0] == ENGLISH[0] and masked[6] == (None, None)
    mixed = stage("source mix")(spark, docs, folder)
    assert 6 not in ids(mixed) and mixed.where("taken <= 0 OR taken > 2 * size").count() == 0


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, folder, name):
    """Columns are named like those the operators add."""
    odd = frame(spark, [(1, None, None, None), (2, "", "en", "a"), (3, "x", "en", "a"), (3, "x", "en", "a"), (None, "no id", None, "b"),
                        (4, "long " * 60_000, "en", "b")])
    odd = odd.withColumns({c: F.lit("mine") for c in ("lang_pred", "component_id", "secrets", "overlap", "best", "row", "n")})
    for docs in (odd, odd.limit(0)):
        kept = stage(name)(spark, docs, folder)
        assert set(docs.columns) <= set(kept.columns)
        assert kept.count() <= docs.count() and kept.where("best <> 'mine' OR n <> 'mine'").count() == 0


def test_whole_pipeline(spark, data_root):
    path = f"{data_root}/sf0.001"
    kept = corpus_pipeline.run(spark, path)
    assert 0 < kept.count() < spark.read.parquet(f"{path}/documents.parquet").count()
