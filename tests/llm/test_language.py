"""Languages of held-out texts, and texts that have none."""

from __future__ import annotations

from marketpulse.llm import language
from marketpulse.llm.documents import read_documents
from marketpulse.llm.language import document_languages, fit, identify
from tests.llm.corpus import documents, odd_texts, with_odd_columns


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = document_languages(spark, folder).join(read_documents(spark, folder).select("doc_id", "lang"), "doc_id")
    rows = found.filter("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95


def test_odd_rows(spark):
    model = fit(spark.createDataFrame(
        [("the cat sat on the mat and looked", "en"), ("der Hund lief durch den Wald nach Hause", "de")] * 3, "text string, lang string"))
    texts = odd_texts() + ["12 34 !?", "the dog sat", "durch den Wald"]
    rows = {r.doc_id: r for r in identify(with_odd_columns(documents(spark, texts)), model).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    for i, text in enumerate(texts):
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    assert [rows[len(texts) - i].lang_pred for i in (2, 1)] == ["en", "de"]


def test_nothing_learned_and_no_rows(spark):
    model = fit(spark.createDataFrame([], "text string, lang string"))
    assert [r.lang_pred for r in identify(documents(spark, ["some text"]), model).collect()] == ["und"]
    assert identify(documents(spark, []), model).count() == 0


def test_copies_leave_a_language_its_texts(spark, monkeypatch):
    """A language of two texts, one of them a thousand times, is learned like any other."""
    monkeypatch.setattr(language, "FITTED_TEXTS", 20)
    rows = [("der Hund lief durch den Wald nach Hause", "de")] * 1000 + [("die Katze schlief unter dem Tisch", "de")]
    rows += [(f"the cat sat on the mat and looked at {i} birds", "en") for i in range(100)]
    model = fit(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(set(model["langs"])) == ["de", "en"]
    found = identify(documents(spark, ["ein Hund schlief im Wald", "the birds sat there"]), model).collect()
    assert [r.lang_pred for r in sorted(found)] == ["de", "en"]
