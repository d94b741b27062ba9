from __future__ import annotations

from cartwright.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.conftest import prose


def test_disguises_exceptions_and_length():
    """The bad word is made up."""
    lexicon = Lexicon({"grobnak": 3.0}, frozenset({"saint grobnak"}))
    plain = lexicon.score("you grobnak")
    assert plain > 0.5
    assert lexicon.score("you GR0BN4K!") == lexicon.score("you grоbnаk") == plain
    assert lexicon.score("saint grobnak") == lexicon.score("ungrobnak") == lexicon.score(None) == lexicon.score("") == 0
    assert 0 < lexicon.score("you grobnak " + prose(1, 500)) < plain


def test_learned_lexicon_on_held_out_documents(spark, odd_documents):
    """Made-up insults mark the toxic documents."""
    insults = ["grobnak", "flurzig", "snarvol"]
    rows = [(i, f"{prose(i, 30)} {insults[i // 4 % 3] if i % 4 == 0 else 'friend'} {prose(-i, 30)}", int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    held_out = score_toxicity(table.where("doc_id >= 600"), lexicon).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in held_out)
    assert score_toxicity(odd_documents, lexicon).count() == odd_documents.count()


def test_nothing_to_learn_from(spark, odd_documents):
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    lexicon = learn_lexicon(odd_documents, labels)
    assert {r.score for r in score_toxicity(odd_documents, lexicon).collect()} == {0.0}
