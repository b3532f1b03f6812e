import random

from orderlens.llm.language import byte_windows, fit_language_model, predict_languages

# Made-up sentences of common words in three languages.
WORDS = {
    "en": "the of and to in that was with for this from have they which would there their".split(),
    "de": "der die und das nicht mit sich auch wird über können für eine durch während".split(),
    "fr": "les des une dans est que pour avec été où déjà cette nous leur même très".split(),
}


def sentences(lang, count, length):
    return [" ".join(random.choices(WORDS[lang], k=length)).capitalize() + "." for _ in range(count)]


def test_languages_of_unseen_texts(spark, documents):
    random.seed(3)
    rows = [(text, lang) for lang in WORDS for text in sentences(lang, 150, 30)]
    rows += [(None, "en"), ("", "de"), ("123 !", "fr"), ("the", None)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"), per_language=100)
    assert model.languages == sorted(WORDS)
    unseen = [(lang, text) for lang in WORDS for text in sentences(lang, 40, 12)]
    odd = [None, "", "42 % \n", "der die das " * 40_000, "das \x00 und ퟿ nicht"]
    texts = [text for _, text in unseen] + odd
    got = {r.doc_id: r for r in predict_languages(documents(list(enumerate(texts))), model).collect()}
    right = sum(got[i].lang_pred == lang for i, (lang, _) in enumerate(unseen))
    assert right >= 0.95 * len(unseen)
    assert [got[len(unseen) + i].lang_pred for i in range(5)] == ["und", "und", "und", "de", "de"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_or_to_predict(spark, documents):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert predict_languages(documents([(1, "some words")]), model).first()[1:] == ("und", 0.0)
    assert predict_languages(documents([]), model).count() == 0
    assert byte_windows("é" * 200).tobytes().rstrip(b"\0").decode() == "é" * 200
