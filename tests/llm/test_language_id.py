import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starledger.llm.language_id import (
    FusionConfig,
    drop_unidentified,
    fit_text_model,
    identify_document_languages,
    identify_page_languages,
)
from starledger.llm.markup import extract_declared_language, extract_main_text
from starledger.llm.tables import DOCUMENTS
from tests.llm.corpora import documents, generate_words, table

# Two synthetic languages that share one word and differ only in their alphabets.
GERMAN = " ".join(generate_words(random.Random(1), 300, "abcd") + ["xyz"] * 20)
FRENCH = GERMAN.translate(str.maketrans("abcd", "efgh"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(GERMAN, "de"), (FRENCH, "fr"), (None, "de"), ("qqq", None)]
    return fit_text_model(table(spark, rows, "text string, lang string"))


def test_identifies_language_of_held_out_documents(spark, sample_data):
    docs = DOCUMENTS.read(spark, sample_data)
    held_out = docs.filter("doc_id % 2 = 1")
    predictions = identify_document_languages(
        held_out, fit_text_model(docs.filter("doc_id % 2 = 0"))
    )
    is_correct = (F.col("language") == F.col("lang")) & F.col("accepted")
    assert (
        predictions.join(held_out, "doc_id")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.98
    )


def test_metadata_signals_resolve_ambiguous_text_without_overriding_clear_text(
    foreign_spark, model
):
    cases = {
        1: ("http://a.com/", '<HTML LANG="fr-CA">xyz', "fr"),
        2: ("http://b.com/", "<html lang=de>xyz", "de"),
        3: ("http://c.fr:8080/", "xyz", "fr"),
        4: ("http://d.at/", "xyz", "de"),
        5: ("http://www.paris.org/", "xyz", "fr"),
        6: ("http://www.berlin.org/", "xyz", "de"),
        7: ("http://new.paris.org/", "xyz", "fr"),
        8: ("http://new.berlin.org/", "xyz", "de"),
        9: ("http://www.paris.org/", f'<html lang="fr">{GERMAN}', "de"),
        10: (None, FRENCH, "fr"),
        11: ("http://www.paris.org/", '<html lang="fr">12 + 34', "und"),
        12: ("http://www.paris.org/", "это совсем другой язык и другие буквы", "und"),
        None: (None, None, "und"),
    }
    rows = [(page_id, url, html) for page_id, (url, html, _) in cases.items()]
    rows += [
        (0, "http://www.paris.org/", FRENCH),
        (0, "http://www.berlin.org/", GERMAN),
    ] * 40
    pages = table(foreign_spark, rows, "page_id long, url string, html string")
    predictions = identify_page_languages(
        pages, model, FusionConfig(wanted=["fr"])
    ).collect()
    assert len(predictions) == len(rows)
    languages = {row.page_id: row.language for row in predictions if row.page_id != 0}
    assert languages == {page_id: case[2] for page_id, case in cases.items()}
    assert all(row.accepted == (row.language == "fr") for row in predictions)


def test_drop_unidentified_filters_rows_with_duplicate_ids_independently(spark, model):
    valid_rows = [(1, GERMAN), (1, GERMAN), (2, FRENCH * 200), (None, FRENCH)]
    invalid_rows = [(1, "1234"), (3, None), (4, ""), (None, "日本語のテキストです")]
    docs = documents(spark, valid_rows + invalid_rows).withColumn(
        "source", F.lit(None).cast("string")
    )
    filtered_docs = drop_unidentified(docs, model)
    assert filtered_docs.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text) for row in filtered_docs.collect()
    ) == Counter(valid_rows)


def test_extracts_main_text_and_declared_language(spark):
    html = (
        '<html xml:lang="DE"><title>t</title><script>a="</p>"</script><nav>menu</nav>ad'
        "<article><h1>head</h1><p>a &amp;lt; b<br>c<!-- <p>note --></article><footer>f"
    )
    pages = table(spark, [(html,), ("a < b <style>open",), (None,)], "html string")
    actual = pages.select(
        extract_main_text("html"), extract_declared_language("html")
    ).collect()
    assert list(map(tuple, actual)) == [
        ("a &lt; b c", "de"),
        ("a < b", None),
        ("", None),
    ]


def test_main_text_concatenates_articles_and_falls_back_to_page_when_empty(spark):
    cases = {
        "<article>1.</article>ad<article>the story</article><main>more</main>": "1. the story more",
        "<article><img></article><article>a reply</article>ad": "a reply",
        "<article><img>&nbsp;</article><main></main><p>the story</p>": "the story",
    }
    pages = table(spark, [(html,) for html in cases], "html string")
    assert [
        text for (text,) in pages.select(extract_main_text("html")).collect()
    ] == list(cases.values())
