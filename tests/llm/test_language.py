import random
from collections import Counter

import numpy as np
import pytest

from playledger.llm import language, queries
from playledger.sources.tables import create_local_dataframe
from tests.llm import corpus

RECORDS_DDL = "doc_id long, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark):
    """Train a text model on two synthetic languages that share the word 'radio'."""
    rows = [
        (1, "the cat radio " * 20, "en"),
        (2, "der hut radio " * 20, "DE-at"),
        (3, "zzz", None),
    ]
    return language.train_text_model(
        create_local_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


def identify_languages(spark, model, rows):
    records_df = create_local_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], RECORDS_DDL
    )
    rows_by_id = corpus.collect_by_id(language.identify_languages(records_df, model))
    return [rows_by_id[doc_id] for doc_id in range(len(rows))]


def test_accuracy_on_held_out_documents(spark, generated):
    documents_df = queries.load_corpus_table(spark, str(generated), "documents")
    model = language.train_text_model(
        documents_df.where("doc_id % 2 = 0"), rows_per_language=50
    )
    rows = language.identify_languages(
        documents_df.where("doc_id % 2 = 1"), model
    ).collect()
    assert np.mean([row.language == row.lang for row in rows]) >= 0.98


def test_metadata_determines_language_only_for_ambiguous_text(shuffling, model):
    cases = [
        (("radio", None, "a.zeitung.example"), "de"),
        (("radio", None, "new.zeitung.example"), "de"),
        (("radio", None, "english.zeitung.example"), "en"),
        (("radio", None, "paper.example"), "en"),
        (("radio", None, "unseen.de"), "de"),
        (("radio", None, "unseen.co.uk"), "en"),
        (("radio", "en-GB", None), "en"),
        (("radio", "de", None), "de"),
        (("12345", "de", None), "de"),
        (("12345", "xx", "paper.example"), language.UNDETERMINED),
        (("the cat " * 10, "de", "a.zeitung.example"), "en"),
    ]
    context_rows = [("der hut der hut", "de", "a.zeitung.example")] * 60
    context_rows += [("the cat the cat", "en", "english.zeitung.example")] * 20
    context_rows += [("the cat the cat", "en", "paper.example")] * 40
    predictions = identify_languages(
        shuffling, model, [row for row, _ in cases] + context_rows
    )
    assert [row["language"] for row in predictions[: len(cases)]] == [
        lang for _, lang in cases
    ]


def test_unlearned_script_is_not_evidence_for_any_trained_language(spark):
    rows = [(f"{corpus.PROSE * 20} привет", "en"), ("der hut radio " * 20, "de")]
    model = language.train_text_model(
        create_local_dataframe(spark, rows, "text string, lang string")
    )
    cases = [
        (("привет, привет", None, "paper.example"), language.UNDETERMINED),
        (("港は静かだった the", "ja", None), "ja"),
        (("привет", "de", None), "de"),
        (("the harbour was quiet: привет", None, "paper.example"), "en"),
    ]
    predictions = identify_languages(spark, model, [row for row, _ in cases])
    assert [row["language"] for row in predictions] == [lang for _, lang in cases]


def test_declared_language_and_tld_identify_untrained_languages(spark, generated):
    model = language.train_text_model(
        queries.load_corpus_table(spark, str(generated), "documents")
    )
    italian = (
        "Il porto era tranquillo quando sono arrivate le prime barche della mattina."
    )
    russian = "Утром в порту было тихо, и рынок ещё не открылся."
    spanish = next(
        r["text"] for r in corpus.stored(generated, "documents") if r["lang"] == "es"
    )
    cases = [
        ((italian, "it", "giornale.it"), "it"),
        ((italian, None, "porto.it"), "it"),
        ((russian, "ru", "gazeta.ru"), "ru"),
        ((russian, None, "port.ru"), "ru"),
        ((russian, "uk", "port.ru"), "uk"),
        ((spanish, "it", "giornale.it"), "es"),
    ]
    predictions = identify_languages(
        spark, model, [row for row, _ in cases] + [(spanish, "es", "x.com")] * 50
    )
    assert [row["language"] for row in predictions[: len(cases)]] == [
        lang for _, lang in cases
    ]


def test_max_languages_is_enforced_and_configurable(spark):
    rows = [
        (f"word {n}", "".join(chr(97 + int(d)) for d in f"{n:03}")) for n in range(510)
    ]
    labelled_df = create_local_dataframe(spark, rows, "text string, lang string")
    with pytest.raises(ValueError, match="at most 500"):
        language.train_text_model(labelled_df)
    assert (
        len(language.train_text_model(labelled_df, max_languages=510).languages) == 510
    )


def reference_fusion(rows):
    """Yield each row's expected language (de, en or other) and confidence for the ``model`` fixture."""

    def extract_trigrams(text):
        return [
            f" {word} "[i : i + 3] for word in text.split() for i in range(len(word))
        ]

    trigram_counts = [
        Counter(extract_trigrams(text * 20))
        for text in ("der hut radio ", "the cat radio ")
    ]
    signals = []
    for text, declared, host in rows:
        domains = [".".join(host.split(".")[-depth:]) for depth in (1, 2, 9)]
        hints = [declared, language.SUFFIX_LANGUAGES.get(domains[0])]
        langs = [
            "de",
            "en",
            next((hint for hint in hints if hint not in (None, "de", "en")), ""),
        ]
        likelihoods = np.array([1.0, 1.0, bool(langs[2])])
        for gram in filter(
            lambda gram: any(gram in counts for counts in trigram_counts),
            extract_trigrams(text),
        ):
            gram_probs = [
                (counts[gram] + 0.5) / (counts.total() + 2**15)
                for counts in trigram_counts
            ]
            likelihoods *= np.cbrt([*gram_probs, np.mean(gram_probs)])
        signals.append(
            (likelihoods / likelihoods.sum(), domains, np.array(langs), *hints)
        )
    agreements = [
        text_probs[langs == hint].sum()
        for text_probs, _, langs, hint, _ in signals
        if hint
    ]
    reliability = (sum(agreements) + 9) / (len(agreements) + 10)
    for text_probs, domains, langs, declared, tld_lang in signals:
        prior = (sum(row[0] for row in signals) + 1) / (len(rows) + 3) + (
            langs == tld_lang
        )
        for level in range(3):
            leave_one_out = (
                sum(row[0] for row in signals if row[1][level] == domains[level])
                - text_probs
            )
            prior = leave_one_out + 10 * prior / prior.sum()
        declared_weight = max(2 * reliability / (1 - reliability), 1)
        posterior = text_probs * prior * np.where(langs == declared, declared_weight, 1)
        yield langs[posterior.argmax()], pytest.approx(
            posterior.max() / posterior.sum(), abs=1e-5
        )


def test_signal_fusion_matches_reference_implementation(spark, model):
    rng = random.Random(2)
    hosts = [
        "a.one.org",
        "b.one.org",
        "two.org",
        "www.blatt.de",
        "post.uk",
        "a.porto.it",
        "far.it",
    ]
    lang_by_text = {
        "der hut": "de",
        "hut": "de",
        "the cat": "en",
        "radio": "en",
        "the hut": "it",
    }
    rows = [
        (
            text,
            rng.choice([lang_by_text[text]] * 5 + ["de", "nl", None, None]),
            rng.choice(hosts),
        )
        for text in rng.choices(list(lang_by_text), k=80)
    ]
    actual = [
        (row["language"], row["confidence"])
        for row in identify_languages(spark, model, rows)
    ]
    assert actual == list(reference_fusion(rows))


def test_extracts_visible_text_declared_language_and_host(spark):
    pages = [
        (
            "https://me@WWW.Example.de:80/a?b",
            "<html class=x lang='de-AT'><script>x</script>K&auml;se",
        ),
        ("not a url", '<meta content="fr" http-equiv="Content-Language"><p>un<p>deux'),
        (None, None),
    ]
    signals_df = language.extract_language_signals(
        create_local_dataframe(spark, pages, "url string, html string")
    )
    assert [
        tuple(row) for row in signals_df.select("text", "declared", "host").collect()
    ] == [
        ("Käse", "de-AT", "WWW.Example.de"),
        ("un\ndeux", "fr", None),
        ("", None, None),
    ]


def test_query_covers_all_documents_and_pages(spark, generated):
    predictions = corpus.collect_records(queries.languages(spark, str(generated)))
    expected = {
        (row["doc_id"], None): row["lang"]
        for row in corpus.stored(generated, "documents")
    }
    pages = corpus.stored(generated, "pages")
    expected |= {(None, row["page_id"]): row["url"].split("/")[3] for row in pages}
    assert len(predictions) == len(expected)
    is_correct = [
        row["language"] == expected[row["doc_id"], row["page_id"]]
        for row in predictions
    ]
    assert np.mean(is_correct) >= 0.98


def test_handles_edge_case_rows_ties_and_empty_input(spark, model):
    documents_df = corpus.make_edge_case_documents(spark)
    rows = language.identify_languages(
        documents_df, language.train_text_model(documents_df)
    ).collect()
    assert Counter(row.language for row in rows)[language.UNDETERMINED] == 4
    assert [row.votes for row in rows] == ["mine"] * len(corpus.EDGE_CASE_ROWS)
    (tied_row,) = identify_languages(spark, model, [("radio", None, None)])
    assert (tied_row["language"], tied_row["confidence"]) == ("de", pytest.approx(0.5))
    empty_model = language.train_text_model(corpus.make_documents(spark, []))
    assert identify_languages(spark, empty_model, []) == []
    predictions = identify_languages(
        spark, empty_model, [("cat", "en", None), ("cat", None, None)]
    )
    assert [row["language"] for row in predictions] == ["en", language.UNDETERMINED]
