import random

import pyarrow as pa
import pytest

from playledger.llm import licenses, queries
from playledger.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm import corpus


def match_templates(texts, templates=TEMPLATES, threshold=licenses.THRESHOLD):
    return licenses.TemplateMatcher(templates, threshold)(
        pa.array(texts, pa.string())
    ).to_pylist()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruned_search_matches_brute_force(threshold):
    def bigrams(words):
        return set(zip(words, words[1:]))

    rng = random.Random(threshold)
    for _ in range(60):
        template = rng.choices("abcd", k=rng.randint(2, 10))
        texts = [rng.choices("aabbcdx", k=rng.randrange(30)) for _ in range(10)]
        actual = match_templates(
            list(map(" ".join, texts)),
            [LicenseTemplate("L", "", " ".join(template))],
            threshold,
        )
        for words, findings in zip(texts, actual):
            passages = [
                bigrams(words[a:b]) for b in range(len(words) + 1) for a in range(b + 1)
            ]
            best_score = max(
                2 * len(p & bigrams(template)) / (len(p) + len(bigrams(template)))
                for p in passages
            )
            assert [finding["dice"] for finding in findings] == [best_score] * (
                best_score >= threshold
            )


def test_each_template_matches_only_its_own_license():
    texts = [
        f"{corpus.PROSE}\n{template.text}\n{corpus.PROSE}" for template in TEMPLATES
    ]
    actual = [
        [(finding["license"], finding["dice"]) for finding in findings]
        for findings in match_templates(texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in TEMPLATES]


APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""


def test_score_and_match_span_include_later_clauses():
    # The modified clause is synthetic test data.
    texts = [APACHE_NOTICE, APACHE_NOTICE.replace("OF ANY KIND", "ON RAINY DAYS")]
    (original,), (modified,) = match_templates(texts)
    assert original["license"] == modified["license"] == "Apache-2.0"
    assert 0.9 < modified["dice"] < original["dice"] == 1
    # A match span ends at its last new bigram, and the notice's last two bigrams are repeats.
    word_counts = licenses.split_normalized_words(pa.array(texts))[0].sizes
    assert [original["end_word"], modified["end_word"]] == (word_counts - 2).tolist()


@pytest.mark.parametrize(
    "name, late_clause",
    [
        ("ISC", "tortious action"),
        ("BSD-2-Clause", "strict liability"),
        ("BSD-3-Clause", "strict liability"),
        ("Unlicense", "other dealings"),
        ("GPL-2.0", "more details"),
        ("LGPL-2.1", "more details"),
        ("AGPL-3.0", "more details"),
    ],
)
def test_modified_late_clause_lowers_score_but_matches_same_license(name, late_clause):
    template_text = get_longest_template_text(name)
    # The modified clause is synthetic test data.
    ((finding,),) = match_templates(
        [template_text.replace(late_clause, "green cheese")]
    )
    assert finding["license"] == name and 0.9 < finding["dice"] < 1


def test_matching_tolerates_case_markup_spelling_and_minor_edits():
    commented = "\n".join(
        f" * {line}" for line in TEMPLATES[0].text.upper().split("\n")
    )
    reworded = commented.replace("THE AUTHORS", "SOME COMPANY").replace("SELL", "RENT")
    text = f"“Under the GNU General Public Licence” — version 2.\n{reworded}"
    ((full_text_match, mention),) = match_templates([text])
    assert (mention["license"], mention["first_word"], mention["end_word"]) == (
        "GPL-2.0",
        0,
        8,
    )
    assert full_text_match["license"] == "MIT" and 0.9 < full_text_match["dice"] < 1


def get_longest_template_text(license_id):
    return max(
        (template.text for template in TEMPLATES if template.license == license_id),
        key=len,
    )


# The copyright holders and nonexistent license versions are synthetic test data.
@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Copyright the Regents. All rights reserved. "
            + get_longest_template_text("BSD-3-Clause").replace(
                "copyright holder", "regent"
            ),
            ["BSD-3-Clause", "All-Rights-Reserved"],
        ),
        (get_longest_template_text("MPL-1.1"), ["MPL-1.1"]),
        (
            get_longest_template_text("GPL-2.0").replace(
                "GNU General", "GNU Library General"
            ),
            ["LGPL-2.0"],
        ),
        (get_longest_template_text("GPL-2.0").replace("version 2", "version 7"), []),
        (APACHE_NOTICE.replace("2.0", "3.0"), []),
        (APACHE_NOTICE.replace("Apache", "Harbour"), []),
        ("Released under the Apache License, Version 1.1", ["Apache-1.1"]),
        ("Released under the Apache License, Version 2.5", []),
        ("Released under the GNU General Public License, version 2.1", []),
        ("Released under the GNU General Public License, version 2.0", ["GPL-2.0"]),
        ("Shared under CC BY-NC-SA 2.5", []),
    ],
    ids=range(11),
)
def test_license_name_and_version_disambiguate_similar_templates(text, expected):
    assert [finding["license"] for finding in match_templates([text])[0]] == expected


def test_template_selection_matches_brute_force():
    def compute_dice(words, template):
        text_bigrams = set(zip(words, words[1:]))
        template_bigrams = set(zip(template, template[1:]))
        return (
            2
            * len(text_bigrams & template_bigrams)
            / (len(text_bigrams) + len(template_bigrams))
        )

    rng = random.Random(3)
    for _ in range(100):
        template_tokens = [rng.choices("abcd", k=rng.randint(3, 9)) for _ in range(5)]
        templates = [
            LicenseTemplate(str(n), "", " ".join(t), rank=n % 2)
            for n, t in enumerate(template_tokens)
        ]
        words = rng.choices("abcdx", k=25)
        passages = [words[start:end] for end in range(26) for start in range(end)]
        best_scores = [
            max(compute_dice(passage, tokens) for passage in passages)
            for tokens in template_tokens
        ]
        candidates = [
            (i % 2, -score) for i, score in enumerate(best_scores) if score >= 0.7
        ]
        findings = match_templates([" ".join(words)], templates, 0.7)[0][:1]
        assert [(int(f["license"]) % 2, -f["dice"]) for f in findings] == sorted(
            candidates
        )[:1]


@pytest.mark.parametrize(
    "identifier, expected",
    [
        ("MIT", ["MIT"]),
        ("Apache-2.0", ["Apache-2.0"]),
        ("GPL-3.0-or-later", ["GPL-3.0"]),
        ("LGPL-2.1-only", ["LGPL-2.1"]),
        ("CC-BY-NC-SA-4.0", ["CC-BY-NC-SA-4.0"]),
        ("Zlib", []),
        ("EPL-2.0", []),
    ],
)
def test_detects_spdx_identifiers_in_source_code(identifier, expected):
    (findings,) = match_templates(
        [f"// SPDX-License-Identifier: {identifier}\nint main() {{}}"]
    )
    assert [finding["license"] for finding in findings] == expected


def test_query_detects_license_notices_without_false_positives(spark, generated):
    notices = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    rows_by_id = corpus.collect_by_id(queries.license_findings(spark, str(generated)))
    assert {row["license"] for row in rows_by_id.values()} == {None, *notices.values()}
    for document in corpus.stored(generated, "documents"):
        expected = sorted(
            name for notice, name in notices.items() if notice in document["text"]
        )
        if expected or not any(
            keyword in document["text"].lower() for keyword in ("licens", "rights")
        ):
            assert rows_by_id[document["doc_id"]]["all_licenses"] == ",".join(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = licenses.scan_licenses(corpus.make_edge_case_documents(spark)).collect()
    assert [(row.licenses, row.label) for row in rows] == [([], "mine")] * len(
        corpus.EDGE_CASE_ROWS
    )
    assert licenses.scan_licenses(corpus.make_documents(spark, [])).collect() == []
    assert (
        match_templates([None])
        == match_templates([""])
        == match_templates(["..."])
        == [[]]
    )
    long_texts = [
        f"{corpus.LONG_TEXT} all rights reserved",
        "All rights reserved. " * 20_000,
    ]
    assert [len(findings) for findings in match_templates(long_texts)] == [1, 1]
