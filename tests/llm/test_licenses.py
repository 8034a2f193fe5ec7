"""Tests for license detection. All modified license texts are synthetic."""

from __future__ import annotations

import random
import textwrap

import pytest

from eventweir.llm.license_texts import TEMPLATES, LicenseTemplate
from eventweir.llm.licenses import scan_licenses
from tests.feeds import collect_sorted_rows
from tests.llm.corpora import make_documents_df, edge_case_documents, random_words

MIT = TEMPLATES[0].text.strip()
FILLER = " ".join(random_words(random.Random(0), 400))


def test_identifies_each_template_regardless_of_formatting(spark):
    formatters = [
        str,
        lambda text: f"{FILLER}\n{textwrap.indent(textwrap.fill(text.upper(), 30), ' * ')}\n{FILLER}",
    ]
    cases = [
        (template.license, formatter(template.text))
        for template in TEMPLATES
        for formatter in formatters
    ]
    findings_df = scan_licenses(
        make_documents_df(
            spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
        )
    )
    expected = [(doc_id, name, 1) for doc_id, (name, _) in enumerate(cases)]
    assert (
        collect_sorted_rows(findings_df, "doc_id", "license", "similarity") == expected
    )


def test_reports_missing_and_added_words(spark):
    modified_license = MIT.replace("free of charge", "for a fee").replace(
        "sublicense, ", ""
    )
    text = f"😀 {FILLER} {modified_license} {FILLER}"
    (finding,) = scan_licenses(make_documents_df(spark, [(1, text)])).collect()
    assert (finding.license, text[finding.start : finding.end]) == (
        "MIT",
        modified_license.removesuffix("."),
    )
    assert (finding.missing, finding.added) == (
        ["free", "of", "charge", "sublicense"],
        ["for", "a", "fee"],
    )
    assert 0.9 < finding.similarity < 1 and finding.saved_bytes > 300


def test_ignores_mentions_other_versions_and_fragments(spark):
    texts = [
        "My driving licence expired, and the warranty on the car too.",
        "Licensed under the Apache License, Version 1.1.",
        "Released under CC BY-NC 3.0.",
        MIT[:300],
        " ".join(reversed(MIT.split())),
    ]
    assert scan_licenses(
        make_documents_df(spark, [*enumerate(texts), *edge_case_documents()])
    ).isEmpty()


def test_reports_each_notice_in_long_text_once(spark):
    notices = (
        "All rights reserved. Released under the MIT License. All rights reserved."
    )
    text = f"{'copyright talk ' * 2000}{MIT} {'copyright talk ' * 500}{FILLER * 50} {notices}"
    findings = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, [(None, text)] * 2)), "start", "license"
    )
    assert [name for _, name in findings[::2]] == [
        "MIT",
        "Proprietary",
        "MIT",
        "Proprietary",
    ]
    assert findings[::2] == findings[1::2]


def test_detects_notice_despite_low_compression_savings(spark):
    # The text preceding each notice is synthetic: one is highly repetitive and the other is very short.
    run_lengths = {
        "Was": 52,
        "as": 52,
        "to": 52,
        "bleou": 52,
        "thntst": 52,
        "hawhth": 52,
        "atinhe,": 52,
        "haesst": 52,
    }
    repeated_text = " ".join(
        word for word, count in run_lengths.items() for _ in range(count)
    )
    texts = [
        (
            2193,
            f"Of was oran. Ha edble a.\n{repeated_text}\nThe and attion to thanedble the, anea. Eriner thanea.",
        ),
        (5225, "To thlystth the. The edea be are reea."),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{text}\nReleased under the MIT License.")
            for doc_id, text in texts
        ],
    )
    findings = collect_sorted_rows(
        scan_licenses(docs_df), "doc_id", "license", "similarity"
    )
    assert findings == [(2193, "MIT", 1), (5225, "MIT", 1)]


def test_custom_templates_require_a_cue_phrase(spark):
    custom_templates = [
        LicenseTemplate(
            "Tea", "You may keep this work if you make the author a cup of tea."
        )
    ]
    docs_df = make_documents_df(spark, [(1, custom_templates[0].text)])
    assert collect_sorted_rows(
        scan_licenses(docs_df, custom_templates, cues=["cup of tea"]), "license"
    ) == [("Tea",)]
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(docs_df, custom_templates)
