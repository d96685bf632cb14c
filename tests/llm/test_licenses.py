"""Test license scanning against a brute-force Python comparison of all passages and templates."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tallyhouse.llm.licenses.scan import scan_licenses
from tallyhouse.llm.licenses.templates import TEMPLATES
from tallyhouse.llm.queries import document_licenses
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_random_text
from tests.support.tables import assert_same_rows, get_executed_plan


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def brute_force_license_matches(rows, threshold):
    templates = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]

    def find_best_match(passage):
        passage_bigrams = bigrams(passage)
        return min(
            (
                -Fraction(
                    2 * len(passage_bigrams & template),
                    len(passage_bigrams) + len(template),
                ),
                -len(template),
                name,
            )
            for name, template in templates
        )

    for doc_id, text in rows:
        split_patterns = r"(?!)", r"\n[^\w\n]*\n", r"\n", r"[.!?]\s|\n"
        passages = {
            part for pattern in split_patterns for part in re.split(pattern, text or "")
        }
        best_matches = list(map(find_best_match, passages))
        sentences = [
            part
            for part in re.split(split_patterns[-1], text or "")
            if re.search(r"[^\W_]", part)
        ]
        spans, covered_indices = [], set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            span_text = " ".join(sentences[start:end])
            spans.append(
                (
                    find_best_match(span_text),
                    len(re.findall(r"[^\W_]+", span_text)),
                    start,
                    end,
                )
            )
        for match, _, start, end in sorted(spans):
            if covered_indices.isdisjoint(range(start, end)):
                covered_indices.update(range(start, end))
                best_matches.append(match)
        matches = sorted(
            match for match in best_matches if -match[0] >= Fraction(str(threshold))
        )
        yield {
            "doc_id": doc_id,
            "license": matches[0][2] if matches else None,
            "dice": float(-matches[0][0]) if matches else None,
            "licenses": sorted({name for _, _, name in matches}),
        }


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(1)

    def generate_noisy_license():
        noise_rate = rng.choice([0, 0.03, 0.1, 0.3])
        words = rng.choice(TEMPLATES[: rng.choice([12, None])])[1].split()
        return " ".join(
            (
                generate_random_text(rng, rng.randint(0, 2))
                if rng.random() < noise_rate
                else w
            )
            for w in words
        )

    separators = ["\n", "\n\n", "\n *\n", ". ", " "]
    texts = [
        rng.choice(separators).join(
            [
                generate_random_text(rng, 9),
                generate_noisy_license(),
                generate_noisy_license(),
            ]
        )
        for _ in range(120)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    result_df = scan_licenses(create_documents_df(spark, rows), threshold=threshold)
    assert_same_rows(result_df, brute_force_license_matches(rows, threshold))


def test_detects_known_notices_and_handles_edge_cases(spark):
    _, bsd = TEMPLATES[3]
    bsd_comment = "".join(f" * {line}\n" for line in bsd.split("\n") if line)
    rows = [
        (
            1,
            f"/* Copyright 2020 Nobody\n{bsd_comment} */\n{generate_random_text(random.Random(2), 900)}",
        ),
        (2, "Filler words here. " * 100_000 + "RELEASED under the MIT licence!"),
        (None, "Licensed under CC BY-NC 4.0.\nAll rights reserved."),
        *[(4, "We discussed whether the MIT License or the Apache License suits us.")]
        * 2,
    ]
    result_df = scan_licenses(create_documents_df(spark, rows))
    assert sorted(result_df.drop("dice").collect(), key=str) == [
        (1, "BSD-3-Clause", ["BSD-3-Clause"]),
        (2, "MIT", ["MIT"]),
        *[(4, None, [])] * 2,
        (None, "CC-BY-NC-4.0", ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]),
    ]


def test_detects_multi_paragraph_licenses_in_long_texts(spark):
    def format_as_paragraphs(name):
        template_text = next(
            template_text
            for template_name, template_text in TEMPLATES
            if template_name == name
        )
        return re.sub(
            r"\s(?=The above|TH\w+\sSOFTWARE IS|[123]\. )", "\n\n", template_text
        )

    mit, bsd2, bsd3, gpl = map(
        format_as_paragraphs, ["MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"]
    )
    cases = [
        (mit, ["MIT"]),
        (bsd2, ["BSD-2-Clause"]),
        (bsd3, ["BSD-3-Clause"]),
        (bsd3.replace("\n", "\n * "), ["BSD-3-Clause"]),
        (" ".join(mit.split()), ["MIT"]),
        ("\n\n".join(gpl.split()), ["GPL-3.0"]),
        (mit + bsd2 + bsd3, ["BSD-2-Clause", "BSD-3-Clause", "MIT"]),
        (
            "All rights reserved.\n" * 20_000 + mit,
            ["LicenseRef-All-Rights-Reserved", "MIT"],
        ),
    ]
    rng = random.Random(3)
    texts = [
        f"{generate_random_text(rng, 500)}. {license_text} {generate_random_text(rng, 500)}"
        for license_text, _ in cases
    ]
    rows = sorted(scan_licenses(create_documents_df(spark, enumerate(texts))).collect())
    assert [(row.dice, row.licenses) for row in rows] == [
        (1.0, names) for _, names in cases
    ]


def test_custom_templates_break_ties_by_name_and_handle_empty_input(spark):
    templates = [("b", "free for all"), ("a", "Free for all!"), ("too short", "free")]
    result_df = scan_licenses(
        create_documents_df(spark, [(1, "free, for all")]), templates
    )
    assert result_df.collect() == [(1, "a", 1.0, ["a"])]
    assert scan_licenses(create_documents_df(spark, []), templates).isEmpty()


def test_scans_sample_documents_without_python_udfs(spark, sample):
    result_df = document_licenses(spark, sample.dir)
    licenses_by_id = {row.doc_id: row.licenses for row in result_df.collect()}
    for row in sample.rows("documents"):
        if (
            "Licensed under the Apache License, Version 2.0."
            in row["text"].splitlines()
        ):
            assert "Apache-2.0" in licenses_by_id[row["doc_id"]]
        if not re.search("(?i)licens|rights", row["text"]):
            assert licenses_by_id[row["doc_id"]] == []
    assert any(licenses_by_id.values())
    assert not re.search("Python|Arrow|RDD|NestedLoop", get_executed_plan(result_df))
