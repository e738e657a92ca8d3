"""Test license scanning against hand-written cases and brute-force sliding-window containment."""

import math
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from queuecast.llm.license_scan import (
    LicenseIndex,
    LicenseSettings,
    choose_lsh_params,
    scan_licenses,
)
from queuecast.llm.license_templates import (
    Template,
    load_full_texts,
    standard_templates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    create_documents_df,
    generate_text,
    replace_words,
)


def shingles(text):
    words = text.split()
    return list(zip(words, words[1:], words[2:]))


def reference_max_containment(text, template):
    text_shingles = shingles(text)
    template_shingles = set(shingles(template))
    window_size = math.ceil(1.25 * len(shingles(template)))
    return max(
        len(template_shingles.intersection(text_shingles[i : i + window_size]))
        for i in range(len(text_shingles))
    ) / len(template_shingles)


def test_locates_notices_and_distinguishes_similar_licenses(spark):
    texts = {
        1: f"İ 🙂 {generate_text(1, 20_000)}\nReleased under THE MIT\nlicense.",
        2: "under the GNU Lesser General Public License, version 3. All rights reserved.",
        3: "Licensed under CC BY-NC-SA 4.0, not by the general public.",
        4: "All rights and more are reserved by the MIT faculty.",
        5: "Copyright 2020 Someone. All rights reserved. All rights reserved.",
        6: "MIT License\n\nCopyright (c) 2020 Someone",
        None: "GNU General Public License as published by the Free Software Foundation;\n"
        "either version 2 of the License",
    }
    matches = collect_sorted_rows(
        scan_licenses(
            create_documents_df(spark, [*texts.items(), *EDGE_CASE_ROWS]),
            standard_templates(),
        )
    )
    assert [
        (doc_id, license_id, texts[doc_id][start:end])
        for doc_id, license_id, _, _, start, end in matches
    ] == [
        (None, "GPL-2.0", texts[None]),
        (1, "MIT", "THE MIT\nlicense"),
        (2, "LGPL-3.0", "GNU Lesser General Public License, version 3"),
        (3, "CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
        (5, "LicenseRef-Proprietary", "All rights reserved"),
        (5, "LicenseRef-Proprietary", "All rights reserved"),
        (6, "MIT", "MIT License\n\nCopyright"),
    ]


def test_each_standard_template_matches_its_own_license():
    index = LicenseIndex(standard_templates(), LicenseSettings())
    for i, template in enumerate(standard_templates()):
        notices = index.notices(
            f"{generate_text(i, i)} {template.text} {generate_text(0, 5)}"
        )
        assert [notice[:3] for notice in notices] == [
            (template.license_id, template.category, 1.0)
        ]


def test_detects_edited_and_reflowed_full_licenses_in_long_documents(spark):
    rng, rows, expected = random.Random(7), [], []
    for license_id, text in load_full_texts().items():
        words = re.findall(r"[^\W_]+", text.lower())
        for edit_fraction in (0, 0.02, 0.06):
            edited = replace_words(
                " ".join(words),
                rng.sample(range(len(words)), int(edit_fraction * len(words))),
            )
            template_shingles, reflowed = set(shingles(" ".join(words))), "\n# ".join(
                textwrap.wrap(edited, 50)
            )
            expected.append(
                (
                    len(rows),
                    license_id,
                    len(template_shingles.intersection(shingles(edited)))
                    / len(template_shingles),
                )
            )
            prefix = f"{generate_text(1, rng.randint(0, 9000))} All rights reserved."
            rows.append((len(rows), f"{prefix}\n{reflowed} {generate_text(2, 999)}"))
    matches_df = scan_licenses(
        create_documents_df(spark, rows), standard_templates()
    ).filter(F.col("end") - F.col("start") > 400)
    assert (
        collect_sorted_rows(matches_df.select("doc_id", "license_id", "containment"))
        == expected
    )
    assert {"MPL-1.1", "BSD-3-Clause", "LGPL-2.0", "GFDL-1.3", "GPL-1.0"} < {
        row[1] for row in expected
    }


def test_lsh_retrieves_all_edited_templates_meeting_containment_threshold():
    rng = random.Random(4)
    templates = [
        Template(str(n), "made up", generate_text(n, n, "bb"))
        for n in (3, 9, 17, 30, 55, 120, 400)
    ]
    index = LicenseIndex(templates, LicenseSettings())
    n_matches = 0
    for trial in range(300):
        template = rng.choice(templates)
        n_words = int(template.license_id)
        edited = replace_words(
            template.text, rng.sample(range(n_words), rng.randint(0, 1 + n_words // 9))
        )
        text = f"{generate_text(trial, rng.randint(0, 200))} {edited} {generate_text(trial + 1, rng.randint(0, 50))}"
        containment = reference_max_containment(text, template.text)
        expected = (
            [(template.license_id, "made up", containment)]
            if containment >= 0.8
            else []
        )
        assert [notice[:3] for notice in index.notices(text)] == expected
        n_matches += len(expected)
    assert 100 < n_matches < 250


@pytest.mark.parametrize("similarity", [0.02, 0.16, 0.4])
def test_lsh_params_bound_false_negative_rate(similarity):
    bands, rows_per_band = choose_lsh_params(similarity, 1e-5)
    assert (1 - similarity**rows_per_band) ** bands <= 1e-5


def test_empty_inputs_return_no_rows_and_short_template_raises(spark):
    assert (
        scan_licenses(create_documents_df(spark, []), standard_templates()).count() == 0
    )
    assert scan_licenses(create_documents_df(spark, EDGE_CASE_ROWS), []).count() == 0
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(
            create_documents_df(spark, []), [Template("MIT", "permissive", "MIT")]
        )
