"""Test language identification on held-out texts in synthetic languages."""

import pytest
import zstandard

from queuecast.llm.language import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_sorted_rows,
    create_documents_df,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
TRAINING_ROWS = [
    (i, generate_text(i, 150, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(90)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(
        create_documents_df(
            spark,
            [*TRAINING_ROWS, *EDGE_CASE_ROWS, (1, None, "dd"), (2, "1 2 3", "dd")],
        )
    )


def test_identifies_held_out_texts_regardless_of_length_and_case(spark, dictionaries):
    sizes = [8, 30, 200, 5000, 50] * 12
    rows = [
        (i, generate_text(1000 + i, size, LANGUAGES[i % 3]))
        for i, size in enumerate(sizes)
    ]
    rows = [
        (i, text.upper().replace(" ", "!! ") if i % 7 == 0 else text)
        for i, text in rows
    ]
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows), dictionaries)
    )
    assert [(row[1], row[3]) for row in predictions] == [
        (LANGUAGES[i % 3], False) for i, _ in rows
    ]
    assert (
        all(0 < row[2] <= 1 for row in predictions) and list(dictionaries) == LANGUAGES
    )


def test_rejects_texts_without_letters_or_in_unknown_language(spark, dictionaries):
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, "это предложение написано на другом языке и другим алфавитом"),
        ],
    )
    predictions = collect_sorted_rows(identify_languages(docs_df, dictionaries))
    assert [row[0] for row in predictions if row[1:] == ("und", 0.0, True)] == [
        None,
        900,
        901,
        902,
        909,
    ]
    assert [(row[1] in LANGUAGES, row[3]) for row in predictions if row[0] == 1] == [
        (True, True)
    ]
    identified_df = drop_unidentified(docs_df, dictionaries)
    assert [row[0] for row in collect_sorted_rows(identified_df)] == [
        None,
        904,
        904,
        905,
        905,
        907,
    ] and identified_df.columns == docs_df.columns


def test_predicts_language_with_smallest_compressed_size(spark, dictionaries):
    def compressed_size(text, dictionary_bytes):
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=6)
        compress = zstandard.ZstdCompressor(
            level=6, dict_data=dictionary, write_content_size=False
        ).compress
        chunks = (
            text.encode()[start : start + 2048]
            for start in range(0, len(text.encode()), 2048)
        )
        return sum(
            len(compress(chunk + bytes(48))) - len(compress(b"")) for chunk in chunks
        )

    rows = [
        (
            n,
            f"{generate_text(n, 1 + n * n, 'aa')} {generate_text(n, 300, LANGUAGES[1 + n % 2])}",
        )
        for n in range(40)
    ]
    expected = []
    for doc_id, text in rows:
        (best_size, lang), (second_size, _), _ = sorted(
            (compressed_size(text, dictionaries[candidate]), candidate)
            for candidate in LANGUAGES
        )
        expected.append(
            (
                doc_id,
                lang,
                1 - best_size / second_size,
                1 - best_size / second_size < 0.02,
            )
        )
    assert (
        collect_sorted_rows(
            identify_languages(create_documents_df(spark, rows), dictionaries)
        )
        == expected
    )
    assert {row[1] for row in expected} == set(LANGUAGES) and {
        row[3] for row in expected
    } == {True, False}


def test_identical_dictionaries_break_ties_by_label_without_changing_margin(
    spark, dictionaries
):
    docs_df = create_documents_df(spark, [(1, generate_text(5000, 100))])
    dictionary_bytes = dictionaries["aa"]
    baseline = collect_sorted_rows(identify_languages(docs_df, {"x": dictionary_bytes}))
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, {"y": dictionary_bytes, "x": dictionary_bytes})
        )
        == baseline
        and not baseline[0][3]
    )


def test_two_labels_for_one_language_do_not_drop_documents(spark):
    relabelled_rows = [
        (i, text, "aa-XX" if i % 6 == 0 else lang) for i, text, lang in TRAINING_ROWS
    ]
    held_out_df = create_documents_df(
        spark, [(i, generate_text(2000 + i, 80, LANGUAGES[i % 3])) for i in range(60)]
    )
    assert (
        drop_unidentified(
            held_out_df, fit_dictionaries(create_documents_df(spark, relabelled_rows))
        ).count()
        == 60
    )


def test_dictionary_byte_budget_is_split_across_languages(spark):
    fitted = fit_dictionaries(
        create_documents_df(
            spark, [(i, generate_text(i, 60), f"l{i}") for i in range(600)]
        ),
        total_bytes=60_000,
    )
    assert len(fitted) == 600 and {len(content) for content in fitted.values()} <= set(
        range(90, 101)
    )


def test_dictionaries_are_bounded_and_independent_of_ids_order_and_duplicates(spark):
    reordered_rows = [
        (-i, text, lang)
        for i, text, lang in TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 50
    ]
    first, second = (
        fit_dictionaries(create_documents_df(spark, rows), 2000, sample_texts=10)
        for rows in (TRAINING_ROWS, reordered_rows)
    )
    assert first == second and all(
        1500 < len(content) <= 2000 for content in first.values()
    )


def test_unlabelled_input_identifies_no_language_and_drops_no_rows(spark, caplog):
    unlabelled_df = create_documents_df(spark, EDGE_CASE_ROWS)
    assert (
        fit_dictionaries(create_documents_df(spark, []))
        == fit_dictionaries(unlabelled_df)
        == {}
    )
    assert (
        drop_unidentified(unlabelled_df, {}).count() == len(EDGE_CASE_ROWS)
        and "no language was learned" in caplog.text
    )
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, [(1, "text")]), {})
    ) == [(1, "und", 0.0, True)]
