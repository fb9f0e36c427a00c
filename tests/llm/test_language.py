from __future__ import annotations

import base64
import random
import re
import string
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    collect_ordered_column,
    generate_text,
)
from tickframe.llm import queries
from tickframe.llm.language import (
    LanguageProfiles,
    identify_languages,
    filter_by_language,
    filter_by_language_baseline,
    learn_profiles,
    compute_baseline_scores,
)
from tickframe.llm.tables import read_documents
from tickframe.sources.tables import from_rows

PROFILE_SIZE = 120
TRAINING_SAMPLES = [
    (lang, generate_text(seed, 200, lang)) for lang in SYLLABLES for seed in range(5)
]


def profile(*texts: str) -> list[str]:
    counts: Counter[str] = Counter()
    for text in texts:
        for word in "".join(
            char.lower()[0] if char.isalpha() else " " for char in text
        ).split():
            padded = f" {word} "
            counts.update(word)
            counts.update(
                padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
            )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*TRAINING_SAMPLES, (None, "unlabelled"), ("en", None), ("xx", "123")]
    return learn_profiles(
        from_rows(spark, rows, "lang string, text string"), PROFILE_SIZE
    )


def test_profiles_rank_ngrams_of_all_labelled_texts(profiles):
    texts = {
        lang: [text for label, text in TRAINING_SAMPLES if label == lang]
        for lang in SYLLABLES
    }
    assert profiles.grams == {lang: profile(*texts[lang]) for lang in SYLLABLES}


def test_scores_match_out_of_place_distance(spark, profiles):
    texts = [
        generate_text(9, num_words, lang) for lang in SYLLABLES for num_words in (1, 30)
    ]
    texts += [
        "İSTANBUL 𠀀𠀁 x",
        generate_text(1, 50, "en") + generate_text(1, 40_000, "de"),
    ]
    result = collect_by_id(
        identify_languages(make_documents_df(spark, texts), profiles)
    )
    for doc_id, ngrams in enumerate(map(profile, texts)):
        distances = sorted(
            (
                sum(
                    (
                        abs(lang_ngrams.index(g) - rank)
                        if g in lang_ngrams
                        else PROFILE_SIZE
                    )
                    for rank, g in enumerate(ngrams)
                ),
                lang,
            )
            for lang, lang_ngrams in profiles.grams.items()
        )
        best, second_best = (
            1 - distance / PROFILE_SIZE / len(ngrams) for distance, _ in distances[:2]
        )
        assert result[doc_id].lang_pred == distances[0][1]
        assert result[doc_id][2:] == pytest.approx(
            (best, best - second_best, len(ngrams))
        )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    spark, profiles
):
    result = collect_by_id(
        identify_languages(
            make_documents_df(spark, [None, "", "12 ½ _!", "漢字"]), profiles
        )
    )
    assert [result[doc_id][1:3] for doc_id in range(4)] == [("und", 0.0)] * 3 + [
        ("de", 0.0)
    ]


def test_filter_keeps_texts_in_recognised_languages(spark, profiles):
    docs_df = make_documents_df(
        spark,
        [generate_text(7, 80), generate_text(7, 80, "ru"), None, "1 2 3", "漢字 かな"],
    )
    assert collect_ordered_column(filter_by_language(docs_df, profiles), "doc_id") == [
        0,
        1,
    ]
    assert collect_ordered_column(
        filter_by_language(docs_df, profiles, ["ru"]), "doc_id"
    ) == [1]
    assert collect_ordered_column(
        filter_by_language(docs_df, LanguageProfiles({}, PROFILE_SIZE)), "doc_id"
    ) == [0, 1, 4]
    assert set(
        collect_ordered_column(
            identify_languages(docs_df, LanguageProfiles({}, PROFILE_SIZE)), "lang_pred"
        )
    ) == {"und"}


def test_baseline_scores_use_only_texts_whose_prediction_matches_label(spark, profiles):
    matching_texts = [generate_text(7, 80), generate_text(8, 20), generate_text(8, 20)]
    rows = [
        ("en", text) for text in [*matching_texts, generate_text(7, 80, "ru"), None, ""]
    ]
    rows += [(None, generate_text(9, 80)), ("de", generate_text(9, 80))]
    labelled_df = from_rows(spark, rows, "lang string, text string")
    scores = collect_ordered_column(
        identify_languages(make_documents_df(spark, matching_texts), profiles), "score"
    )
    assert compute_baseline_scores(labelled_df, profiles) == pytest.approx(
        {"en": sum(scores) / 3}, abs=1e-6
    )
    assert compute_baseline_scores(labelled_df.limit(0), profiles) == {}


def test_calibrated_threshold_drops_noise_and_keeps_sample_corpus(
    spark, tables, capsys
):
    corpus_df = read_documents(spark, tables)
    rng = random.Random(1)
    corpus_profiles = learn_profiles(corpus_df)
    baseline_scores = compute_baseline_scores(corpus_df, corpus_profiles)
    # Synthetic noise: base64-encoded data and random words.
    words = ("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200))
    noise_df = make_documents_df(
        spark, [base64.b64encode(rng.randbytes(900)).decode(), " ".join(words)]
    )
    assert filter_by_language(noise_df, corpus_profiles).count() == 2
    assert (
        filter_by_language(
            noise_df, corpus_profiles, typical={"unlearned": 1.0}
        ).count()
        == 2
    )
    assert (
        filter_by_language(noise_df, corpus_profiles, typical=baseline_scores).count()
        == 0
    )

    filtered_df = filter_by_language(
        corpus_df, corpus_profiles, typical=baseline_scores
    )
    assert filtered_df.count() == corpus_df.count()
    filtered_df.explain()
    assert len(re.findall(r"guess\(", capsys.readouterr().out)) == 1


def test_baseline_filter_calibrates_on_corpus_and_scores_it_once(
    spark, profiles, capsys
):
    # Synthetic noise: random letters.
    noise = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz  ", k=900))
    rows = [
        *TRAINING_SAMPLES,
        TRAINING_SAMPLES[0],
        (None, generate_text(9, 80)),
        ("en", noise),
        ("en", None),
        (None, ""),
    ]
    docs_df = from_rows(spark, rows, "lang string, text string")
    filtered_df = filter_by_language_baseline(docs_df, profiles, min_score=0.0)
    two_pass_df = filter_by_language(
        docs_df, profiles, None, 0.0, compute_baseline_scores(docs_df, profiles)
    )
    assert (
        Counter(filtered_df.collect())
        == Counter(two_pass_df.collect())
        == Counter(rows[:-3])
    )
    filtered_df.explain()
    assert "guess(" not in capsys.readouterr().out


def test_held_out_accuracy(spark, tables):
    labels_df = read_documents(spark, tables).select("doc_id", "lang")
    rows = queries.language_id(spark, tables).join(labels_df, "doc_id").collect()
    assert len(rows) == labels_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(held_out_correct) >= 0.97 * len(held_out_correct)


def test_held_out_labels_do_not_affect_predictions(spark, tables, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    masked_label = when(is_held_out, "zz").otherwise(col("lang"))
    docs_df = read_documents(spark, tables).withColumn("lang", masked_label)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(queries.language_id(spark, tmp_path)) == collect_by_id(
        queries.language_id(spark, tables)
    )
