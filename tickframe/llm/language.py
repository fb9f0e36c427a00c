"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent n-grams of one to three characters, most frequent first.
They are taken from lower-cased runs of letters, with a space on either side. Ties go to the
shorter n-gram, then to the lower code points. The out-of-place distance from a document to a
language adds up how far each of the document's n-grams lies from its rank in the language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    greatest,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from tickframe.llm.arrays import changes, find_run_starts, sum_by_sorted_key
from tickframe.llm.text import (
    SPACE,
    code_points,
    drop_by_text_digest,
    text_digest,
    text_slices,
    sanitize_text,
)
from tickframe.operators.batches import as_numpy
from tickframe.workspace import materialize

UNDETERMINED = "und"

# An n-gram and the number of its text share one 64-bit key. Every letter lies below 2**18.
_CHAR_BITS = 18
_CHAR_MASK = (1 << _CHAR_BITS) - 1
_NGRAM_BITS = 3 * _CHAR_BITS
_NGRAM_MASK = (1 << _NGRAM_BITS) - 1
_BATCH_TEXTS = 1 << (63 - _NGRAM_BITS)
_BATCH_CHARS = 1 << 17


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's ranked n-grams; `size` is also the penalty for an n-gram it lacks."""

    grams: Mapping[str, Sequence[str]]
    size: int


def learn_profiles(labelled: DataFrame, size: int = 400) -> LanguageProfiles:
    """Count n-grams over every `text` with a non-null `lang`, and keep each language's top `size`.

    Tasks add up their counts before the shuffle, so a dominant language is no hot key. Repeated
    rows count each time. A language whose texts have no letter gets no profile.
    """
    texts = labelled.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    counts = texts.mapInArrow(_count_by_language, "lang string, gram long, count long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top = totals.select("lang", rank.alias("rank"), "gram").filter(col("rank") <= size)
    grams: dict[str, list[str]] = {}
    for lang, _, gram in sorted(top.collect()):
        grams.setdefault(lang, []).append(_decode_ngram(gram))
    return LanguageProfiles(grams, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """One row per input row: `doc_id`, `lang_pred`, `score`, `margin` and `n_grams`.

    `lang_pred` is the nearest language, the first by name on a tie. `score` is 1 for an identical
    ranking and 0 when no n-gram is shared; `margin` is its lead over the runner-up. `n_grams` is
    the length of the document's profile. A null text or one without letters gives `und` and 0, as
    does every text when there are no profiles. Long texts are counted whole, and repeated rows
    alike. Other columns play no part, and an empty table gives no row. Nothing is shuffled.
    """
    guessed = docs.select(
        "doc_id", predict_language(sanitize_text(), profiles).alias("guess")
    )
    return guessed.select("doc_id", "guess.*")


def compute_baseline_scores(
    labelled: DataFrame, profiles: LanguageProfiles
) -> dict[str, float]:
    """Each language's mean score, over every `text` that is labelled so and identified so.

    A language without such a text is left out. Repeated rows count each time.
    """
    guess = predict_language(sanitize_text(), profiles).alias("guess")
    return _mean_scores_by_language(labelled.select("lang", guess))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = 0.1,
    typical: Mapping[str, float] | None = None,
    min_share: float = 0.4,
) -> DataFrame:
    """The rows that score at least `min_score` in one of `languages` (default: any learned one).

    `min_score` turns away foreign writing systems, but random letters of a known one pass it, and
    no higher bar suits every language. So a text must also reach `min_share` of its language's
    `typical` score, if that is given. This bar is lower in proportion for a text too short to fill
    a profile, whose score is weaker evidence. A score right on a bar passes.

    Texts without letters always go. Without any profile nothing else can be judged, so it stays.
    """
    guess = predict_language(sanitize_text(), profiles)
    return docs.filter(
        _passes_language_filter(
            guess, profiles, languages, min_score, typical, min_share
        )
    )


def filter_by_language_baseline(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = 0.1,
    min_share: float = 0.4,
) -> DataFrame:
    """`keep_identified` by the `typical_scores` of these very rows, scoring each text only once."""
    guess = predict_language(sanitize_text(), profiles).alias("guess")
    guessed = materialize(docs.select(text_digest(), "lang", guess))
    typical = _mean_scores_by_language(guessed)
    passes = _passes_language_filter(
        col("guess"), profiles, languages, min_score, typical, min_share
    )
    return drop_by_text_digest(docs, guessed.filter(~passes))


def predict_language(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct with the columns of `identify_languages`, for a non-null text."""
    languages = sorted(profiles.grams)
    known, ranks = _build_rank_table(profiles, languages)
    names = pa.array([*languages, UNDETERMINED])
    size = profiles.size

    def guess(texts: pa.Array) -> pa.Array:
        # Two spare columns of zeros stand in for a missing winner and runner-up.
        scores = np.zeros((len(texts), len(languages) + 2))
        n_grams = np.zeros(len(texts), np.int32)
        for rows in text_slices(texts, _BATCH_CHARS, _BATCH_TEXTS):
            owner, gram, rank = _build_document_profiles(texts[rows].to_pylist(), size)
            slot = np.searchsorted(known, gram)
            slot[known[slot] != gram] = -1
            count = rows.stop - rows.start
            n_grams[rows] = np.bincount(owner, minlength=count)
            worst = size * n_grams[rows].astype(np.int64)
            for column, language_ranks in enumerate(ranks):
                out_of_place = np.minimum(np.abs(language_ranks[slot] - rank), size)
                distance = np.bincount(owner, out_of_place, count)
                scores[rows, column] = (worst - distance) / np.maximum(worst, 1)
        winner = np.where(n_grams > 0, scores.argmax(axis=1), len(languages))
        second, best = np.sort(scores, axis=1)[:, -2:].T
        columns = [
            names.take(winner),
            pa.array(best),
            pa.array(best - second),
            pa.array(n_grams),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "margin", "n_grams"]
        )

    return arrow_udf(
        guess, "lang_pred string, score double, margin double, n_grams int"
    )(text)


def _mean_scores_by_language(guessed: DataFrame) -> dict[str, float]:
    # Decimals add up alike in any order, so a rerun sets the very same bar.
    agreed = when(col("guess.lang_pred") == col("lang"), col("guess.score"))
    labels = guessed.filter(col("lang").isNotNull()).groupBy("lang")
    means = labels.agg(avg(agreed.cast("decimal(7,6)")).cast("double"))
    return {lang: mean for lang, mean in means.collect() if mean is not None}


def _passes_language_filter(
    guess: Column,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None,
    min_score: float,
    typical: Mapping[str, float] | None,
    min_share: float,
) -> Column:
    wanted = guess.lang_pred.isin(*(profiles.grams if languages is None else languages))
    bar = lit(min_score)
    if typical:
        usual = map_from_arrays(lit([*typical]), lit([*typical.values()]))[
            guess.lang_pred
        ]
        bar = greatest(bar, min_share * usual * guess.n_grams / profiles.size)
    return wanted & (guess.score >= bar) if profiles.grams else guess.n_grams > 0


def _build_rank_table(
    profiles: LanguageProfiles, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted n-grams of all profiles, and their rank in each language.

    The last column stands for unknown n-grams. An absent one ranks too far away to be in place.
    """
    packed = [
        [_encode_ngram(gram) for gram in profiles.grams[language]]
        for language in languages
    ]
    known = np.array(sorted({_NGRAM_MASK}.union(*packed)))
    ranks = np.full((len(languages), len(known)), 2 * profiles.size, np.int32)
    for row, grams in enumerate(packed):
        ranks[row, np.searchsorted(known, grams)] = np.arange(len(grams))
    return known, ranks


def _build_document_profiles(
    texts: list[str], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text number, n-gram and rank of each text's `size` most frequent n-grams."""
    owner, gram, count = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((owner << 40) - count, kind="stable")
    rank = np.arange(len(order)) - find_run_starts(changes(owner[order]))
    top = order[rank < size]
    return owner[top], gram[top], rank[rank < size]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"], 16 * _BATCH_CHARS, _BATCH_TEXTS):
            labels = batch["lang"][rows].dictionary_encode()
            texts = batch["text"][rows].to_pylist()
            owner, gram, count = _count_ngrams(texts, as_numpy(labels.indices))
            columns = {
                "lang": labels.dictionary.take(owner),
                "gram": gram,
                "count": count,
            }
            yield pa.record_batch(columns)


def _count_ngrams(texts: list[str], owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Owner, n-gram and count, ordered by n-gram within each owner.

    Only triples of characters are sorted; the counts of their prefixes follow from theirs.
    """
    triples, triple_counts = _count_trigrams(texts, owners)
    pairs, pair_counts = sum_by_sorted_key(triples >> _CHAR_BITS, triple_counts)
    singles, single_counts = sum_by_sorted_key(pairs >> _CHAR_BITS, pair_counts)
    orders = [
        (singles, single_counts, ~_is_space(singles, 0)),
        (pairs, pair_counts, ~(_is_space(pairs, 0) & _is_space(pairs, 1))),
        (triples, triple_counts, ~_is_space(triples, 1)),
    ]
    parts = [
        (*np.divmod(keys[in_word], 1 << length * _CHAR_BITS), counts[in_word])
        for length, (keys, counts, in_word) in enumerate(orders, start=1)
    ]
    return tuple(map(np.concatenate, zip(*parts)))


def _count_trigrams(
    texts: list[str], owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    letters = code_points(f" {' '.join(texts)}  ", _normalize_char)
    owner = np.repeat(owners.astype(np.int16), [len(text) + 1 for text in texts])
    tallies = []
    for start in range(0, len(owner), _BATCH_CHARS):
        keys = owner[start : start + _BATCH_CHARS].astype(np.int64)
        for shift in range(3):
            keys <<= _CHAR_BITS
            keys |= letters[start + shift : start + shift + len(keys)]
        tallies.append(np.unique(keys, return_counts=True))
    keys, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(keys, kind="stable")
    return sum_by_sorted_key(keys[order], counts[order])


def _is_space(keys: np.ndarray, from_end: int) -> np.ndarray:
    return (keys >> from_end * _CHAR_BITS) & _CHAR_MASK == SPACE


def _normalize_char(character: str) -> str:
    return character.lower()[0] if character.isalpha() else " "


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(letter) << place * _CHAR_BITS for place, letter in enumerate(reversed(gram))
    )


def _decode_ngram(gram: int) -> str:
    codes = (gram >> place * _CHAR_BITS & _CHAR_MASK for place in (2, 1, 0))
    return "".join(chr(code) for code in codes if code)
