"""Document toxicity classification using a sentence-level SVM with a subsequence kernel.

The kernel between two sentences is the sum of the word kernel over all word pairs. With Nyström
landmarks, a sentence's margin reduces to a sum of per-word scores, which each task computes once
per distinct word.

Labels are document-level. Every sentence of a clean document is labelled clean. In a toxic
document, the sentences scored highest by the current model are labelled toxic, initially using the
words overrepresented in toxic documents; see Andrews, Tsochantaridis and Hofmann, "Support vector
machines for multiple-instance learning" (2002). In each pass, Spark scores all sentences in the
training documents, and only the top few per document are used for fitting. Logistic calibration
then converts a document's sentence margins into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    left,
    lit,
    log,
    sequence,
    split,
    sqrt,
    transform,
    xxhash64,
)

from tabcast.llm.batches import BoundedCache, expand_runs, sizes_to_offsets, text_udf
from tabcast.llm.frames import let
from tabcast.llm.margins import fit_linear, logistic, sigmoid, squared_hinge
from tabcast.llm.sentences import Sentences
from tabcast.llm.subsequence_kernel import Landmarks, SubsequenceKernel
from tabcast.sources.scratch import materialize
from tabcast.sources.tables import create_literal_table

WordScorer = Callable[[list[str]], Sequence[float]]
Sentence = tuple[str, ...]

_SHINGLE_WORDS = 5
_MIN_STEM_LENGTH = 3
_STEMS_PER_CUE = 16
_MIN_LIFT = 5
_SENTENCES_PER_BATCH = 1024

# Threshold and width of the sigmoid gate on sentence scores, as fractions of the distance to the
# toxic margin. Scores below the threshold come from chance similarity, so they are suppressed.
_FAINT, _FADE = 0.3, 0.05

# Sliding window sizes, in words. A text is scored by its highest window sums, so surrounding clean
# text does not dilute a toxic passage, and weak signals far apart do not accumulate.
_WINDOW_SIZES = (100, 1000)

# Scores are summed in fixed point so that rounding does not depend on the other texts in a batch.
_EVIDENCE_UNIT = 2.0**-32


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    ``max_documents`` caps the number of training documents per label, sampled by id hash. Each of
    the ``passes`` selects the top ``sentences_per_document`` sentences of each document for fitting.
    A toxic landmark needs a stem whose log-likelihood ratio reaches ``significance``, or half the
    highest ratio in a very small sample. Clean landmarks are the words most similar to toxic ones.
    """

    max_documents: int = 4000
    sentences_per_document: int = 3
    passes: int = 2
    toxic_landmarks: int = 192
    clean_landmarks: int = 192
    significance: float = 10.0
    penalty: float = 2.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class SentenceClassifier:
    """Sentence-level SVM. The margin is ``bias`` plus word kernel values weighted by ``coefficients``."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> list[float]:
        """Return each word's contribution to the sentence margin."""
        return self.landmarks.project(words, self.coefficients).tolist()

    def evidence(self, score_cache: BoundedCache, texts: pa.Array) -> np.ndarray:
        """Compute each text's features: log-scaled maximum window sums of scores above the clean margin."""
        sentences = Sentences.of(texts)
        margins = self.bias + sentences.add_up(
            np.array(score_cache(sentences.words), float)
        )
        baseline = np.clip(self.bias, -1, 0.5)
        excess = np.maximum(margins - baseline, 0) / (1 - baseline)
        gated = excess * sigmoid((excess - _FAINT) / _FADE)
        max_scores = [
            _max_window_scores(sentences, gated, size, len(texts))
            for size in _WINDOW_SIZES
        ]
        return np.log1p(np.column_stack(max_scores))


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier with logistic calibration over its window scores."""

    machine: SentenceClassifier | None
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, scoring it in full regardless of length.

        Null texts and texts with no words get the intercept-only score. The result does not depend
        on other rows or columns.
        """
        if self.machine is None:
            return lit(float(sigmoid(self.bias)))

        def score_batch(score_cache: BoundedCache, texts: pa.Array) -> pa.Array:
            log_odds = (
                self.machine.evidence(score_cache, texts) @ self.weights + self.bias
            )
            return pa.array(sigmoid(log_odds).round(9))

        return text_udf(
            lambda: partial(score_batch, BoundedCache(self.machine.word_scores)),
            "double",
        )(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 1 (toxic) or 0 (clean) in ``labels``.

    Other labels, null ids and null texts are ignored. An id with both labels is treated as toxic,
    and exact and near duplicates count once. Other columns are not read. If either class has no
    sentences, as with empty input, the model always predicts the fraction of toxic documents,
    smoothed towards a prior of 0.1.
    """
    sample = materialize(
        _sample_by_label(
            docs, labels, settings.max_documents, id_col, text_col, label_col
        )
    )
    classifier = _fit_sentence_classifier(sample, settings)
    if classifier is None:
        num_toxic, total = sample.agg(count_if("toxic"), count("*")).first()
        return ToxicityModel(
            None, np.zeros(2), float(np.log((num_toxic + 1) / (total - num_toxic + 9)))
        )

    def featurize(score_cache: BoundedCache, texts: pa.Array) -> pa.Array:
        return pa.array(
            classifier.evidence(score_cache, texts).tolist(), pa.list_(pa.float64())
        )

    features_udf = text_udf(
        lambda: partial(featurize, BoundedCache(classifier.word_scores)),
        "array<double>",
    )
    num_toxic, features = zip(
        *sorted(sample.select("toxic", features_udf("text")).collect())
    )
    return ToxicityModel(
        classifier, *fit_linear(np.array(features), np.array(num_toxic), logistic, 0.1)
    )


def _max_window_scores(
    sentences: Sentences, scores: np.ndarray, window_size: int, num_texts: int
) -> np.ndarray:
    """Return each text's maximum sum of ``scores`` over sentences starting within ``window_size`` words.

    A window starts at every sentence, so the windows overlap and cover the whole text.
    """
    starts = sentences.bounds[:-1]
    text_indices = sentences.owners
    ends = np.minimum(
        starts.searchsorted(starts + window_size),
        text_indices.searchsorted(text_indices, "right"),
    )
    prefix_sums = sizes_to_offsets(np.rint(scores / _EVIDENCE_UNIT).astype(np.int64))
    max_scores = np.zeros(num_texts, np.int64)
    np.maximum.at(max_scores, text_indices, prefix_sums[ends] - prefix_sums[:-1])
    return max_scores * _EVIDENCE_UNIT


def _sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample up to ``max_per_label`` documents per label, returning columns ``toxic`` and ``text``."""
    texts = docs.select(id_col, text_col).toDF("id", "text")
    valid_labels = (
        labels.select(id_col, label_col)
        .toDF("id", "label")
        .filter(col("label").isin(0, 1))
    )
    valid_labels = valid_labels.groupBy("id").agg((F.max("label") == 1).alias("toxic"))
    valid_labels = valid_labels.join(texts.select("id"), "id", "left_semi")
    toxic, clean = (
        valid_labels.filter(col("toxic") == is_toxic)
        .orderBy(xxhash64("id"), "id")
        .limit(max_per_label)
        for is_toxic in (True, False)
    )
    sampled = texts.dropna().join(broadcast(toxic.union(clean)), "id")
    unique_by_id = sampled.groupBy("id", "toxic").agg(F.min("text").alias("text"))
    # Drop near duplicates, since a large cluster would make its rare words look like toxicity cues.
    deduped = unique_by_id.groupBy("toxic", _min_hash(col("text"))).agg(
        F.min("text").alias("text")
    )
    return deduped.select("toxic", "text")


def _min_hash(text: Column) -> Column:
    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(_: Column, start: Column) -> Column:
            return xxhash64(*[get(words, start + n) for n in range(_SHINGLE_WORDS)])

        return transform(words, hash_shingle_at)

    return array_min(let(split(text, r"\s+"), hash_shingles))


def _fit_sentence_classifier(
    sample: DataFrame, settings: ToxicitySettings
) -> SentenceClassifier | None:
    cues = _select_cue_words(sample, settings.toxic_landmarks, settings.significance)
    if not cues:
        return None

    def score_words(words: list[str]) -> list[float]:
        return [cues.get(word, 0.0) for word in words]

    cue_landmarks = Landmarks(settings.kernel, cues)
    classifier = None
    clean = set()
    for _ in range(settings.passes):
        toxic, hard_negatives = _top_scoring_sentences(
            sample, score_words, settings.sentences_per_document
        )
        clean.update(hard_negatives)
        if not toxic or not clean:
            return None
        contrast_words = _select_contrast_words(
            cue_landmarks, clean, settings.clean_landmarks
        )
        landmarks = Landmarks(settings.kernel, [*cues, *contrast_words])
        classifier = _fit_sentences(
            landmarks, sorted(toxic), sorted(clean), settings.penalty
        )
        score_words = classifier.word_scores
    return classifier


def _select_cue_words(
    sample: DataFrame, max_words: int, significance: float
) -> dict[str, float]:
    """Return the words most overrepresented in toxic documents, scored by word counts and best stem lift."""

    def extract_words(texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        offsets = sentences.bounds[
            np.searchsorted(sentences.owners, np.arange(len(texts) + 1))
        ]
        return pa.ListArray.from_arrays(offsets, sentences.words.take(sentences.codes))

    word = explode(
        array_distinct(text_udf(lambda: extract_words, "array<string>")("text"))
    )
    counts = materialize(
        sample.select("toxic", word.alias("word"))
        .groupBy("word")
        .agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
    )
    padded_word = concat("word", lit(" "))
    lengths = sequence(
        least(lit(_MIN_STEM_LENGTH), F.length(padded_word)), F.length(padded_word)
    )
    stems = explode(transform(lengths, lambda length: left(padded_word, length)))
    stemmed = counts.withColumn("stem", stems)
    toxic_stems = _find_toxic_stems(
        counts, stemmed, _STEMS_PER_CUE * max_words, significance
    )
    strength = sqrt(F.max(col("lift") * col("in_toxic") / (col("in_clean") + 2)))
    cues = stemmed.filter(col("in_toxic") > 0).join(broadcast(toxic_stems), "stem")
    cues = cues.groupBy("word").agg(strength.alias("strength"))
    return dict(cues.orderBy(desc("strength"), "word").limit(max_words).collect())


def _find_toxic_stems(
    counts: DataFrame, stemmed: DataFrame, max_stems: int, significance: float
) -> DataFrame:
    """Return each ``stem`` significantly overrepresented in toxic documents, with its ``lift``."""
    toxic_count = F.sum("in_toxic")
    clean_count = F.sum("in_clean")
    toxic_total, clean_total = (
        total or 1 for total in counts.agg(toxic_count, clean_count).first()
    )
    pooled_rate = (toxic_count + clean_count) / (toxic_total + clean_total)
    log_likelihood_ratio = sum(
        observed * log(greatest(observed, lit(1)) / (pooled_rate * total))
        for observed, total in ((toxic_count, toxic_total), (clean_count, clean_total))
    )
    lift = toxic_count / (clean_count * (toxic_total / clean_total) + 0.25)
    stems = stemmed.groupBy("stem").agg(
        lift.alias("lift"), log_likelihood_ratio.alias("surprise")
    )
    high_lift_stems = stems.filter(col("lift") >= _MIN_LIFT)
    top_stems = (
        high_lift_stems.orderBy(desc("surprise"), "stem").limit(max_stems).collect()
    )
    significant = [
        row[:2]
        for row in top_stems
        if row.surprise >= min(significance, top_stems[0].surprise / 2)
    ]
    return create_literal_table(
        counts.sparkSession, significant, "stem string, lift double"
    )


def _top_scoring_sentences(
    sample: DataFrame, scorer: WordScorer, top_k: int
) -> tuple[set[Sentence], set[Sentence]]:
    """Return the ``top_k`` highest-scoring sentences per document, as (toxic, clean) sets."""

    def select_top_k(score_cache: BoundedCache, texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        scores = sentences.add_up(np.array(score_cache(sentences.words), float)).round(
            9
        )
        sizes = np.bincount(sentences.owners, minlength=len(texts))
        top_indices = np.lexsort((-scores, sentences.owners))[
            expand_runs(sizes)[1] < top_k
        ]
        offsets = sizes_to_offsets(np.minimum(sizes, top_k))
        return pa.ListArray.from_arrays(offsets, sentences.spelled(top_indices))

    top_k_udf = text_udf(
        lambda: partial(select_top_k, BoundedCache(scorer)), "array<array<string>>"
    )
    sentences_by_label = {True: set(), False: set()}
    for is_toxic, sentences in sample.select("toxic", top_k_udf("text")).collect():
        sentences_by_label[is_toxic].update(
            tuple(sorted(sentence)) for sentence in sentences
        )
    return sentences_by_label[True], sentences_by_label[False]


def _select_contrast_words(
    cues: Landmarks, clean: set[Sentence], max_words: int
) -> list[str]:
    """Return the top non-cue words from clean sentences, ranked by cue similarity times log frequency."""
    word_counts = Counter(word for sentence in clean for word in sentence)
    words = sorted(word_counts.keys() - set(cues.words))
    similarity = cues.project(words, np.eye(len(cues.words), dtype=np.float32)).max(
        axis=1
    )
    weights = similarity * np.log1p([word_counts[word] for word in words])
    return [words[i] for i in np.argsort(-weights, kind="stable")[:max_words]]


def _fit_sentences(
    landmarks: Landmarks, toxic: list[Sentence], clean: list[Sentence], penalty: float
) -> SentenceClassifier:
    sentences = toxic + clean
    whitening = landmarks.whitening.astype(np.float32)
    features = np.empty((len(sentences), whitening.shape[1]), np.float32)
    for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
        batch = pa.array(
            sentences[start : start + _SENTENCES_PER_BATCH], pa.list_(pa.string())
        )
        encoded = batch.values.dictionary_encode()
        word_features = landmarks.project(encoded.dictionary.to_pylist(), whitening)[
            encoded.indices
        ]
        features[start : start + len(batch)] = np.add.reduceat(
            word_features, batch.offsets[:-1]
        )
    is_toxic = np.arange(len(sentences)) < len(toxic)
    weights, bias = fit_linear(features, is_toxic, squared_hinge, penalty)
    return SentenceClassifier(landmarks, landmarks.whitening @ weights, bias)
