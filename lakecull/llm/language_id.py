"""Language identification with string kernels (Ionescu et al., 2014).

The blended-spectrum presence kernel of two texts counts the character n-grams, of every length up to a limit, that
occur in both, scaled so that each text has 1 with itself. A kernel ridge regression per language, one against the
rest, is solved over a few landmark texts (the Nyström method): tasks sum up its normal equations, which are only as
large as the number of landmarks squared.

The kernel is an inner product of presence vectors, so the landmarks' vectors and their coefficients are multiplied
once, and scoring a batch of texts is a single matrix product. N-grams are hashed, which bounds the model's size.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.errors import DestinationError
from lakecull.llm.arrays import distinct
from lakecull.llm.shared_files import exists, open_file, publishing
from lakecull.llm.tables import unnest_columns, nest_columns
from lakecull.llm.tasks import (
    add_text_columns,
    map_batches,
    map_texts,
    make_record_batch,
    iter_text_slices,
)
from lakecull.operators.frozen import freeze

UNDETERMINED = "und"
# The sample has room for so many texts of each language, which bounds the languages and with them the model.
MIN_QUOTA = 32

_NGRAM_HASH_BITS = 18
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CELLS_PER_PRODUCT = 2 * 1024**2
_TRAINING_TASKS = 8

_PREDICTIONS_SCHEMA = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])
_ARRAYS_SCHEMA = pa.schema([("values", pa.binary())])


def compute_ngram_spectrum(text: bytes, longest: int) -> np.ndarray:
    """The distinct hashes of a text's lower-case character n-grams; none if it has no letter."""
    letters = text.decode(errors="replace")
    if not any(map(str.isalpha, letters)):
        return np.zeros(0, np.uint32)
    codes = np.frombuffer(f" {letters.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [codes * _NGRAM_HASH_MULTIPLIER]
    for length in range(1, longest):
        hashes.append((hashes[-1][:-1] + codes[length:]) * _NGRAM_HASH_MULTIPLIER)
    return distinct(np.concatenate(hashes) >> (32 - _NGRAM_HASH_BITS))


@dataclass(frozen=True)
class LanguageIdentifier:
    """``weights`` has a column per language, and a row for each of ``grams`` and a last one for all other n-grams."""

    languages: Sequence[str]
    longest: int
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, file: str) -> LanguageIdentifier:
        """The model that ``save`` stored."""
        with open_file(file) as source, np.load(io.BytesIO(source.read())) as arrays:
            return cls(
                arrays["languages"].tolist(),
                int(arrays["longest"]),
                arrays["grams"],
                arrays["weights"],
            )

    def save(self, file: str) -> None:
        """Store the model in a new file, so that later jobs can apply it to corpora that have no labels."""
        if exists(file):
            raise DestinationError(f"{file} exists already")
        archive = io.BytesIO()
        np.savez_compressed(archive, **asdict(self))
        with publishing(file) as stream:
            stream.write(archive.getvalue())

    def predict(self, documents: DataFrame) -> DataFrame:
        """Every row with ``lang_pred`` and ``score`` for its whole ``text``, and nothing but that. Nothing is shuffled.

        The score is the winning regression's estimate that the text is in its language, clipped to between 0 and 1.
        Ties go to the first language in alphabetical order. A text that is null or has no letter is ``und`` with score
        0, as is every text if nothing was learned. The new columns replace those of the same names.
        """
        shared = documents.sparkSession.sparkContext.broadcast(self)
        return add_text_columns(
            documents, lambda texts: shared.value.classify(texts), _PREDICTIONS_SCHEMA
        )

    def classify(self, texts: Sequence[bytes]) -> tuple[list[str], list[float]]:
        """The language and the score of each UTF-8 text."""
        columns = _build_ngram_index(self.grams)
        names = []
        scores = []
        for batch in batched(texts, max(1, _CELLS_PER_PRODUCT // len(self.weights))):
            spectra = [compute_ngram_spectrum(text, self.longest) for text in batch]
            presence = np.zeros((len(batch), len(self.weights)), np.float32)
            for row, grams in zip(presence, spectra):
                row[columns.take(grams)] = 1
            for estimates, grams in zip(presence @ self.weights, spectra):
                known = len(grams) and len(self.languages)
                names.append(
                    self.languages[estimates.argmax()] if known else UNDETERMINED
                )
                scores.append(
                    min(max(float(estimates.max()) / len(grams) ** 0.5, 0.0), 1.0)
                    if known
                    else 0.0
                )
        return names, scores


def train_language_identifier(
    labelled: DataFrame,
    max_rows: int = 8192,
    landmarks: int = 384,
    longest: int = 4,
    ridge: float = 0.01,
) -> LanguageIdentifier:
    """Learn ``lang`` from ``text``, on at most ``max_rows`` whole texts drawn evenly from the languages.

    Rows with a null label or without a letter teach nothing, and repeated rows count once, so neither can crowd a
    language's other texts out. A language with few texts gives all of them and leaves the rest of its share to the
    others. The sample depends on the texts and labels alone, not on their order.

    If there are more than ``max_rows / MIN_QUOTA`` labels, those with the fewest distinct texts are not learned, the
    alphabetically later ones first. Their texts are then scored like any unlabelled ones.
    """
    sample, languages = _balanced_sample(labelled, max_rows)
    chosen = sample.orderBy("draw").limit(landmarks)
    encoded = map_texts(
        chosen,
        lambda texts: [
            [compute_ngram_spectrum(text, longest).tobytes() for text in texts]
        ],
        _ARRAYS_SCHEMA,
    )
    spectra = [np.frombuffer(row[0], np.uint32) for row in encoded.collect() if row[0]]
    if not spectra:
        return LanguageIdentifier(
            (), longest, np.zeros(0, np.uint32), np.zeros((1, 0), np.float32)
        )

    equations = partial(_accumulate_normal_equations, spectra, languages, longest)
    parts = map_batches(
        sample.select("text", "lang").coalesce(_TRAINING_TASKS),
        equations,
        _ARRAYS_SCHEMA,
    ).collect()
    gram, moments = np.hsplit(
        sum(np.frombuffer(row[0]) for row in parts).reshape(len(spectra), -1),
        [len(spectra)],
    )
    kernel = LandmarkKernel(spectra)
    coefficients = np.linalg.solve(
        gram + ridge * kernel(spectra) + 1e-8 * np.eye(len(spectra)), moments
    )
    return LanguageIdentifier(
        languages, longest, kernel.grams, kernel.weights(coefficients)
    )


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.35,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """The rows, unchanged, whose text is identified with at least that score, as one of ``wanted`` if given.

    Texts without a letter always go. If nothing was learned, there is no ground to reject any other.
    """
    if not identifier.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    predicted = identifier.predict(nest_columns(documents, text=F.col("text")))
    accepted = F.col("lang_pred").isin(
        list(identifier.languages if wanted is None else wanted)
    )
    return unnest_columns(predicted.where(accepted & (F.col("score") >= min_score)))


class LandmarkKernel:
    """The normalized presence kernel between any texts and some landmarks, all given by their spectra."""

    def __init__(self, landmarks: Sequence[np.ndarray]):
        self.grams = distinct(np.concatenate(landmarks))
        self._landmarks, self._columns = landmarks, _build_ngram_index(self.grams)
        self._holders = np.zeros((len(self.grams) + 1, len(landmarks)), np.uint8)
        for number, grams in enumerate(landmarks):
            self._holders[self._columns[grams], number] = 1

    def __call__(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        shared = np.array(
            [
                self._holders[self._columns[grams]].sum(axis=0, dtype=np.uint32)
                for grams in spectra
            ]
        )
        return shared / np.sqrt(
            np.outer(
                [len(it) or 1 for it in spectra], [len(it) for it in self._landmarks]
            )
        )

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        """The landmarks' unit presence vectors times their coefficients."""
        weights = np.zeros((len(self._holders), coefficients.shape[1]))
        for grams, row in zip(self._landmarks, coefficients):
            weights[self._columns[grams]] += row / np.sqrt(len(grams))
        # On this grid every sum of weights is exact in single precision, so a score does not depend on its batch.
        grid = 2.0 ** (np.frexp(np.abs(weights).sum(axis=0).max())[1] - 23)
        return (np.rint(weights / grid) * grid).astype(np.float32)


def _build_ngram_index(grams: np.ndarray) -> np.ndarray:
    """The place of every possible n-gram hash among ``grams``, or one beyond them."""
    columns = np.full(2**_NGRAM_HASH_BITS, len(grams))
    columns[grams] = np.arange(len(grams))
    return columns


def _balanced_sample(labelled: DataFrame, max_rows: int) -> tuple[DataFrame, list[str]]:
    """The sample and its languages. Any number of rows with the lowest ``draw`` is again a balanced sample."""
    rows = labelled.selectExpr("string(text) AS text", "string(lang) AS lang")
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    counts = dict(
        sizes.orderBy(F.desc("texts"), "lang").take(max(1, max_rows // MIN_QUOTA))
    )
    quota = _compute_language_quota(sorted(counts.values()), max_rows)
    surplus = chain.from_iterable(
        (F.lit(lang), F.lit(count / quota)) for lang, count in counts.items()
    )
    draw = (F.xxhash64("text", "lang") / 2.0**64 + 0.5) * (
        F.create_map(*surplus)[F.col("lang")] if counts else 1
    )
    drawn = freeze(rows.withColumn("draw", draw).where(F.col("draw") <= 1).distinct())
    lowest = drawn.rows.select("draw", "lang").orderBy("draw").limit(max_rows)
    cutoff, languages = lowest.agg(F.max("draw"), F.collect_set("lang")).first()
    return drawn.rows.where(F.col("draw") <= F.lit(cutoff)), sorted(languages)


def _compute_language_quota(ascending: Sequence[int], max_rows: int) -> float:
    """The most texts that one language may give, if those with fewer give all of theirs."""
    for place, count in enumerate(ascending):
        if count * (len(ascending) - place) > max_rows:
            return max_rows / (len(ascending) - place)
        max_rows -= count
    return max(ascending, default=1)


def _accumulate_normal_equations(
    landmarks: Sequence[np.ndarray],
    languages: Sequence[str],
    longest: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    kernel = LandmarkKernel(landmarks)
    sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in batches:
        for texts, labels in iter_text_slices(*batch.columns):
            similarities = kernel(
                [compute_ngram_spectrum(text, longest) for text in texts]
            )
            targets = [
                [label == language for language in languages]
                for label in labels.to_pylist()
            ]
            sums += similarities.T @ np.hstack([similarities, targets])
    yield make_record_batch(_ARRAYS_SCHEMA, [sums.tobytes()])
