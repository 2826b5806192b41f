"""A convolutional text classifier for toxicity, trained in numpy.

Whole words, and beside them their beginnings, which inflected forms share, are hashed into an
embedding table; a word is the mean of its rows. Filters of several widths run over the whole
text, and each filter's largest response feeds a logistic output. Its weights are never negative,
so words can only add to a score, and a text with little in it scores low. As filters are linear,
their responses are sums of one row for each word, and a word's row is computed once and kept. The
decision threshold is calibrated by language on rows kept from training; the language is guessed
from the text's own function words, and the score is shifted so that 0.5 is the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.texts import add_columns, blocks, plain_words, texts_of, word_hashes

BUCKETS = 1 << 18
#: Lengths in characters of the beginnings that are read beside the whole word.
BEGINNINGS = range(3, 9)
WIDTHS = (1, 2, 3)
#: The table rows of word number 0.
NO_WORD = pa.array([[]], pa.list_(pa.int32()))

#: Frequent function words that tell the languages apart; other texts share one threshold.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with as on are this by an be",
    "de": "der die und das ist nicht im den dem des ein eine mit von sich auch auf",
    "fr": "le les et est des une dans que pour du au pas sur la il",
    "es": "el los las y es en que una por con para del se lo como",
}

#: Chinese and Japanese characters (U+3000 to U+9FFF in UTF-8), which no spaces part into words.
_UNSPACED = re.compile(rb"[\xe3-\xe9][\x80-\xbf]{2}")


def words_of(text: bytes | None) -> list[bytes]:
    """A text's plain words; each Chinese or Japanese character is a word."""
    return plain_words(_UNSPACED.sub(rb" \g<0> ", text or b""))


def rows_of(words: list[bytes]) -> pa.ListArray:
    """Table rows of each whole word and of its beginnings, counted in characters; the word's end is marked."""
    marked = [word.decode(errors="replace") + ">" for word in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    hashes = [word_hashes(marked), *(word_hashes([m[:n] for m in marked]) for n in BEGINNINGS)]
    own = np.stack([lengths > 0, *(lengths > n for n in BEGINNINGS)], axis=1)
    rows = (np.stack(hashes, axis=1)[own] % np.uint64(BUCKETS)).astype(np.int32)
    return pa.ListArray.from_arrays(np.cumsum([0, *own.sum(axis=1)], dtype=np.int32), rows)


class Vocabulary(dict):
    """Numbers words from 1 as they are looked up; ``new`` has those whose table rows were not asked for yet. 0 is no word."""

    def __init__(self):
        self.new = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        self.new.append(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers, then zeros, so that the widest filter fits at every word."""
        found = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        return np.concatenate([found, np.zeros(max(WIDTHS) - 1 + (len(found) == 0), np.int32)])

    def new_rows(self) -> pa.ListArray:
        """Table rows of the words looked up for the first time since the last call."""
        words, self.new = self.new, []
        return rows_of(words)


class ConvolutionalClassifier:
    """Embeddings (``BUCKETS`` x ``size``), ``filters`` of each width, and the output weights."""

    def __init__(self, size: int = 8, filters: int = 6, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.embeddings = np.zeros((BUCKETS, size), np.float32)
        self.filters = {w: rng.normal(0, 0.5, (w, size, filters)).astype(np.float32) for w in WIDTHS}
        self.output = np.abs(rng.normal(0, 0.5, len(WIDTHS) * filters)).astype(np.float32)
        self.bias = np.float32(0)
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)

    def vectors(self, word_rows: pa.ListArray) -> np.ndarray:
        """The embedding of each word, given by its table rows: their mean, or 0 for no word."""
        sizes = word_rows.value_lengths().to_numpy()
        found = np.zeros((len(word_rows), self.embeddings.shape[1]), np.float32)
        if sizes.any():
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            found[sizes > 0] = np.add.reduceat(self.embeddings[word_rows.flatten().to_numpy()], starts) / sizes[sizes > 0, None]
        return found

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the filters' responses, at each place under them."""
        return vectors @ np.concatenate([place for filters in self.filters.values() for place in filters], axis=1)

    def along(self, words: np.ndarray, responses: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the responses of its filters at every word of a text."""
        n, count, column = len(words) - max(WIDTHS) + 1, self.output.size // len(WIDTHS), 0
        rows = responses[words]
        for width in WIDTHS:
            response = rows[:n, column : column + count]
            for shift in range(1, width):
                response = response + rows[shift : shift + n, column + shift * count : column + (shift + 1) * count]
            column += width * count
            yield response

    def pooled(self, words: np.ndarray, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter over the text (at least 0), and where it is."""
        best, places = [], []
        for response in self.along(words, responses):
            at = response.argmax(axis=0)
            places.append(at)
            best.append(response[at, np.arange(len(at))])
        return np.maximum(np.concatenate(best), 0), np.concatenate(places)

    def margin(self, words: np.ndarray, responses: np.ndarray) -> float:
        best = np.concatenate([response.max(axis=0) for response in self.along(words, responses)])
        return float(np.maximum(best, 0) @ self.output + self.bias)

    def scores(self, margins: np.ndarray, languages: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(margins - self.thresholds[languages], -30, 30)))

    def _start_from_counts(self, texts: list[np.ndarray], labels: np.ndarray, word_rows: pa.ListArray, least: int, prior: float) -> np.ndarray:
        """Start each row at its log odds of being in toxic texts; returns which rows are in fewer than ``least`` texts.

        ``prior`` texts of the average kind are added to each row's own, which holds rare words back.
        """
        held = np.zeros((2, BUCKETS))
        for text, label in zip(texts, labels):
            held[int(label), np.unique(word_rows.take(np.unique(text)).flatten().to_numpy())] += 1
        share = labels.mean()
        odds = np.log((held[1] + prior * share) / (held[0] + prior * (1 - share)) * (1 - share) / share)
        rare = held.sum(axis=0) < least
        odds[rare] = 0
        self.embeddings[:, 0] = odds
        for filters in self.filters.values():
            filters[:, 0] = np.abs(filters[:, 0])
        return rare

    def train(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        word_rows: pa.ListArray,
        epochs: int = 6,
        batch: int = 32,
        rate: float = 0.05,
        least: int = 2,
        prior: float = 10,
        seed: int = 3,
    ) -> None:
        """Adagrad on the logistic loss; both classes weigh the same. Gradients flow through the largest responses.

        ``texts`` are word numbers and ``word_rows`` has each number's table rows, none for 0.
        """
        rng = np.random.default_rng(seed)
        rare = self._start_from_counts(texts, labels, word_rows, least, prior)
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        parameters = [self.embeddings, *self.filters.values(), self.output]
        squares = [np.full_like(p, 1e-3) for p in parameters]
        count = self.output.size // len(WIDTHS)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                used, own_words = np.unique(np.concatenate([texts[i] for i in chosen]), return_inverse=True)
                vectors = self.vectors(word_rows.take(used))
                responses = self.responses(vectors)
                vector_steps = np.zeros_like(vectors)
                filter_steps = {w: np.zeros_like(f) for w, f in self.filters.items()}
                output_step, bias_step = np.zeros_like(self.output), 0.0
                for i, words in zip(chosen, np.split(own_words, np.cumsum([len(texts[i]) for i in chosen])[:-1])):
                    values, places = self.pooled(words, responses)
                    p = 1 / (1 + np.exp(-np.clip(values @ self.output + self.bias, -30, 30)))
                    error = np.float32((p - labels[i]) * weight[i] / batch)
                    output_step += error * values
                    bias_step += error
                    back = error * self.output * (values > 0)
                    for k, (w, filters) in enumerate(self.filters.items()):
                        own = slice(k * count, (k + 1) * count)
                        for shift in range(w):
                            at = words[places[own] + shift]
                            filter_steps[w][shift] += vectors[at].T * back[own]
                            np.add.at(vector_steps, at, filters[shift].T * back[own, None])
                touched = np.flatnonzero(vector_steps.any(axis=1) & (used > 0))
                if len(touched):
                    changed = word_rows.take(used[touched])
                    sizes = changed.value_lengths().to_numpy()
                    rows, which = np.unique(changed.flatten().to_numpy(), return_inverse=True)
                    step = np.zeros((len(rows), vectors.shape[1]), np.float32)
                    np.add.at(step, which, np.repeat(vector_steps[touched] / sizes[:, None], sizes, axis=0))
                    step[rare[rows]] = 0
                    squares[0][rows] += step**2
                    self.embeddings[rows] -= rate * step / np.sqrt(squares[0][rows])
                for parameter, square, change in zip(parameters[1:], squares[1:], [*filter_steps.values(), output_step]):
                    square += change**2
                    parameter -= rate * change / np.sqrt(square)
                np.maximum(self.output, 0, out=self.output)
                self.bias -= np.float32(rate * bias_step)

    def calibrate(self, margins: np.ndarray, languages: np.ndarray, labels: np.ndarray, toxic_share: float, shared: float = 100) -> None:
        """Per language, the margin that gives the fewest errors.

        All rows together count for each language as ``shared`` rows of its own, so a threshold moves
        away from the common one as a language gets rows.

        ``toxic_share`` is the share of toxic documents among all, which the sample doesn't keep.
        """
        weights = np.where(labels == 1, toxic_share / max(labels.mean(), 1e-9), (1 - toxic_share) / max(1 - labels.mean(), 1e-9))
        for language in range(len(self.thresholds)):
            self.thresholds[language] = _fewest_errors(margins, labels, weights * ((languages == language) + shared / max(len(labels), 1)))


class Scorer:
    """Scores texts with a trained classifier; the rows of words already seen are kept, up to ``most_words``."""

    def __init__(self, model: ConvolutionalClassifier, most_words: int = 100_000):
        self.model, self.most_words = model, most_words
        self._forget()

    def _forget(self) -> None:
        self.vocabulary = Vocabulary()
        self.responses = np.zeros((1024, self.model.responses(self.model.embeddings[:1]).shape[1]), np.float32)
        self.languages = np.zeros((1024, len(FUNCTION_WORDS)), np.int32)
        for column, words in enumerate(FUNCTION_WORDS.values()):
            self.languages[self.vocabulary.numbers(words.encode().split())[: -max(WIDTHS) + 1], column] = 1

    def _learn(self, known: list[int]) -> None:
        """Compute the responses to new words; ``known`` has the size of the vocabulary before and after each text."""
        if known[-1] >= len(self.responses):
            more = ((0, known[-1] + 1), (0, 0))
            self.responses, self.languages = np.pad(self.responses, more), np.pad(self.languages, more)
        vectors = self.model.vectors(self.vocabulary.new_rows())
        for start, end in pairwise(known):  # a product's rounding depends on its size, so each text has its own
            if start < end:
                self.responses[start + 1 : end + 1] = self.model.responses(vectors[start - known[0] : end - known[0]])

    def margins(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """How toxic each text is, and its language. The table rows of all texts' new words are found at once."""
        margins, languages = [], []
        while len(margins) < len(texts):
            if len(self.vocabulary) > self.most_words:
                self._forget()
            numbered, known = [], [len(self.vocabulary) - len(self.vocabulary.new)]
            for text in texts[len(margins) :]:
                if numbered and len(self.vocabulary) > self.most_words:
                    break
                numbered.append(self.vocabulary.numbers(words_of(text)))
                known.append(len(self.vocabulary))
            self._learn(known)
            for words in numbered:
                counts = self.languages[words].sum(axis=0)
                languages.append(int(counts.argmax()) if counts.max() > 0 else len(FUNCTION_WORDS))
                margins.append(self.model.margin(words, self.responses))
        return np.array(margins), np.array(languages, np.int64)

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return self.model.scores(*self.margins(texts))


def _fewest_errors(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the widest gap between margins among those with the fewest errors."""
    order = np.argsort(margins)
    margins, toxic, clean = margins[order], (weights * (labels == 1))[order], (weights * (labels == 0))[order]
    edges = np.concatenate([[margins[0] - 1], margins, [margins[-1] + 1]]) if len(margins) else np.zeros(2)
    errors = np.concatenate([[0], np.cumsum(toxic)]) + clean.sum() - np.concatenate([[0], np.cumsum(clean)])
    gaps = np.where(errors <= errors.min() + 1e-9, np.diff(edges), -1)
    best = int(gaps.argmax())
    return float((edges[best] + edges[best + 1]) / 2)


def train_toxicity_classifier(documents: DataFrame, labels: DataFrame, max_rows: int = 6000) -> ConvolutionalClassifier:
    """Fit on at most ``max_rows`` labelled documents, half of them toxic if there are as many.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other rows are left out. The sample is
    chosen by a hash of the id. A fifth of it is kept from training to calibrate thresholds. Without rows
    of both classes, the classifier is untrained and rejects nothing.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    by_hash = (F.xxhash64("doc_id"), "doc_id")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = known.where("toxic = 1").orderBy(*by_hash).limit(max_rows // 2)
    chosen = chosen.union(known.where("toxic = 0").orderBy(*by_hash).limit(max_rows // 2))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows rows
    rows = rows.withColumn("text", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    sample = sorted((r["doc_id"], bytes(r["text"]), r["toxic"]) for r in rows.collect())
    toxic = np.array([label for _, _, label in sample])
    model = ConvolutionalClassifier()
    kept = np.random.default_rng(11).random(len(sample)) < 0.2
    if len(set(toxic[~kept].tolist())) < 2:
        model.thresholds[:] = np.inf
        return model
    vocabulary = Vocabulary()
    texts = [vocabulary.numbers(words_of(text)) for (_, text, _), k in zip(sample, kept) if not k]
    model.train(texts, toxic[~kept], pa.concat_arrays([NO_WORD, vocabulary.new_rows()]))
    scorer = Scorer(model)
    margins, languages = scorer.margins([text for (_, text, _), k in zip(sample, kept) if k])
    model.calibrate(margins, languages, toxic[kept], counts[1] / (counts[0] + counts[1]))
    return model


def score_toxicity(documents: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """``documents`` with ``toxicity``: 0 to 1 from the whole text, 0.5 or more where it is judged toxic.

    A null or empty text is scored as one without words. A column of that name is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        scorer = Scorer(sent.value)
        return lambda batch: [np.concatenate([scorer.scores(texts_of(part)) for part in blocks([batch], most_bytes=1 << 20)])]

    return add_columns(documents, [T.StructField("toxicity", T.DoubleType())], start)
