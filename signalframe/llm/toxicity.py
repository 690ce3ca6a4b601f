"""Score texts for toxicity with weak supervision.

Words, word beginnings, patterns and, in scripts without spaces, letter n-grams that are far
more frequent in documents marked toxic become voters. A generative model estimates from their
agreements how accurate each voter is and how strongly voters repeat each other, and turns the
votes on a document into the probability that it is toxic. A linear classifier over all of
these terms learns from these probabilities and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About as many marked documents are used for training, chosen by the hash of their ids.
TRAINING_ROWS = 20_000
#: Training documents that a term must occur in to become a feature.
SEEN = 5
#: Correlation within a class from which voters count as repeating each other.
REPEATS = 0.8
#: Lengths of word beginnings, which also cover unseen inflected forms.
STEMS = (4, 6)
WORD = regex.compile(r"[\p{L}\p{M}]+")
#: Letters of scripts that put no spaces between words (Thai and Lao, Burmese, Khmer, kana, Han), and the lengths of their n-grams.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED_RUN = regex.compile(f"[{UNSPACED}]+")
GRAMS = (1, 2, 3, 4)
#: Signs of abuse that no single word shows: letters replaced or parted by signs, and shouting.
PATTERNS = {
    "<masked>": regex.compile(r"(?<=\p{L})[*@#$!]+(?=\p{L})"),
    "<parted>": regex.compile(r"[.*_-]\p{L}[.*_-]\p{L}[.*_-]\p{L}(?!\p{L})"),
    "<shouted>": regex.compile(r"\b\p{Lu}{3,}(?:[\s!,]+\p{Lu}{3,}){2,}"),
}


def terms(text: str) -> set[str]:
    """What voters and features are made of.

    These are words, their beginnings (marked by a hyphen), n-grams of unspaced letters and
    the names of patterns that occur (in angle brackets).
    """
    words, grams = set(WORD.findall(text.lower())), set()
    if not text.isascii():
        for word in [word for word in words if max(word) >= UNSPACED[0] and UNSPACED_RUN.search(word)]:
            words.remove(word)
            words.update(filter(None, UNSPACED_RUN.split(word)))
            grams.update(run[at : at + n] for run in UNSPACED_RUN.findall(word) for n in GRAMS for at in range(len(run) - n + 1))
    for n in STEMS:
        grams.update([word[:n] + "-" for word in words if len(word) >= n])
    return words | grams | {name for name, pattern in PATTERNS.items() if pattern.search(text)}


@dataclass
class Sample:
    """Which of the numbered ``terms`` each training document has: ``term[k]`` occurs in document ``doc[k]``."""

    terms: list[str]
    doc: np.ndarray
    term: np.ndarray
    toxic: np.ndarray

    @classmethod
    def read(cls, texts: list[str], toxic: list[bool]) -> Sample:
        held = pa.array([sorted(terms(text)) for text in texts], pa.list_(pa.string()))
        coded = held.flatten().dictionary_encode()
        doc = np.repeat(np.arange(len(texts)), held.value_lengths().to_numpy())
        return cls(coded.dictionary.to_pylist(), doc, coded.indices.to_numpy().astype(np.int64), np.array(toxic, bool))

    def seen_in(self, docs: int) -> Sample:
        """Only terms that occur in this many documents."""
        kept = np.bincount(self.term, minlength=len(self.terms)) >= docs
        number, held = np.cumsum(kept) - 1, kept[self.term]
        return Sample([self.terms[k] for k in np.flatnonzero(kept)], self.doc[held], number[self.term[held]], self.toxic)


def find_voters(sample: Sample) -> np.ndarray:
    """Numbers of all terms with a clear lead in toxic documents."""
    bad, good = (np.bincount(sample.term[sample.toxic[sample.doc] == kind], minlength=len(sample.terms)) for kind in (True, False))
    n_bad = int(sample.toxic.sum())
    # What is surely more than chance: two standard deviations below the count.
    sure = np.maximum(bad - 2 * np.sqrt(bad), 0) / max(n_bad, 1)
    lead = np.log((sure + 1e-4) / (good / max(len(sample.toxic) - n_bad, 1) + 1e-4))
    return np.flatnonzero((sure > 0) & (lead > 2))


def posteriors(votes: np.ndarray, counts: np.ndarray, share: float, rounds: int = 25) -> np.ndarray:
    """Probability of toxicity for each row of votes (0 or 1), met ``counts`` times.

    Expectation-maximisation over the accuracies of all voters, starting from any vote
    meaning toxic. A voter that tends to vote together with others within a class
    counts for less, in proportion to its correlations.
    """
    guess = np.where(votes.any(1), 0.9, 0.02)
    for _ in range(rounds):
        log_odds = np.full(len(votes), np.log(share / (1 - share)))
        rates, together = [], np.zeros((votes.shape[1],) * 2)
        for weight in (counts * guess, counts * (1 - guess)):
            rate = (weight @ votes + 0.5 * share) / (weight.sum() + 1)
            spread = np.sqrt(rate * (1 - rate))
            both = (votes * weight[:, None]).T @ votes / max(weight.sum(), 1e-9)
            linked = (both - np.outer(rate, rate)) / np.outer(spread, spread)
            together = np.maximum(together, np.minimum(linked, 1))
            rates.append(rate)
        np.fill_diagonal(together, 1.0)
        trust = 1 / np.where(together > REPEATS, together, 0).sum(1)
        toxic, clean = rates
        log_odds += votes @ (trust * np.log(toxic / clean)) + (1 - votes) @ (trust * np.log((1 - toxic) / (1 - clean)))
        guess = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        share = float(np.clip((counts @ guess) / counts.sum(), 1e-4, 0.5))
    return guess


def label(sample: Sample, voters: np.ndarray) -> np.ndarray:
    """Probability of toxicity for each training document, by the votes it holds."""
    place = np.full(len(sample.terms), -1)
    place[voters] = np.arange(len(voters))
    held = place[sample.term] >= 0
    votes = np.zeros((len(sample.toxic), len(voters)), np.uint8)
    votes[sample.doc[held], place[sample.term[held]]] = 1
    patterns, of, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    share = float(np.clip(sample.toxic.mean(), 1e-4, 0.5))
    return posteriors(patterns.astype(float), counts.astype(float), share)[of.ravel()]


def weigh(sample: Sample, chance: np.ndarray, penalty: float = 3e-4, rounds: int = 300) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression on probabilities, with most weights at zero.

    Accelerated proximal gradient steps on standardised features; ``penalty`` is that of their absolute weights.
    """
    n, size = len(chance), len(sample.terms)
    mean = np.bincount(sample.term, minlength=size) / n
    scale = 1 / np.sqrt(np.maximum(mean * (1 - mean), 1 / n))

    def odds(weights: np.ndarray) -> np.ndarray:
        real = weights[:-1] * scale
        return np.bincount(sample.doc, real[sample.term], n) - real @ mean + weights[-1]

    loss = lambda z: float(np.mean(np.logaddexp(0, z) - chance * z))
    weights, momentum, rate = np.zeros(size + 1), 1.0, 1.0
    weights[-1] = np.log(max(chance.mean(), 1e-4) / max(1 - chance.mean(), 1e-4))
    ahead, z = weights, odds(weights)
    known = z
    for _ in range(rounds):
        off = (1 / (1 + np.exp(-z)) - chance) / n
        slope = np.append((np.bincount(sample.term, off[sample.doc], size) - off.sum() * mean) * scale, off.sum())
        while True:
            new = ahead - slope * rate
            new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - penalty * rate, 0)
            step, reached = new - ahead, odds(new)
            if loss(reached) <= loss(z) + slope @ step + step @ step / (2 * rate) + 1e-12:
                break
            rate /= 2
        if (new - weights) @ (ahead - new) > 0:  # the momentum leads away from the minimum
            momentum = 1.0
        later = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        push = (momentum - 1) / later
        ahead, z = new + push * (new - weights), reached + push * (reached - known)
        weights, known, momentum = new, reached, later
    real = weights[:-1] * scale
    return float(weights[-1] - real @ mean), real


@dataclass
class Classifier:
    """Log-odds of toxicity for a text without terms, and what each term adds."""

    start: float = -30.0
    weights: dict[str, float] = field(default_factory=dict)

    def probability(self, text: str) -> float:
        held = terms(text) & self.weights.keys()
        return float(1 / (1 + np.exp(-np.clip(self.start + sum(map(self.weights.__getitem__, sorted(held))), -30, 30))))


def learn(texts: list[str], toxic: list[bool]) -> Classifier:
    """Train on marked texts. If no term tells toxic ones apart, none is found toxic."""
    sample = Sample.read(texts, toxic).seen_in(SEEN)
    voters = find_voters(sample)
    if not len(voters):
        return Classifier()
    start, weights = weigh(sample, label(sample, voters))
    return Classifier(start, {sample.terms[k]: float(weights[k]) for k in np.flatnonzero(weights)})


def fit(marked: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """Train on documents with a 0/1 column ``toxic``, in one task on a sample of bounded size."""
    marked = marked.where("toxic is not null")
    share = min(1.0, TRAINING_ROWS / max(marked.count(), 1))
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = marked.where(chosen).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), (F.col("toxic") == 1).alias("toxic"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(pair for batch in batches for pair in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True))
        model = learn([text for text, _ in rows], [toxic for _, toxic in rows])
        yield pa.RecordBatch.from_pydict({"term": [None, *model.weights], "weight": [model.start, *model.weights.values()]})

    found = {row.term: row.weight for row in sample.repartition(1).mapInArrow(train, "term string, weight double").collect()}
    return Classifier(found.pop(None, -30.0), found)


def toxicity(model: Classifier, text: Column | str = "text") -> Column:
    """Probability that a text is toxic. Null and empty texts are scored like texts without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probability(text or "") for text in texts], dtype=float)

    return score(text)
