"""Tell the language of whole texts: first the family, then the language within it."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import texts

FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
"""Closely related languages; a language named nowhere is a family of its own."""

UNKNOWN = "und"
BUCKETS = 4096
"""Hash buckets for the byte pairs and triples of a text."""
SAMPLE = 500
"""Labelled texts per language that a fit starts from, before all of them are taken in."""
ROUNDS = 4
"""Passes over all labelled texts that a fit takes; the last only checks what the one before has led to."""
PENALTY, NEAR, STEPS_AGAIN = 1e-4, 0.002, 100
"""Weight of the squared norm in the loss, and at first of the way that the separators move after a pass; steps after each pass."""
MISFITS = 0.01
"""Share of labelled texts that may score below the bound for texts in no learned language."""
ROWS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 17
"""Text whose byte pairs and triples are counted at once; the arrays for it take some fifty bytes per text byte."""

LETTERS = texts.LOWER.copy()
LETTERS[:128][~texts.IN_WORD[:128]] = 32
LETTERS[48:58] = 32
ASCII_LETTER = np.zeros(256, dtype=bool)
ASCII_LETTER[65:91] = ASCII_LETTER[97:123] = True


class Separators:
    """Linear support vector machines for every pair of classes; the class with the most wins is taken."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.classes = np.unique(labels)
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((features.shape[1] + 1, len(self.pairs)), dtype=np.float32)
        self.settled = None
        self.fit(features, labels)

    def sides(self, labels: np.ndarray, sizes: dict[str, int]) -> np.ndarray:
        """For every pair, on which side of it each text belongs, with a weight that makes all classes of ``sizes`` count the same."""
        weighed = np.zeros((len(self.classes) + 1, len(self.pairs)), np.float32)  # the last row is for classes that it has not learned
        for i, (a, b) in enumerate(self.pairs):
            weighed[a, i], weighed[b, i] = 2 / sizes[self.classes[a]], -2 / sizes[self.classes[b]]
        at = {name: i for i, name in enumerate(self.classes)}
        return weighed[[at.get(x, -1) for x in labels]]

    def pull(self, features: np.ndarray, sides: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Where the squared hinge loss of some texts falls steepest, for every pair; the last row is the loss."""
        weights = self.weights if weights is None else weights
        slack = np.maximum(0, 1 - np.sign(sides) * (features @ weights[:-1] + weights[-1]))
        inside = sides * slack
        return np.vstack([features.T @ inside, inside.sum(axis=0), (np.abs(inside) * slack).sum(axis=0) / 2])

    def fit(self, features: np.ndarray, labels: np.ndarray, missing: np.ndarray | float = 0.0, near: np.ndarray | float = 0.0, steps: int = 300) -> None:
        """Minimise the loss by accelerated gradient descent; ``missing`` is the pull of other texts, and ``near`` holds the weights back."""
        sides = self.sides(labels, dict(zip(*np.unique(labels, return_counts=True), strict=True)))
        start = w = last = self.weights
        for step in range(steps):
            ahead = w + (w - last) * (step / (step + 3))
            slope = PENALTY * ahead + near * (ahead - start) - self.pull(features, sides, ahead)[:-1] - missing
            last, w = w, (ahead - slope / (PENALTY + near + 8)).astype(np.float32)
        self.weights = w

    def settle(self, pull_of_all: np.ndarray) -> None:
        """Given the pull of all texts at the present weights, return to earlier ones for each pair whose loss has risen."""
        loss = pull_of_all[-1] + PENALTY / 2 * (self.weights**2).sum(axis=0)
        weights, pull, least, near = self.settled or (self.weights, pull_of_all, loss, np.full(len(self.pairs), NEAR, np.float32))
        risen = loss > least
        self.weights = np.where(risen, weights, self.weights)
        self.settled = self.weights, np.where(risen, pull, pull_of_all), np.minimum(loss, least), np.where(risen, near * 10, near)

    def improve(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Move from the settled weights towards the least loss of all texts; those given only stand for its shape."""
        _, pull, _, near = self.settled
        sides = self.sides(labels, dict(zip(*np.unique(labels, return_counts=True), strict=True)))
        self.fit(features, labels, (pull - self.pull(features, sides))[:-1].astype(np.float32), near, STEPS_AGAIN)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and confidence of each row; the confidence is that of the winner's closest pair."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        wins = np.zeros((len(features), len(self.classes)))
        closest = np.full(wins.shape, np.inf)
        for i, (a, b) in enumerate(self.pairs):
            for side, margin in ((a, margins[:, i]), (b, -margins[:, i])):
                wins[:, side] += (margin > 0) + 0.5 * (margin == 0) + 1e-3 * np.tanh(margin)
                np.minimum(closest[:, side], margin, out=closest[:, side])
        best = wins.argmax(axis=1)
        return self.classes[best], 1 / (1 + np.exp(-4 * np.clip(closest[np.arange(len(best)), best], -10, 10)))


class LanguageModel:
    """A separator for the families and one for the languages of each family."""

    def __init__(self, features: np.ndarray, languages: Sequence[str], families: dict[str, list[str]] = FAMILIES):
        self.family_of = {language: name for name, members in families.items() for language in members}
        labels, families_of_rows = self._labels(languages)
        self.families = Separators(features, families_of_rows)
        self.within = {f: Separators(features[families_of_rows == f], labels[families_of_rows == f]) for f in self.families.classes}

    def _labels(self, languages: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        labels = np.array(languages, dtype=object).astype(str)
        return labels, np.array([self.family_of.get(x, x) for x in labels], dtype=object).astype(str)

    def pull(self, features: np.ndarray, languages: Sequence[str], sizes: dict[str, int]) -> np.ndarray:
        """The pull of some texts on all separators side by side; ``sizes`` has the texts of each language."""
        labels, families = self._labels(languages)
        in_family: dict[str, int] = {}
        for name, n in sizes.items():
            family = self.family_of.get(name, name)
            in_family[family] = in_family.get(family, 0) + n
        inner = [s.pull(features[families == f], s.sides(labels[families == f], sizes)) for f, s in self.within.items()]
        return np.hstack([self.families.pull(features, self.families.sides(families, in_family)), *inner])

    def settle(self, pull_of_all: np.ndarray) -> None:
        """Keep the present separators where they are the best so far for the texts that ``pull_of_all`` was summed over."""
        at = 0
        for separators in (self.families, *self.within.values()):
            separators.settle(pull_of_all[:, at : at + len(separators.pairs)])
            at += len(separators.pairs)

    def improve(self, features: np.ndarray, languages: Sequence[str]) -> None:
        """Move all separators towards the least loss of all texts."""
        labels, families = self._labels(languages)
        self.families.improve(features, families)
        for name, separators in self.within.items():
            separators.improve(features[families == name], labels[families == name])

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each row; a model that has learned no language answers ``und`` with score 0."""
        if not self.within:
            return np.full(len(features), UNKNOWN, dtype=object), np.zeros(len(features))
        family, score = self.families.predict(features)
        language = np.empty(len(features), dtype=object)
        for name, separators in self.within.items():
            own = family == name
            if own.any():
                language[own], inner = separators.predict(features[own])
                score[own] *= inner
        return language, score


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and triples in each whole text."""
    n = len(offsets) - 1
    counts = np.zeros(n * BUCKETS)
    for start in range(int(offsets[0]), int(offsets[-1]), BYTES_AT_ONCE):
        end = min(start + BYTES_AT_ONCE, int(offsets[-1]))
        part = LETTERS[data[start : min(end + 2, int(offsets[-1]))]].astype(np.int32)
        owner = np.repeat(np.arange(n), np.diff(np.clip(offsets, start, end)))
        until = offsets[owner + 1] - start
        first = owner[0]
        own = counts[first * BUCKETS : (owner[-1] + 1) * BUCKETS]
        for width in (2, 3):
            m = min(end - start, len(part) - width + 1)
            if m <= 0:
                continue
            code = part[:m] * 31 + part[1 : m + 1] * 1031
            if width == 3:
                code += part[2 : m + 2] * 66041 + 7
            whole = np.arange(m) + width <= until[:m]
            own += np.bincount(((owner[:m] - first) * BUCKETS + (code ^ (code >> 11)) % BUCKETS)[whole], minlength=len(own))
    counts = counts.reshape(n, BUCKETS)
    counts /= np.maximum(1, counts.sum(axis=1, keepdims=True))
    return np.sqrt(counts, out=counts).astype(np.float32)


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """A model of every language that ``labelled`` names, fitted on all its texts.

    The fit starts from about ``sample`` texts of each language, drawn by the hash
    of ``key``.  Each further round sums over all texts how they pull at the
    separators, so what moves to the driver does not grow with them.  Rows without
    a text or a language are left out; without any labelled row the model knows no
    language.
    """
    return _fit(_labelled_rows(labelled, text, language, key), sample)[0]


def fit_languages_and_bound(
    labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", sample: int = SAMPLE
) -> tuple[LanguageModel, float]:
    """The model of ``fit_languages``, and the score below which a text fits no language that it has learned.

    Every labelled text is scored by a model of the half that it is not in, and all but
    ``MISFITS`` of them reach the bound.  It is 0 if no language has five texts.
    A single language has no other to be told from, so every text fits it.
    """
    rows = _labelled_rows(labelled, text, language, key)
    (model, *halves), sizes = _fit(rows, sample, halves=True), _sizes(rows)
    common = [name for name, half in sizes if half == 0 and (name, 1) in sizes and sizes[name, 0] + sizes[name, 1] >= 5]
    if not common:
        return model, 0.0
    judged = rows.where(F.col("language").isin(common))
    scores = [tell_languages(judged.where(F.col("half") == i), other, keep=[]).select("score") for i, other in enumerate(halves)]
    # Rounded down, there are few different scores, of which Spark keeps exact counts.
    return model, float(scores[0].unionByName(scores[1]).agg(F.percentile(F.floor(F.col("score") * 10_000) / 10_000, F.lit(MISFITS))).first()[0])


def _labelled_rows(labelled: DataFrame, text: str, language: str, key: str) -> DataFrame:
    """``text``, ``language``, the ``draw`` that decides on the sample, and the ``half`` of each labelled text."""
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(key, text).alias("draw")).dropna(subset=["text", "language"])
    return rows.select("text", "language", F.pmod("draw", F.lit(1_000_000)).alias("draw"), F.pmod(F.shiftright("draw", 32), F.lit(2)).cast("int").alias("half"))


def _sizes(rows: DataFrame) -> dict[tuple[str, int], int]:
    return {(r["language"], r["half"]): r["count"] for r in rows.groupBy("language", "half").count().collect()}


def _fit(rows: DataFrame, sample: int, halves: bool = False) -> list[LanguageModel]:
    """A model of all ``rows`` and, with ``halves``, one without the first and one without the second half."""
    left_out = [None, 0, 1] if halves else [None]
    by_half = _sizes(rows)
    sizes = [{name: sum(n for (x, half), n in by_half.items() if x == name and half != out) for name, _ in by_half} for out in left_out]
    x, names, half = _sampled_features(rows, sizes[0], sample)
    own = [half != out if out is not None else np.ones(len(half), bool) for out in left_out]
    models = [LanguageModel(x[rows_in], names[rows_in]) for rows_in in own]
    for number in range(ROUNDS if len(names) < sum(sizes[0].values()) else 0):
        for model, rows_in, pull in zip(models, own, _pull_of_all(rows, models, left_out, sizes), strict=True):
            model.settle(pull)
            if number < ROUNDS - 1:
                model.improve(x[rows_in], names[rows_in])
    return models


def _sampled_features(rows: DataFrame, sizes: dict[str, int], sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not sizes:
        return np.zeros((0, BUCKETS), np.float32), np.zeros(0, object), np.zeros(0, int)
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, sample / n)])[F.col("language")]
    drawn = rows.where(F.col("draw") < share * 1_000_000)
    found = texts.map_texts(
        drawn, "text", "features binary", lambda d, o: [pa.array([r.tobytes() for r in features(d, o)], pa.binary())], ["language", "half"], 1 << 18
    )
    taken = sorted((r["language"], bytes(r["features"]), r["half"]) for r in found.collect())
    x = np.array([np.frombuffer(f, np.float32) for _, f, _ in taken], np.float32).reshape(-1, BUCKETS)
    return x, np.array([name for name, _, _ in taken], dtype=object), np.array([half for _, _, half in taken], dtype=int)


def _pull_of_all(rows: DataFrame, models: list[LanguageModel], left_out: list[int | None], sizes: list[dict[str, int]]) -> list[np.ndarray]:
    """What ``rows`` pull at each model, without those of the half that it leaves out."""
    table = rows.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        sums = [0.0] * len(left_out)
        for batch in batches:
            for piece in texts.pieces(batch, 0):
                data, offsets = texts.utf8(piece.column(0))
                names, half = np.array(piece.column(1).to_pylist(), dtype=object), piece.column(2).to_numpy()
                for start in range(0, len(names), ROWS_AT_ONCE):
                    part = slice(start, start + ROWS_AT_ONCE)
                    x = features(data, offsets[start : start + ROWS_AT_ONCE + 1])
                    for i, (model, out) in enumerate(zip(table.value, left_out, strict=True)):
                        own = half[part] != (-1 if out is None else out)
                        sums[i] = sums[i] + model.pull(x[own], names[part][own], sizes[i]).astype(np.float64)
        if np.ndim(sums[0]):
            yield pa.RecordBatch.from_arrays([pa.array([s.tobytes()], pa.binary()) for s in sums], [f"m{i}" for i in range(len(sums))])

    summed = rows.select("text", "language", "half").mapInArrow(run, ", ".join(f"m{i} binary" for i in range(len(models))))
    totals = summed.rdd.map(lambda row: [np.frombuffer(s) for s in row]).treeReduce(lambda a, b: [x + y for x, y in zip(a, b, strict=True)])
    return [total.reshape(BUCKETS + 2, -1) for total in totals]


def tell_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` from 0 to 1, read off the whole text alone.

    A text that is NULL or has no letter is ``und`` with score 0.  All rows
    stay; ``keep`` limits the other columns, and columns named like the results
    are replaced.
    """
    table = docs.sparkSession.sparkContext.broadcast(model)

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        languages, scores = [], []
        for start in range(0, len(offsets) - 1, ROWS_AT_ONCE):
            part = offsets[start : start + ROWS_AT_ONCE + 1]
            language, score = table.value.predict(features(data, part))
            blank = ~_lettered(data, part)
            language[blank], score[blank] = UNKNOWN, 0.0
            languages.append(language)
            scores.append(score)
        return [pa.array(np.concatenate(languages), pa.string()), pa.array(np.concatenate(scores).astype(np.float64))]

    return texts.map_texts(docs, text, "lang_pred string, score double", compute, keep)


def _lettered(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts have a letter of any script."""
    own = data[offsets[0] : offsets[-1]]
    seen = np.concatenate(([0], np.cumsum(ASCII_LETTER[own])))[offsets - offsets[0]]
    found = seen[1:] > seen[:-1]
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
    return found
