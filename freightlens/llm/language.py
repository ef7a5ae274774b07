"""Language identification in two steps: the language family, then the language within it.

Related languages share most of their letter sequences, so one flat classifier
spends its weights on telling families apart. Here a first classifier picks the
family, and one linear support vector machine per pair of languages in that
family, trained on those two languages only, decides between them by vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import sample_each
from .words import segments, text_bytes

DIMENSIONS = 2048
MAX_TRAINING_DOCUMENTS = 2000
MAX_LANGUAGES = 200
SEGMENT_ROWS = 512
UNKNOWN = "und"

# Families of the ISO 639-1 codes with relatives among them. A language not listed
# starts as a family of its own; ``group_languages`` joins it to those it resembles.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "bantu": ("kg", "ki", "kj", "lg", "ln", "lu", "nd", "ng", "nr", "ny", "rn", "rw", "sn", "ss", "st", "sw", "tn",
              "ts", "ve", "xh", "zu"),
    "celtic": ("br", "cy", "ga", "gd", "gv", "kw"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "indo-aryan": ("as", "bn", "dv", "gu", "hi", "ks", "mr", "ne", "or", "pa", "pi", "sa", "sd", "si", "ur"),
    "iranian": ("fa", "ku", "os", "ps", "tg"),
    "malayo-polynesian": ("ch", "fj", "id", "jv", "mg", "mi", "ms", "sm", "su", "tl", "to", "ty"),
    "romance": ("an", "ca", "co", "es", "fr", "gl", "it", "la", "oc", "pt", "rm", "ro", "sc", "wa"),
    "semitic": ("am", "ar", "he", "mt", "ti"),
    "slavic": ("be", "bg", "bs", "cs", "cu", "hr", "mk", "pl", "ru", "sh", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "ba", "cv", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "uralic": ("et", "fi", "hu", "se"),
}
RESEMBLANCE = 0.5


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def group_languages(profiles: np.ndarray, languages: np.ndarray) -> dict[str, str]:
    """Family of each learned language: the declared one, merged with those of languages that resemble it.

    Two languages resemble each other when their mean profiles differ from the
    mean of all languages in much the same way, whatever their codes are.
    """
    names = sorted(set(languages))
    family = {name: family_of(name) for name in names}
    means = np.stack([profiles[languages == name].mean(0) for name in names])
    means = means - means.mean(0)
    means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    for a, b in np.argwhere(np.triu(means @ means.T > RESEMBLANCE, 1)):
        kept, merged = sorted((family[names[a]], family[names[b]]))
        family = {name: kept if old == merged else old for name, old in family.items()}
    return family


def ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Length-normalized counts of hashed byte sequences of one to three letters, a row per text.

    Letters are lower-cased for ASCII and the Latin-1 letters of UTF-8; digits,
    symbols and white space all count as one separator.
    """
    data, offsets = text_bytes(texts)
    table = np.zeros(256, dtype=np.int64)
    for code in range(256):
        letter = code >= 0x80 or chr(code).isalpha()
        table[code] = (code | 0x20 if letter and code < 0x80 else code) if letter else 0x20
    codes = table[data]
    capital = np.zeros(len(data), dtype=bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    codes[capital] += 0x20
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    profile = np.zeros(len(texts) * DIMENSIONS)
    joined = np.zeros(len(data), dtype=np.int64)
    for length in (1, 2, 3):
        within = len(data) - length + 1
        if within <= 0:
            break
        joined = joined[:within] * 257 + codes[length - 1:]
        whole = rows[:within] == rows[length - 1:]
        slots = (joined * 0x9E3779B1 + length) % 0xFFFFFFFB % DIMENSIONS
        profile += np.bincount((rows[:within] * DIMENSIONS + slots)[whole], minlength=len(profile))
    profile = np.sqrt(profile.reshape(len(texts), DIMENSIONS))
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)


def train_margin(profiles: np.ndarray, positive: np.ndarray, steps: int = 200, decay: float = 1e-3) -> np.ndarray:
    """A linear support vector machine with the squared hinge loss; both classes weigh the same.

    Returns one weight per dimension and the bias as the last entry.
    """
    # Single precision throughout: mixed types would copy the profiles in every step.
    profiles, across = profiles.astype(np.float32), np.ascontiguousarray(profiles.T, dtype=np.float32)
    sign = np.where(positive, 1.0, -1.0)
    balance = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    weights, momentum = np.zeros(profiles.shape[1] + 1), np.zeros(profiles.shape[1] + 1)
    for _ in range(steps):
        slack = np.maximum(0, 1 - sign * (profiles @ weights[:-1].astype(np.float32) + weights[-1]))
        pull = balance * slack * sign
        slope = np.concatenate([across @ pull.astype(np.float32) - decay * weights[:-1], [pull.sum()]])
        momentum = 0.9 * momentum + slope
        weights = weights + 0.3 * momentum
    return weights


class LanguageTree:
    """Linear separators of the families, and of each pair of languages within a family."""

    def __init__(self, profiles: np.ndarray, languages: np.ndarray):
        self.languages = sorted(set(languages))
        family = group_languages(profiles, languages)
        of = np.array([family[x] for x in languages])
        self.families = sorted(set(of))
        self.members = {f: [x for x in self.languages if family[x] == f] for f in self.families}
        self.roots = np.stack([train_margin(profiles, of == f) for f in self.families])
        self.pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                inside = np.isin(languages, [a, b])
                self.pairs[a, b] = train_margin(profiles[inside], languages[inside] == a)

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each row; the score falls with the narrowest margin on the way."""
        roots = profiles @ self.roots[:, :-1].T + self.roots[:, -1]
        family = roots.argmax(1)
        narrowest = roots.max(1) if len(self.families) > 1 else np.full(len(profiles), 4.0)
        names = np.empty(len(profiles), dtype=object)
        for i, f in enumerate(self.families):
            rows = np.flatnonzero(family == i)
            members = self.members[f]
            votes = np.zeros((len(rows), len(members)))
            margins = np.full((len(rows), len(members)), np.inf)
            for a, b in combinations(range(len(members)), 2):
                weights = self.pairs[members[a], members[b]]
                margin = profiles[rows] @ weights[:-1] + weights[-1]
                # A vote is 1; the squashed margin only settles equal votes.
                votes[:, a] += (margin > 0) + 0.01 * np.tanh(margin)
                votes[:, b] += (margin <= 0) - 0.01 * np.tanh(margin)
                margins[:, a] = np.minimum(margins[:, a], margin)
                margins[:, b] = np.minimum(margins[:, b], -margin)
            best = votes.argmax(1)
            names[rows] = np.array(members, dtype=object)[best]
            narrowest[rows] = np.minimum(narrowest[rows], margins[np.arange(len(rows)), best])
        return names, 1 / (1 + np.exp(-3 * np.clip(narrowest, -10, 10)))


def fit_languages(documents: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                  max_documents: int = MAX_TRAINING_DOCUMENTS, max_languages: int = MAX_LANGUAGES) -> LanguageTree | None:
    """Learn languages from labelled documents.

    At most ``max_documents`` documents with a language are used, chosen by a
    hash of their key and spread over the languages, so that rare languages are
    learned too. Of more than ``max_languages`` values the most common ones are
    learned; there are fewer two-letter codes, so the others are mostly typing
    errors. Spark computes the letter profiles; only these come to the driver.
    Returns None when no document has a language.
    """
    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(key, language)
    chosen = sample_each(known, language, key, max_documents, max_languages)
    rows = documents.join(F.broadcast(chosen.select(key).distinct()), key).select(
        F.col(language).alias("_language"), F.col(text).alias("_text")).dropna()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in segments(batch.column(1), rows=SEGMENT_ROWS):
                blobs = [row.astype(np.float32).tobytes() for row in ngram_profiles(part)]
                yield pa.record_batch({"_language": batch.column(0).slice(first, len(part)),
                                       "_profile": pa.array(blobs, pa.binary())})

    learned = rows.mapInArrow(profile, "_language string, _profile binary").toPandas()
    if not len(learned):
        return None
    learned = learned.sort_values(["_language", "_profile"])
    profiles = np.frombuffer(b"".join(learned["_profile"]), dtype=np.float32).reshape(-1, DIMENSIONS)
    return LanguageTree(profiles, learned["_language"].to_numpy().astype(str))


def identify_languages(documents: DataFrame, model: LanguageTree | None, text: str = "text",
                       output: str = "language") -> DataFrame:
    """Add a struct ``(lang, score)`` to every document, judged on its whole text.

    Null texts and texts without any letter are ``und`` with score 0, as is
    every text when there is no model. A column named like the output is replaced.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, part in segments(texts, rows=SEGMENT_ROWS):
            lettered = pc.match_substring_regex(part.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            if model is None:
                lettered = np.zeros(len(part), dtype=bool)
                found, sure = np.full(len(part), UNKNOWN, dtype=object), np.zeros(len(part))
            else:
                found, sure = model.predict(ngram_profiles(part))
            names += list(np.where(lettered, found, UNKNOWN))
            scores.append(np.where(lettered, sure, 0.0))
        scores = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], fields=list(kind))

    return documents.withColumn(output, identify(F.col(text)))
