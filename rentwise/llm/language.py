"""Identify the language of texts: first its family, then the language within the family.

Related languages share many letter sequences. Telling families apart first leaves each
one-versus-one linear support vector machine the single question how two close languages differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
FEATURES = 4096
#: Language families by ISO 639-1 code; a language outside them is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: ASCII characters other than letters become blanks.
BLANKS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def text_features(text: str) -> np.ndarray:
    """Hashed counts of the text's three-byte sequences in lower case, as a unit vector of their roots."""
    letters = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(BLANKS) + b" ", dtype=np.uint8)
    codes = letters[:-2].astype(np.uint32) * 961 + letters[1:-1].astype(np.uint32) * 31 + letters[2:]
    counts = np.bincount(codes % FEATURES, minlength=FEATURES)
    counts[(32 * (961 + 31 + 1)) % FEATURES] = 0  # runs of blanks
    roots = np.sqrt(counts, dtype=np.float32)
    return roots / max(float(np.linalg.norm(roots)), 1e-9)


class PairwiseSvm:
    """One linear support vector machine for each pair of classes; the class that wins most pairs is chosen."""

    def __init__(self, x: np.ndarray, classes: np.ndarray):
        self.names = sorted(set(classes.tolist()))
        self.pairs = list(combinations(range(len(self.names)), 2))
        planes = []
        for a, b in self.pairs:
            rows = np.isin(classes, (self.names[a], self.names[b]))
            planes.append(linear_svm(x[rows], np.where(classes[rows] == self.names[a], 1.0, -1.0)))
        self.planes = np.array(planes, dtype=np.float32).reshape(len(self.pairs), FEATURES + 1)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class of one feature vector and a confidence from 0 to 1."""
        wins, margins = np.zeros(len(self.names)), np.zeros(len(self.names))
        sides = self.planes[:, :-1] @ x + self.planes[:, -1]
        for (a, b), side in zip(self.pairs, sides.tolist(), strict=True):
            wins[a if side >= 0 else b] += 1
            margins[a] += side
            margins[b] -= side
        best = max(range(len(self.names)), key=lambda k: (wins[k], margins[k]))
        own = [side if a == best else -side for (a, b), side in zip(self.pairs, sides.tolist(), strict=True) if best in (a, b)]
        return self.names[best], float(1 / (1 + np.exp(-3 * np.clip(min(own, default=5.0), -10, 10))))


def linear_svm(x: np.ndarray, side: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights and offset that minimise the mean squared hinge loss plus ``penalty`` times the squared weights."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    share = np.where(side > 0, 0.5 / (side > 0).sum(), 0.5 / (side < 0).sum()).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    for k in range(steps):
        short = np.maximum(0, 1 - side * (x @ ahead))
        slope = 2 * penalty * ahead - 2 * (x.T @ (share * side * short)).astype(x.dtype)
        w, last = ahead - slope / 4, w
        ahead = w + k / (k + 3) * (w - last)
    return w


class LanguageModel:
    """A family machine and one machine for the languages of each family."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        families = np.array([FAMILY_OF.get(lang, lang) for lang in langs.tolist()])
        self.family = PairwiseSvm(x, families) if len(langs) else None
        self.within = {f: PairwiseSvm(x[families == f], langs[families == f]) for f in set(families.tolist())}

    def predict(self, text: str | None) -> tuple[str, float]:
        if self.family is None or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        x = text_features(text)
        family, sure = self.family.predict(x)
        lang, within = self.within[family].predict(x)
        return lang, sure * within


def train_language_model(
    labelled: DataFrame, per_language: int = 300, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, chosen by a hash of their ids.

    The choice reads ids and labels only; then the chosen texts are turned into features on the
    executors, and these go to the driver: 8 KB each.
    """
    place = F.xxhash64(F.lit("sample"), F.col(id_col))
    named = labelled.where(F.col(lang_col).isNotNull())
    order = Window.partitionBy("lang").orderBy("place")
    chosen = named.select(F.col(lang_col).alias("lang"), place.alias("place")).withColumn("n", F.row_number().over(order))
    last = chosen.where(F.col("n") <= per_language).groupBy("lang").agg(F.max("place").alias("place")).collect()
    if not last:
        return LanguageModel(np.zeros((0, FEATURES)), np.array([], dtype=str))
    wanted = F.array(*[F.lit(r.lang) for r in last])
    upto = F.get(F.array(*[F.lit(r.place) for r in last]), F.array_position(wanted, F.col(lang_col)).cast("int") - 1)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py() or "").astype(np.float16).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), pa.array(rows, pa.binary())], names=["lang", "x"])

    texts = named.where(place <= upto).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = texts.mapInArrow(features, "lang string, x binary").orderBy("lang", "x").collect()
    x = np.array([np.frombuffer(r.x, dtype=np.float16) for r in sample], dtype=np.float32)
    return LanguageModel(x, np.array([r.lang for r in sample]))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_as: str = "lang_pred", score_as: str = "score"
) -> DataFrame:
    """``docs`` with the predicted language of each text and a score from 0 to 1.

    Texts that are NULL or hold no letter are ``und`` with score 0, and so is every text when the
    model was trained on no row. Only the text decides. Columns that already have these names
    are replaced; all others, and repeated rows, stay as they are.
    """
    docs = docs.drop(lang_as, score_as)
    schema = T.StructType([*docs.schema, T.StructField(lang_as, T.StringType()), T.StructField(score_as, T.DoubleType())])
    place = docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(place)]
            langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, langs, scores], names=schema.names)

    return docs.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training: one fold of ``folds`` by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))
