"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs), with one SVM per pair
of families and one per pair of languages within a family. An SVM for two similar languages can thus
use all its weights to separate them. The only features are hashed n-gram counts of the text.

Voting always picks a class, and with few classes does so with high confidence. The score is
therefore scaled by the fraction of the text's letters that are in a script of the predicted language.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.literals import create_literal_df
from wickline.llm.arrays import to_binary_array, flatten_bytes, hashed_counts
from wickline.llm.expressions import columns_except
from wickline.llm.scripts import script_shares
from wickline.llm.tasks import cache_per_worker, with_computed_columns
from wickline.settings import require_positive
from wickline.sources.folders import checkpoint_with_file_packing

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_LETTER = r"\p{L}"
_NGRAM_OFFSETS = ((0, 1), (0, 1, 2), (0, 1, 2, 3))
_PADDING = b"   "
_BUCKET_BITS = 12
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# A text on the SVM margin (decision value 1) gets a confidence of 98%.
_CONFIDENCE_SLOPE = 4.0
# Minimum average share of a language's texts that a script needs to count as one of its scripts.
_MIN_SCRIPT_SHARE = 0.03


@dataclass(frozen=True)
class LanguageTraining:
    """Training settings. Each SVM is fitted on at most `texts_per_side` distinct texts per class.

    Texts are sampled by hash, and a family's quota is split equally among its languages. `cost` is
    the SVM's C parameter, which trades off training error against regularisation. A language not in
    `families` forms its own family. To bound the model size, more than `max_languages` labels
    raise an error.
    """

    texts_per_side: int = 2000
    cost: float = 10.0
    epochs: int = 12
    max_languages: int = 128
    families: Mapping[str, Sequence[str]] = field(default_factory=FAMILIES.copy)

    def __post_init__(self) -> None:
        for name in ("texts_per_side", "cost", "epochs", "max_languages"):
            require_positive(name, getattr(self, name))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the languages per family, SVM weights per classifier, and scripts per language.

    `machines[0]` predicts the family and `machines[1 + i]` the language within family `i`. Each is a
    matrix with one row of weights per class pair; a positive margin favours the first of the pair.
    """

    families: list[list[str]]
    machines: list[np.ndarray]
    scripts: dict[str, list[str]]

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's language and score: both stages' confidences times its matching script share."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
            features = _extract_features(texts)
            family_indices, family_confidence = _predict_one_vs_one(
                features, self.machines[0], len(self.families)
            )
            for index, members in enumerate(self.families):
                rows = np.flatnonzero(
                    (family_indices == index) & np.asarray(has_letter)
                )
                language_indices, language_confidence = _predict_one_vs_one(
                    features[rows], self.machines[1 + index], len(members)
                )
                languages[rows] = np.array(members, object)[language_indices]
                scores[rows] = family_confidence[rows] * language_confidence
            for row, shares in enumerate(_compute_script_shares(texts)):
                expected_scripts = self.scripts.get(languages[row], ())
                scores[row] *= min(
                    sum(shares.get(script, 0) for script in expected_scripts), 1
                )
        return [pa.array(languages, pa.string()), pa.array(scores)]


def fit_language_model(
    labelled_docs: DataFrame, config: LanguageTraining = LanguageTraining()
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, fitting all SVMs in parallel.

    Rows with no label or no letters are skipped, and duplicate texts count once. If no rows remain,
    the model has no languages.
    """
    examples = (
        labelled_docs.select("lang", "text")
        .dropna()
        .where(F.col("text").rlike(_LETTER))
    )
    text_counts = _count_distinct_texts(examples, config.max_languages)
    families = _group_by_family(sorted(text_counts), config.families)
    classes_per_classifier = [
        families,
        *([[language] for language in family] for family in families),
    ]
    assignments = [
        (
            classifier_index,
            svm_index,
            language,
            sign,
            max(config.texts_per_side // len(members), 1),
        )
        for classifier_index, classes in enumerate(classes_per_classifier)
        for svm_index, pair in enumerate(combinations(classes, 2))
        for sign, members in zip((1, -1), pair, strict=True)
        for language in members
    ]
    schema = {
        "vote": "int",
        "machine": "int",
        "lang": "string",
        "sign": "int",
        "quota": "int",
    }

    def fit(group: pa.Table) -> pa.Table:
        weights = _fit_svm(group, config).tobytes()
        return (
            group.select(["vote", "machine"])
            .slice(0, 1)
            .append_column("weights", [[weights]])
        )

    sample = checkpoint_with_file_packing(
        _sample_per_language(examples, text_counts, config.texts_per_side)
    )
    fitted = (
        _ranked_features(sample)
        .join(
            F.broadcast(
                create_literal_df(labelled_docs.sparkSession, assignments, **schema)
            ),
            "lang",
        )
        .where("rank <= quota")
        .groupBy("vote", "machine")
        .applyInArrow(fit, "vote int, machine int, weights binary")
    )
    weight_buffers = [bytearray() for _ in classes_per_classifier]
    for classifier_index, _, svm_weights in sorted(fitted.collect()):
        weight_buffers[classifier_index] += svm_weights
    num_features = (1 << _BUCKET_BITS) + 1
    weight_matrices = [
        np.frombuffer(buffer, np.float32).reshape(-1, num_features)
        for buffer in weight_buffers
    ]
    return LanguageModel(families, weight_matrices, _get_common_scripts(sample))


def with_language(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Classify each full `text`, adding `lang_pred` and a `score` from 0 to 1, without a shuffle.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model has no
    languages. Voting ties are broken by the highest minimum margin, then alphabetically. Returns
    one row per input row; existing columns with the output names are replaced.
    """
    get_model = cache_per_worker(
        docs.sparkSession, LanguageModel, *vars(model).values()
    )
    output_schema = "lang_pred string, score double"
    return with_computed_columns(
        docs, "text", lambda texts: get_model().predict(texts), output_schema, keep_text
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that score at least `min_score`, and set `lang` to the predicted language.

    Texts mostly in an unseen script are dropped, however few languages the model has. Texts in an
    unseen language but a known script are dropped only if the voting margins are small.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.families:
        return docs.where(F.col("text").rlike(_LETTER))
    other_columns = F.struct(*columns_except(docs, "text")).alias("others")
    predictions = with_language(docs.select("text", other_columns), model)
    filtered = predictions.where(
        (F.col("score") >= min_score) & (F.col("lang_pred") != UNDETERMINED)
    )
    relabelled = filtered.withColumn(
        "others", F.col("others").withField("lang", F.col("lang_pred"))
    )
    return relabelled.select("text", "others.*").select(*columns_except(docs))


def _count_distinct_texts(examples: DataFrame, max_languages: int) -> dict[str, int]:
    counts_df = examples.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(counts_df.limit(max_languages + 1).collect())
    if len(text_counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages"
        )
    return text_counts


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    groups = defaultdict(list)
    for language in languages:
        groups[family_by_language.get(language, (language,))].append(language)
    return list(groups.values())


def _sample_per_language(
    examples: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes for each language.

    A hash threshold keeps only slightly more than `sample_size` texts, so no task has to rank all
    the texts of a language.
    """
    fractions = [
        (language, 1.25 * (sample_size + 32) / max(count, 1))
        for language, count in text_counts.items()
    ]
    fractions_df = create_literal_df(
        examples.sparkSession, fractions, lang="string", share="double"
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    hashed_examples = examples.withColumn("lot", text_hash).join(
        F.broadcast(fractions_df), "lang"
    )
    return (
        hashed_examples.where(F.col("lot") < F.col("share") * 2.0**63)
        .drop("share")
        .distinct()
    )


def _compute_script_shares(texts: pa.Array) -> list[dict[str, float]]:
    return [script_shares(text or b"") for text in texts.cast(pa.binary()).to_pylist()]


def _get_common_scripts(sample: DataFrame) -> dict[str, list[str]]:
    def compute_shares(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(_compute_script_shares(texts), pa.map_(pa.string(), pa.float64()))
        ]

    shares_df = with_computed_columns(
        sample, "text", compute_shares, "shares map<string, double>", keep_input=False
    )
    totals = (
        shares_df.select("lang", F.explode("shares"))
        .groupBy("lang", "key")
        .sum("value")
    )
    share = F.col("sum(value)") / F.sum("sum(value)").over(Window.partitionBy("lang"))
    common_scripts = totals.withColumn("share", share).where(
        F.col("share") >= _MIN_SCRIPT_SHARE
    )
    return dict(
        common_scripts.groupBy("lang")
        .agg(F.sort_array(F.collect_list("key")))
        .collect()
    )


def _ranked_features(sample: DataFrame) -> DataFrame:
    """Extract features for the sampled texts and rank them by hash within each language, from 1."""

    def extract_packed_features(texts: pa.Array) -> list[pa.Array]:
        features = _extract_features(texts).astype(np.float16)
        return [
            to_binary_array(features, np.arange(len(texts) + 1) * features[0].nbytes)
        ]

    features_df = with_computed_columns(
        sample, "text", extract_packed_features, "features binary", keep_input=False
    )
    return features_df.withColumn(
        "rank", F.rank().over(Window.partitionBy("lang").orderBy("lot"))
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square-root frequencies of hashed byte n-grams in the lower-cased letters, plus a bias term."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts), prefix=_PADDING)
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    # Digits, symbols and whitespace carry no signal, so collapse each run of them to one space.
    is_space = letters == 32
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1, None] + np.arange(len(_PADDING))] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    counts = hashed_counts(
        letters[~is_extra_space], offsets, _NGRAM_OFFSETS, _BUCKET_BITS
    ).astype(np.float32)
    features = np.ones((len(texts), counts.shape[1] + 1), np.float32)
    np.sqrt(counts / counts.sum(axis=1, keepdims=True), out=features[:, :-1])
    return features


def _fit_svm(examples: pa.Table, config: LanguageTraining) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        examples, [("rank", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    features = (
        flatten_bytes(examples["features"])[0]
        .view(np.float16)
        .reshape(len(examples), -1)
    )
    features = features.astype(np.float32)
    labels = examples["sign"].to_pylist()
    ridge = 0.5 / config.cost
    hessian_diag = (np.einsum("ij,ij->i", features, features) + ridge).tolist()
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for row in rng.permutation(order).tolist():
            gradient = (
                labels[row] * float(features[row] @ weights) - 1 + ridge * duals[row]
            )
            step = max(-gradient / hessian_diag[row], -duals[row])
            if step:
                duals[row] += step
                weights += step * labels[row] * features[row]
    return weights


def _predict_one_vs_one(
    features: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, ...]:
    """Return the class with the most pairwise votes, and a confidence based on its minimum margin."""
    votes = np.zeros((len(features), num_classes), int)
    min_margins = np.full((len(features), num_classes), np.inf)
    # Unlike a matrix product, einsum gives a row the same result regardless of its position in the batch.
    margins = np.einsum("mf,nf->mn", weights, features)
    for pair, margin in zip(combinations(range(num_classes), 2), margins, strict=True):
        for class_index, class_margin in zip(pair, (margin, -margin), strict=True):
            votes[:, class_index] += class_margin > 0
            min_margins[:, class_index] = np.minimum(
                min_margins[:, class_index], class_margin
            )
    min_margins[votes < votes.max(axis=1, keepdims=True)] = -np.inf
    return (
        min_margins.argmax(axis=1),
        (1 + np.tanh(_CONFIDENCE_SLOPE / 2 * min_margins.max(axis=1))) / 2,
    )
