"""Train the secret classifier on labelled findings and calibrate its decision threshold."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.rows import hash_fraction
from queuecast.llm.secret_network import Network, Snippet, sigmoid, train_network
from queuecast.llm.tasks import python_values
from queuecast.sources.workspace import materialize

# Common alphabets for generated keys: lower- and upper-case hex, base 32, 36, 52 and 62, standard and URL-safe
# base 64, and a typical password generator alphabet.
KEY_ALPHABETS = [
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters + string.digits + "!#$%&*+-=?@^_",
]
# Minimum and maximum entropy of generated keys, in bits.
KEY_BITS = (64, 256)
FILLER_CHARACTERS = "-_xX0*"
# Common ways for code to reference a secret stored elsewhere.
REFERENCE_TEMPLATES = [
    "${%s}",
    "{{%s}}",
    "<%s>",
    "os.environ[%s]",
    "config.%s",
    "read_%s()",
]
# Values are hashed into this many folds, one of which is held out for calibration.
N_FOLDS = 4
# Bin width and clipping limit for the histogram of held-out logits.
LOGIT_STEP, LOGIT_LIMIT = 1 / 16, 64.0


@dataclass(frozen=True)
class SecretTrainingSettings:
    """Training samples at most ``max_examples`` findings per label; calibration uses all held-out findings."""

    max_examples: int = 4000
    n_steps: int = 600
    min_recall: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling parameters and the probability threshold for reporting a secret."""

    network: Network
    slope: float = 1.0
    intercept: float = 0.0
    threshold: float = 0.5

    def probabilities(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the calibrated probability that each snippet's value is a secret."""
        return sigmoid(
            self.slope * self.network.logits(snippets).clip(-LOGIT_LIMIT, LOGIT_LIMIT)
            + self.intercept
        )


def fit_secret_model(
    findings: DataFrame, settings: SecretTrainingSettings = SecretTrainingSettings()
) -> SecretModel:
    """Train and calibrate a model on deduplicated rows of ``before``, ``value``, ``after`` and ``is_secret``.

    The holdout split is by value, so no value leaks between training and calibration. Rows with a null value or label
    are ignored. If the training split has no negative examples, synthetic long words are used instead.
    """
    labelled = (
        findings.select(*Snippet._fields, "is_secret")
        .fillna("", ["before", "after"])
        .dropna()
    )
    labelled = materialize(labelled.distinct(), "labelled-findings")
    held_out = F.pmod(F.xxhash64("value"), F.lit(N_FOLDS)) == 0
    positives, negatives = (
        _sample_findings(
            labelled.filter(~held_out & (F.col("is_secret") == label)),
            settings.max_examples,
        )
        for label in (True, False)
    )
    rng = np.random.default_rng(settings.seed)
    negatives = negatives or [
        _generate_synthetic_finding(rng) for _ in range(settings.max_examples)
    ]
    network = train_network(
        *_augment(positives, negatives, settings.max_examples, rng),
        settings.n_steps,
        rng,
    )
    return calibrate(
        network,
        *_logit_histogram(labelled.filter(held_out), network),
        settings.min_recall,
    )


def calibrate(
    network: Network,
    logits: np.ndarray,
    n_positive: np.ndarray,
    n_negative: np.ndarray,
    min_recall: float,
) -> SecretModel:
    """Fit Platt scaling to the held-out label counts at each of the ``logits``, which must be in ascending order.

    The threshold is 0.5, lowered if necessary to reach ``min_recall`` on the held-out secrets.
    The network's probabilities are left unscaled unless both labels are present and secrets score higher.
    """
    slope, intercept = (
        _fit_platt_scaling(logits, n_positive, n_negative)
        if n_positive.any() and n_negative.any()
        else (0.0, 0.0)
    )
    if slope <= 0:
        slope, intercept = 1.0, 0.0
    if not n_positive.any():
        return SecretModel(network, slope, intercept)
    recall = np.cumsum(n_positive[::-1])[::-1] / n_positive.sum()
    max_threshold_logit = logits[recall >= min_recall][-1]
    return SecretModel(
        network,
        slope,
        intercept,
        min(0.5, float(sigmoid(slope * max_threshold_logit + intercept))),
    )


def _fit_platt_scaling(
    logits: np.ndarray, n_positive: np.ndarray, n_negative: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with damped Newton steps. Label smoothing keeps weights finite on separable data."""
    targets = n_positive * (n_positive.sum() + 1) / (
        n_positive.sum() + 2
    ) + n_negative / (n_negative.sum() + 2)
    trials = n_positive + n_negative
    design = np.stack([logits, np.ones_like(logits)])
    weights = np.zeros(2)
    for _ in range(200):
        fitted = sigmoid(weights @ design)
        hessian = (design * trials * fitted * (1 - fitted)) @ design.T + 1e-6 * np.eye(
            2
        )
        weights += 0.5 * np.linalg.solve(hessian, design @ (targets - trials * fitted))
    return float(weights[0]), float(weights[1])


def _sample_findings(findings: DataFrame, n_rows: int) -> list[Snippet]:
    """Sample up to ``n_rows`` rows with the lowest hashes. Prefiltering avoids collecting ``n_rows`` from every task."""
    sample_key = hash_fraction(F.xxhash64(*Snippet._fields))
    candidates = findings.filter(sample_key * findings.count() < 2 * n_rows)
    return [
        Snippet(*row)
        for row in candidates.orderBy(sample_key)
        .limit(n_rows)
        .select(*Snippet._fields)
        .collect()
    ]


def _generate_synthetic_finding(rng: np.random.Generator) -> Snippet:
    """Generate a negative example: a long pronounceable word surrounded by short ones."""

    def generate_word(n_syllables: int) -> str:
        onsets = "bcdfghklmnprstvw"
        vowels = "aeiou"
        codas = ["", "", "", *"lnrst"]
        return "".join(
            part[rng.integers(len(part))]
            for part in (onsets, vowels, codas) * n_syllables
        )

    before, after = (
        " ".join(generate_word(rng.integers(1, 3)) for _ in range(n_words))
        for n_words in (5, 2)
    )
    return Snippet(f"{before} ", generate_word(rng.integers(6, 10)), f" {after}")


def _augment(
    positives: list[Snippet],
    negatives: list[Snippet],
    n_variants: int,
    rng: np.random.Generator,
) -> tuple[list[Snippet], list[Snippet]]:
    """Augment the examples so that the network generalises beyond the rules or heuristics that produced the labels.

    Random keys in any context are added as positives. Identifiers built from context words, references to such
    identifiers, and fillers such as separator lines and masked keys are added as negatives.
    """

    def random_choice(options: Sequence):
        return options[rng.integers(len(options))]

    def with_random_key(snippet: Snippet) -> Snippet:
        alphabet = random_choice(KEY_ALPHABETS)
        n_bits = np.exp(rng.uniform(*np.log(KEY_BITS)))
        return snippet._replace(
            value="".join(
                rng.choice(list(alphabet), 1 + int(n_bits / np.log2(len(alphabet))))
            )
        )

    def with_identifier(snippet: Snippet) -> Snippet:
        words = re.findall("[A-Za-z]+", f"{snippet.before} {snippet.after}") or [
            snippet.value
        ]
        separator = random_choice(["", "-", "_", "/"])
        convert_case = random_choice([str.lower, str.title, str.upper])
        parts = [convert_case(random_choice(words)) for _ in range(rng.integers(3, 7))]
        if rng.random() < 0.5:
            parts.insert(
                rng.integers(1, len(parts) + 1),
                str(rng.integers(10 ** rng.integers(1, 5))),
            )
        return snippet._replace(value=separator.join(parts))

    def with_reference(snippet: Snippet) -> Snippet:
        return snippet._replace(
            value=random_choice(REFERENCE_TEMPLATES) % with_identifier(snippet).value
        )

    def with_filler(snippet: Snippet) -> Snippet:
        return snippet._replace(
            value=random_choice(random_choice([FILLER_CHARACTERS, KEY_ALPHABETS[-1]]))
            * rng.integers(16, 81)
        )

    contexts = positives + negatives
    keys = [with_random_key(random_choice(contexts)) for _ in range(n_variants)]
    identifiers = [
        with_identifier(random_choice(negatives)) for _ in range(n_variants // 2)
    ]
    fillers = [with_filler(random_choice(contexts)) for _ in range(n_variants // 10)]
    references = [
        with_reference(random_choice(negatives)) for _ in range(n_variants // 10)
    ]
    return positives + keys, negatives + identifiers + fillers + references


def _logit_histogram(findings: DataFrame, network: Network) -> np.ndarray:
    """Return a three-row array: the lower edges of the non-empty logit bins, and their positive and negative counts."""

    @F.arrow_udf("double")
    def binned_logit(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        logits = network.logits(
            list(map(Snippet, *map(python_values, (before, value, after))))
        )
        return pa.array(
            np.floor(logits.clip(-LOGIT_LIMIT, LOGIT_LIMIT) / LOGIT_STEP) * LOGIT_STEP
        )

    bins = findings.select(
        binned_logit(*Snippet._fields).alias("logit"), "is_secret"
    ).groupBy("logit")
    bin_counts = bins.agg(
        F.count_if("is_secret"), F.count_if(~F.col("is_secret"))
    ).collect()
    return np.array(sorted(map(tuple, bin_counts)), np.float64).reshape(-1, 3).T
