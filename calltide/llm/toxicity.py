"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

Sentences are scored by a logistic model over cues (words and stems selected as features), and a
document's score is the noisy-OR of its sentence scores. Training needs only document labels, but
the model also identifies toxic sentences. Scoring uses only DataFrame functions, with no shuffle.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.llm.columns import find_matches, text_or_empty
from calltide.llm.rows import unwrap_rows, wrap_rows
from calltide.operators.ordered import top_n_per_group
from calltide.sources.scratch import temporary_tables

MAX_CUES = 2000
MAX_EXAMPLES = 20_000

# A sentence ends at terminal punctuation or at the end of the line.
_SENTENCE = r"[^\s.!?][^.!?\n]*[.!?]*"
_WORD = r"[\p{L}\p{M}\p{N}]+"

# Stems are word prefixes of these lengths. They pool counts across rare inflected forms.
_SHORT_STEM, _LONG_STEM = 4, 6

# Thresholds for a candidate cue: the minimum factor by which it raises a document's odds of being
# toxic, and the minimum log-likelihood ratio against a chance association.
_MIN_LIFT = 3
_MIN_EVIDENCE = 4

# Rare words in a toxic text with many near-duplicates all look like cues and would displace real
# ones. They usually share a witness (first toxic example), so keep only the top cues per witness.
_CUES_PER_WITNESS = 20

_FIRST_BIAS, _LEAST_BIAS = -9.0, -14.0
_FIRST_WEIGHT, _MOST_WEIGHT = 8.0, 20.0
_LABEL_NOISE_RATE = 0.01
_PENALTY, _PENALTY_PER_DOUBT = 1e-4, 0.5
_STEPS, _STEP_SIZE = 400, 0.3


def _words(text: Column) -> Column:
    return find_matches(F.lower(text), _WORD)


def _short_stem(word: Column) -> Column:
    return F.substring(word, 1, _SHORT_STEM)


def _word_forms(words: Column) -> Column:
    """Return each distinct word and its stems. A trailing space distinguishes words from stems."""

    def expand_word(word: Column) -> Column:
        full_word = F.concat(word, F.lit(" "))
        stems = _short_stem(full_word), F.substring(full_word, 1, _LONG_STEM)
        return F.array_distinct(F.array(full_word, *stems))

    return F.flatten(F.transform(F.array_distinct(words), expand_word))


def _find_cues(sentence: Column, cues: Collection[str]) -> Column:
    """Return the cues in a sentence. A stem lookup filters out most words before expansion."""
    stems = sorted({cue[:_SHORT_STEM].rstrip() for cue in cues})
    candidates = F.filter(_words(sentence), lambda word: _short_stem(word).isin(stems))
    return F.filter(_word_forms(candidates), lambda form: form.isin(list(cues)))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model of sentence toxicity.

    A sentence's log odds are ``bias`` plus the weights of each distinct word and its stems. Cues
    with a trailing space are whole words; all others are stems.
    """

    bias: float
    weights: Mapping[str, float]

    def _log_odds(self, sentence: Column) -> Column:
        cues = list(self.weights)
        weights = list(self.weights.values())
        weight_map = F.map_from_arrays(F.lit(cues), F.lit(weights)).cast(
            "map<string, double>"
        )
        matched_cues = _find_cues(sentence, cues)
        return F.aggregate(
            matched_cues, F.lit(self.bias), lambda acc, cue: acc + weight_map[cue]
        )

    def score(
        self,
        docs: DataFrame,
        *,
        sentence_threshold: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Add each document's toxicity ``score`` (0 to 1) and its ``offending`` sentences.

        ``offending`` lists the sentences scoring at least ``sentence_threshold``, each with its
        zero-based ``position``. Null or blank texts have no sentences and score 0. Rows are scored
        independently, and empty input produces empty output.
        """

        def score_sentence(sentence: Column, position: Column) -> Column:
            score = (1 / (1 + F.exp(-self._log_odds(sentence)))).alias("score")
            return F.struct(position.alias("position"), sentence.alias("text"), score)

        scored = wrap_rows(
            docs,
            sentences=F.transform(
                find_matches(text_or_empty(text_column), _SENTENCE), score_sentence
            ),
        )
        clean_prob = F.aggregate(
            "sentences", F.lit(1.0), lambda acc, x: acc * (1 - x.score)
        )
        offending = F.filter("sentences", lambda x: x.score >= sentence_threshold)
        return unwrap_rows(scored, score=1 - clean_prob, offending=offending)


def _form_counts(examples: DataFrame) -> DataFrame:
    """Count the examples (``uses``) and toxic examples (``hits``) containing each word form.

    ``witness`` is the smallest hash among those toxic examples.
    """
    form = F.explode(F.array_distinct(_word_forms(_words(F.col("text"))))).alias("form")
    exploded = examples.select(F.when(F.col("toxic"), F.col("draw")).alias("hit"), form)
    return exploded.groupBy("form").agg(
        F.count("*").alias("uses"),
        F.count("hit").alias("hits"),
        F.min("hit").alias("witness"),
    )


def _select_cues(
    form_counts: DataFrame, toxic_rate: float, max_cues: int
) -> dict[str, float]:
    """Select the word forms most associated with toxicity and map each to a penalty factor.

    Among n neutral forms, the highest log-likelihood ratio is about log n by chance. The penalty
    factor is how far a form falls below that. A stem is dropped if it is no more frequent than a
    longer form, so that one toxic word does not flag every word sharing its prefix.
    """
    toxic_count = F.col("hits")
    clean_count = F.col("uses") - F.col("hits")
    llr = sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (F.col("uses") * rate))
        for observed, rate in ((toxic_count, toxic_rate), (clean_count, 1 - toxic_rate))
    )
    has_min_lift = (
        toxic_count * (1 - toxic_rate) >= clean_count * toxic_rate * _MIN_LIFT
    )
    candidates = form_counts.filter(has_min_lift & (llr >= _MIN_EVIDENCE))
    grouped = candidates.groupBy(
        _short_stem(F.col("form")).alias("stem"), "uses", "hits", "witness"
    )
    longest_forms = grouped.agg(F.max("form").alias("form")).withColumn("evidence", llr)
    order = [F.desc("evidence"), "form"]
    top_per_witness = top_n_per_group(
        longest_forms, ["witness"], order, _CUES_PER_WITNESS, "rank"
    )
    top_rows = top_per_witness.orderBy(*order).take(max_cues)
    chance_llr = log1p(form_counts.count())
    return {row.form: max(chance_llr - row.evidence, 0) for row in top_rows}


def _build_bags(examples: DataFrame, cues: Collection[str]) -> DataFrame:
    """Reduce each example to its hash, label, sentence count and non-empty sentence cue lists."""
    sentence_cues = F.transform(
        find_matches(F.col("text"), _SENTENCE), lambda x: _find_cues(x, cues)
    )
    return examples.select("draw", "toxic", sentence_cues.alias("found")).select(
        "draw",
        "toxic",
        F.size("found").alias("sentences"),
        F.filter("found", lambda x: F.size(x) > 0).alias("cued"),
    )


def _fit_noisy_or(bags: pa.Table, cues: Mapping[str, float]) -> ToxicityModel:
    """Maximize the label likelihood with projected Adam, penalizing weakly supported cues.

    The penalty is logarithmic in the weight. It prunes words that only co-occur with stronger cues
    and words that would only fit a single mislabelled example.
    """
    is_toxic = bags["toxic"].to_numpy()
    sentence_cues = bags["cued"].combine_chunks()
    n_without_cues = (
        bags["sentences"].to_numpy() - sentence_cues.value_lengths().to_numpy()
    )
    bag_idx = sentence_cues.value_parent_indices().to_numpy()
    sentence_idx = sentence_cues.flatten().value_parent_indices().to_numpy()
    cue_idx = pc.index_in(
        sentence_cues.flatten().flatten(), pa.array(list(cues))
    ).to_numpy()
    penalty_factors = np.array(list(cues.values()))

    def compute_gradient(bias: float, weights: np.ndarray) -> np.ndarray:
        log_odds = bias + np.bincount(sentence_idx, weights[cue_idx], len(bag_idx))
        hazards = np.logaddexp(0, log_odds)
        base_hazard = np.logaddexp(0, bias)
        bag_hazards = (
            np.bincount(bag_idx, hazards, len(is_toxic)) + n_without_cues * base_hazard
        )
        scaled_clean_prob = (1 - 2 * _LABEL_NOISE_RATE) * np.exp(-bag_hazards)
        clean_label_prob = _LABEL_NOISE_RATE + scaled_clean_prob
        grad_hazard = scaled_clean_prob / np.where(
            is_toxic, 1 - clean_label_prob, -clean_label_prob
        )
        grad_log_odds = grad_hazard[bag_idx] * -np.expm1(-hazards)
        grad_bias = grad_log_odds.sum() - grad_hazard @ n_without_cues * np.expm1(
            -base_hazard
        )
        grad_weights = np.bincount(cue_idx, grad_log_odds[sentence_idx], len(cues))
        penalties = _PENALTY + _PENALTY_PER_DOUBT * penalty_factors / (1 + weights)
        return np.append(grad_bias, grad_weights - penalties)

    params = np.append(_FIRST_BIAS, np.full(len(cues), _FIRST_WEIGHT))
    avg_grad = avg_sq_grad = 0
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[0], params[1:])
        avg_grad = 0.8 * avg_grad + 0.2 * grad
        avg_sq_grad = 0.9 * avg_sq_grad + 0.1 * grad**2
        params += (
            _STEP_SIZE * (1 - step / _STEPS) * avg_grad / (np.sqrt(avg_sq_grad) + 1e-9)
        )
        params = np.append(
            max(params[0], _LEAST_BIAS), params[1:].clip(0, _MOST_WEIGHT)
        )
    bias, *weights = params.tolist()
    return ToxicityModel(
        bias, {cue: weight for cue, weight in zip(cues, weights) if weight}
    )


def fit_toxicity(
    labelled_docs: DataFrame,
    *,
    max_cues: int = MAX_CUES,
    max_examples: int = MAX_EXAMPLES,
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a sentence-level toxicity model on documents labelled 0 or 1.

    Up to ``max_cues`` words and stems are selected using counts over all labelled texts. Their
    weights are fitted on a hash-based sample of at most ``max_examples`` texts, reduced to cues.

    Null labels are dropped, null texts are treated as empty, and rows are deduplicated by text and
    label. Unless both classes are present, the model has no cues and scores every text near 0.
    """
    is_toxic = F.col(label_column).cast("boolean")
    valid_docs = labelled_docs.select(
        text_or_empty(text_column).alias("text"), is_toxic.alias("toxic")
    ).dropna()
    with temporary_tables(labelled_docs.sparkSession) as store:
        examples = store(
            valid_docs.withColumn("draw", F.xxhash64("*")).dropDuplicates(["draw"])
        )
        n_total, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
        form_counts = store(_form_counts(examples))
        cues = (
            _select_cues(form_counts, n_toxic / n_total, max_cues)
            if 0 < n_toxic < n_total
            else {}
        )
        if not cues:
            return ToxicityModel(_LEAST_BIAS, {})
        sample_hashes = examples.select("draw").orderBy("draw").limit(max_examples)
        sample = examples.filter(
            F.col("draw") <= sample_hashes.agg(F.max("draw")).first()[0]
        )
        return _fit_noisy_or(_build_bags(sample, cues).toArrow().sort_by("draw"), cues)
