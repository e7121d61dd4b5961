"""Quality filtering by weak supervision, with rule accuracy inferred from agreement between rules.

No labels are needed. Expectation-maximisation estimates each rule's accuracy on good and on bad
documents, as in Dawid and Skene (Applied Statistics, 1979), and each document is scored by the
posterior probability that it is good. Text is processed only with DataFrame functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log, tanh

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltide.llm.columns import content_hash
from calltide.llm.rows import unwrap_rows, wrap_rows
from calltide.llm.text_measures import compute_text_metrics
from calltide.operators.joins import null_safe_join
from calltide.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# At most 3 ** n_rules vote patterns are collected to the driver, regardless of corpus size.
MAX_RULES = 12

# Prior rate and pseudo-count, assuming most documents are good and most votes are correct. This
# prevents a small or entirely clean corpus from being split into two arbitrary classes.
_PRIOR_RATE, _PRIOR_WEIGHT = 0.8, 10
_MAX_STEPS, _TOLERANCE = 500, 1e-7


def _vote(is_good: Column, is_bad: Column) -> Column:
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def _vote_on_ratio(
    numerator: str, denominator: str, good_up_to: float, bad_above: float
) -> Column:
    ratio = F.try_divide(numerator, denominator)
    return _vote(ratio <= good_up_to, ratio > bad_above)


def standard_rules() -> dict[str, Column]:
    """Return the default rules on ``text_measures`` metrics. Each abstains between its thresholds."""
    mean_word_length = F.try_divide("word_chars", "n_words")
    ended_line_ratio = F.try_divide("n_ended_lines", "n_lines")
    return {
        "long_enough": _vote(F.col("n_words") >= 50, F.col("n_words") < MIN_WORDS),
        "usual_word_length": _vote(
            mean_word_length.between(3, 7), ~mean_word_length.between(2, 12)
        ),
        "lines_end_sentences": _vote(ended_line_ratio >= 0.9, ended_line_ratio < 0.3),
        "few_symbols": _vote_on_ratio("n_symbols", "n_words", 0.03, 0.1),
        "few_non_letters": _vote_on_ratio("n_non_letters", "word_chars", 0.1, 0.3),
        "few_odd_signs": _vote_on_ratio("n_odd_signs", "n_words", 0.1, 0.3),
        "few_capitals": _vote_on_ratio("n_capitals", "word_chars", 0.1, 0.3),
        "few_duplicate_lines": _vote_on_ratio("n_dup_lines", "n_lines", 0.1, 0.3),
        "few_echoed_words": _vote_on_ratio("n_echo_words", "n_words", 0.1, 0.3),
        "few_repeated_passages": _vote_on_ratio("n_repeat_words", "n_words", 0.1, 0.2),
    }


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the class prior and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @property
    def prior_log_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, a mapping from vote to log-likelihood ratio (good versus bad)."""
        return [
            {GOOD: log(tpr / (1 - tnr)), ABSTAIN: 0.0, BAD: log((1 - tpr) / tnr)}
            for tpr, tnr in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        log_odds = F.lit(self.prior_log_odds)
        for vote, llr in zip(votes, self.evidence(), strict=True):
            log_odds += (
                F.when(vote == GOOD, llr[GOOD]).when(vote == BAD, llr[BAD]).otherwise(0)
            )
        return 1 / (1 + F.exp(-log_odds))


def _smoothed_accuracy(n_correct: float, n_incorrect: float) -> float:
    return (n_correct + _PRIOR_RATE * _PRIOR_WEIGHT) / (
        n_correct + n_incorrect + _PRIOR_WEIGHT
    )


def _em_step(model: LabelModel, pattern_counts: Sequence[Sequence[int]]) -> LabelModel:
    """Run one EM iteration: compute expected class counts per vote pattern, then refit the model."""
    evidence = model.evidence()
    votes_on_good, votes_on_bad = (
        [dict.fromkeys(llr, 0.0) for llr in evidence] for _ in range(2)
    )
    total_good = total_bad = 0.0
    for *votes, n_docs in pattern_counts:
        log_odds = model.prior_log_odds + sum(
            llr[vote] for llr, vote in zip(evidence, votes)
        )
        expected_good = n_docs * (1 + tanh(log_odds / 2)) / 2
        total_good = total_good + expected_good
        total_bad = total_bad + n_docs - expected_good
        for rule_idx, vote in enumerate(votes):
            votes_on_good[rule_idx][vote] += expected_good
            votes_on_bad[rule_idx][vote] += n_docs - expected_good
    return LabelModel(
        _smoothed_accuracy(total_good, total_bad),
        [_smoothed_accuracy(counts[GOOD], counts[BAD]) for counts in votes_on_good],
        [_smoothed_accuracy(counts[BAD], counts[GOOD]) for counts in votes_on_bad],
    )


def fit_label_model(votes: DataFrame) -> LabelModel:
    """Fit a label model on all rows of a DataFrame with one vote column per rule.

    Documents with the same votes are interchangeable, so only per-pattern counts are collected.
    """
    n_rules = len(votes.columns)
    if n_rules > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    pattern_counts = sorted(votes.groupBy(*votes.columns).count().collect())

    def get_params(fitted: LabelModel) -> list[float]:
        return [fitted.good_share, *fitted.accuracy_on_good, *fitted.accuracy_on_bad]

    model = LabelModel(_PRIOR_RATE, [0.99] * n_rules, [0.3] * n_rules)
    for _ in range(_MAX_STEPS):
        previous, model = model, _em_step(model, pattern_counts)
        if (
            max(
                abs(old - new)
                for old, new in zip(get_params(previous), get_params(model))
            )
            < _TOLERANCE
        ):
            break
    return model


def judge_quality(
    docs: DataFrame,
    *,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add full-text metrics, rule ``votes``, a ``quality`` score and a ``kept`` flag to each row.

    Texts with fewer than 10 words, or with over 20% of their words in repeated 5-grams, are marked
    ``base_failed`` and never kept. Other texts are kept if their quality is at least ``threshold``.
    A rule's vote is the sign of its value; 0 or null abstains. Metrics are computed once and are the
    only data materialized. Texts are shuffled only if the caller uses them downstream.

    A null text has zero words. Duplicate rows are each counted and scored. Empty input returns no
    rows.
    """
    rules = rules or standard_rules()
    votes = [
        F.nvl(F.sign(rule), F.lit(ABSTAIN)).cast("byte") for rule in rules.values()
    ]
    votes_struct = F.struct(*(vote.alias(name) for name, vote in zip(rules, votes)))
    metrics = materialize(compute_text_metrics(docs, text_column))
    model = fit_label_model(
        metrics.select(votes_struct.alias("votes")).select("votes.*")
    )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    scored = (
        metrics.distinct()
        .withColumn("votes", votes_struct)
        .withColumn(
            "quality", model.posterior([F.col("votes")[name] for name in rules])
        )
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )
    keyed = wrap_rows(docs, key=content_hash(text_column))
    return unwrap_rows(
        null_safe_join(keyed, scored, ["key"]), *scored.drop("key").columns
    )
