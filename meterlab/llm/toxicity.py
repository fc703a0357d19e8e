"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. Many cheap *labelling functions* (LFs) each flag a text or abstain: fixed lexicons, regex patterns, and lexicons
   mined from any labelled documents, which cover languages that the fixed ones do not. A single mined term can
   be a false positive, so two more LFs check for multiple matches and for high match density.
2. A generative label model learns each LF's accuracy and the correlations between LFs from the votes on all
   training documents, so that correlated LFs do not count as independent evidence.
3. A logistic regression is trained on the label model's posteriors, and scores every text.

The LFs and the classifier represent a text by its *terms*: its lower-cased words, each with a trailing space, and
their prefixes, which approximate the stems of inflected words.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    arrays_overlap,
    broadcast,
    col,
    count,
    crc32,
    explode,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    sqrt,
    struct,
    xxhash64,
)

from meterlab.llm import arrays
from meterlab.llm.texts import ALPHANUMERIC, add_batch_columns, split_words
from meterlab.runtime import checkpoint_and_release, ensure_checkpoint_dir, spread

# Common abusive English terms by category. Entries match whole words, or word prefixes if they end in *.
LEXICONS = {
    "stupidity": "idiot* moron* imbecil* cretin* stupid* dumb dumbass* dimwit* halfwit* nitwit* brainless retard",
    "contempt": "loser losers pathetic worthless clown clowns lowlife* deadbeat* jerk jerks creep freak coward*",
    "disgust": "disgusting repulsive revolting vile filthy ugly scum scumbag* trash garbage vermin parasite subhuman",
    "profanity": "fuck* motherf* shit shitty shithead* bullshit asshole* arsehole* bastard* bitch* dickhead* wanker*",
    "sexual": "slut* whore whores cunt* twat twats skank* pervert*",
    "violence": "kys lynch strangle slaughter behead exterminate",
}
# RE2 patterns for common forms of abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |just |nothing but )?an? (?:\w+ )?(?:idiot|moron|fool|joke|pig)\b",
    "dismissal": r"(?i)\b(?:shut (?:up|your mouth)|go to hell|get lost|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat|shoot|stab) (?:you|yourself)|go die|drop dead|hope you die)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,3}c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    "shouting_at_reader": r"\bYOUR?(?: [A-Z']+){2,}!",
}
# Mined lexicon tiers, each with the minimum lower confidence bound on a term's toxic rate.
MINED_TIERS = {"mined_strong": 0.8, "mined_medium": 0.6, "mined_weak": 0.4}
# A seed term is dropped if the upper confidence bound on its toxic rate in labelled texts is at most this value.
HARMLESS_SHARE = 0.5
# The density LF fires when a text has more than one mined word per this many distinct words.
DENSE_WORDS = 150

# Stem lengths considered during mining. Stems in seed lexicons may have any length.
STEM_LENGTHS = range(4, 10)
# Extracted terms take many times the memory of the source text, so batches are kept small.
TERM_BATCH_BYTES = 1 << 18
# The label model reads one count per (votes, label) combination. If the combinations hold more votes than this, they
# are not collected to the driver, and each EM iteration runs as a Spark job.
MAX_COLLECTED_VOTES = 1 << 20
# Label model priors, and their strength as a pseudo-count of documents.
PRIOR_ACCURACY = 0.85
PRIOR_UNFLAGGED_TOXIC = 0.01
PRIOR_DOCUMENTS = 10.0
EM_ROUNDS = 30
# Prior standard deviations of the weights: wide for votes and narrow for terms, so rare terms rely on their lexicon.
VOTE_DEVIATION, TERM_DEVIATION = 8.0, 1.0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the texts and their labels from training."""
    docs = spread(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, together with the labelling functions and label model used to train it.

    Attributes:
        lexicons: The terms of each seed or mined lexicon LF, followed by ``any_lexicon``, the union of the seed ones.
        patterns: The regex of each pattern LF.
        label_model: The fitted label model, with LFs in the same order as the votes in ``weights``.
        weights: The log-odds contribution of each term or ``@name`` vote when present in a text.
        intercept: The log-odds of a text with no active features.
    """

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]
    label_model: LabelModel
    weights: Mapping[str, float]
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = 12_000,
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` of all ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

    The label model is fitted on every document. Lexicons are mined from at most ``max_examples`` distinct labelled
    texts, and the classifier is fitted on at most as many weakly labelled ones, sampled by hash. There is no
    limit on the number of mined terms, ``lexicons`` or ``patterns``.

    Null or empty texts get no votes, texts are never truncated, and duplicate rows each count in the label model.
    Rows with a null label or id are ignored in ``labels``, and conflicting labels resolve to toxic.
    Other columns are ignored. A model fitted on no documents predicts every text as non-toxic.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    labels = (
        spark.createDataFrame([], "doc_id bigint, toxic int")
        if labels is None
        else labels
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max((col("toxic").cast("int") != 0).cast("int")).alias("label")
    )
    doc_labels = doc_labels.dropna().checkpoint()
    texts = docs.select("doc_id", "text", xxhash64("text").alias("draw"))

    lf_terms = {
        name: [
            entry[:-1] if entry.endswith("*") else f"{entry} "
            for entry in entries.lower().split()
        ]
        for name, entries in lexicons.items()
    }
    labelled = (
        texts.join(doc_labels, "doc_id")
        .groupBy("draw")
        .agg(F.max("label").alias("toxic"))
    )
    seed_terms = sorted({term for terms in lf_terms.values() for term in terms})
    labelled_sample = _with_signals(
        _sample_examples(texts, labelled, max_examples), {}, {}, seed_terms
    ).checkpoint()

    # An insult in one language can be harmless in another. Drop such seed terms, then mine the texts the rest miss.
    by_term = labelled_sample.select("toxic", explode("signals").alias("term")).groupBy(
        "term"
    )
    upper_bounds = by_term.agg(
        _wilson_bound(F.sum("toxic"), count("*"), 1.96).alias("at_most")
    ).collect()
    harmless_terms = {row.term for row in upper_bounds if row.at_most <= HARMLESS_SHARE}
    lf_terms = {
        name: [term for term in terms if term not in harmless_terms]
        for name, terms in lf_terms.items()
    }
    seed_lexicon = {
        "any_lexicon": [term for term in seed_terms if term not in harmless_terms]
    }
    has_seed_term = arrays_overlap(
        "signals", lit(seed_lexicon["any_lexicon"]).cast("array<string>")
    )
    mined_rates = _mine_toxic_terms(labelled_sample.where(~has_seed_term))
    for name, min_rate in MINED_TIERS.items():
        lf_terms[name] = [
            term for term, rate in mined_rates.items() if rate >= min_rate
        ]
        mined_rates = {
            term: rate for term, rate in mined_rates.items() if rate < min_rate
        }

    lf_names = _SignalExtractor(lf_terms, patterns, []).names
    votes = array(*(array_contains("signals", lf_name) for lf_name in lf_names)).alias(
        "votes"
    )
    doc_votes = _with_signals(texts, lf_terms, patterns, dropped=["text"]).select(
        "doc_id", "draw", votes
    )
    doc_votes = checkpoint_and_release(
        doc_votes.join(doc_labels, "doc_id", "left").fillna({"label": -1})
    )
    label_model = fit_label_model(doc_votes, len(lf_names))

    def label_batch(batch: pa.RecordBatch) -> list:
        votes_and_labels = arrays.flatten_lists(batch["ballot"])[0].reshape(
            len(batch), -1
        )
        return [
            label_model.posteriors(
                votes_and_labels[:, :-1] > 0, votes_and_labels[:, -1]
            )
        ]

    distinct_texts = doc_votes.groupBy("draw", "votes").agg(
        F.max("label").alias("label")
    )
    inputs = {"ballot": array_append(col("votes").cast("array<int>"), col("label"))}
    examples = _sample_examples(
        texts,
        add_batch_columns(
            distinct_texts, inputs, "toxic double", label_batch, ["votes"]
        ),
        max_examples,
    )
    term_features = sorted(
        {
            *_mine_toxic_terms(examples),
            *(term for terms in lf_terms.values() for term in terms),
        }
    )
    training_data = _with_signals(
        examples, lf_terms | seed_lexicon, patterns, term_features, dropped=["text"]
    )
    weights, intercept = _fit_classifier(
        training_data, [*lf_names, "@any_lexicon"], term_features
    )
    return ToxicityModel(
        lf_terms | seed_lexicon, dict(patterns), label_model, weights, intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each ``text``, and ``predicted``: 1 if it is at least ``threshold``.

    Scores depend only on the text, which is never truncated, and require no shuffle. Null or empty texts score
    the same as any text with no signals. The output has one row per input row, including duplicates, and is empty
    for empty input. Other columns pass through, including nulls, unless their names collide with an output column.
    """
    extractor = _SignalExtractor(
        model.lexicons,
        model.patterns,
        [name for name in model.weights if not name.startswith("@")],
    )
    weights = np.array([model.weights.get(name, 0.0) for name in extractor.names])
    intercept = model.intercept

    def score_batch(batch: pa.RecordBatch) -> list:
        signals, offsets = extractor.find(batch["text"])
        return [
            np.exp(
                -np.logaddexp(
                    0, -intercept - arrays.row_sums(weights[signals], offsets)
                )
            )
        ]

    scored = add_batch_columns(
        docs, {"text": make_valid_utf8("text")}, "score double", score_batch
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_examples(
    texts: DataFrame, candidates: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the ``candidates`` (one per distinct text) with the smallest hashes, and join in their ``text``."""
    sample = candidates.orderBy("draw").limit(max_examples)
    examples = (
        texts.select("draw", "text")
        .join(broadcast(sample), "draw")
        .dropDuplicates(["draw"])
    )
    return checkpoint_and_release(
        examples.repartition(texts.sparkSession.sparkContext.defaultParallelism)
    )


def _mine_toxic_terms(examples: DataFrame) -> dict[str, float]:
    """Return the terms that predict ``toxic`` examples, each with the Wilson lower bound on its toxic rate.

    Only the most predictive term of each toxic example is selected. This excludes terms that merely co-occur with
    it, such as the other words of a heavily duplicated text. A stem counts once per distinct word that has it.
    """

    def extract_terms(batch: pa.RecordBatch) -> list:
        doc_idx, codes, forms = _extract_terms_and_stems(batch["text"], STEM_LENGTHS)
        terms = pa.concat_arrays(forms).dictionary_encode()
        term_ids = terms.indices.to_numpy().reshape(len(forms), -1)[:, codes]
        # A short word's stems duplicate the whole word, so exclude them.
        keep_mask = (term_ids != term_ids[0]) | (np.arange(len(forms)) == 0)[:, None]
        doc_term_keys = np.sort((doc_idx << 32 | term_ids)[keep_mask])
        offsets = np.searchsorted(doc_term_keys, np.arange(len(batch) + 1) << 32)
        return [
            arrays.to_list_array(
                terms.dictionary.take(doc_term_keys & 0xFFFFFFFF), offsets
            )
        ]

    def explode_terms(df: DataFrame) -> DataFrame:
        inputs = {"text": make_valid_utf8("text")}
        with_terms = add_batch_columns(
            df, inputs, "terms array<string>", extract_terms, ["text"], TERM_BATCH_BYTES
        )
        return with_terms.select("draw", "toxic", explode("terms").alias("term"))

    candidate_terms = (
        explode_terms(examples)
        .groupBy("term")
        .agg(
            _wilson_bound(F.round(F.sum("toxic"), 6), count("*"), -1.96).alias("share")
        )
        .where(col("share") >= min(MINED_TIERS.values()))
    )
    selected_terms = (
        explode_terms(examples.where(col("toxic") > 0.5))
        .join(candidate_terms, "term")
        .groupBy("draw")
        .agg(F.max(struct("share", length("term"), "term")).alias("best"))
        .groupBy("best.term", "best.share")
        .count()
        .where(col("count") > 1)
    )
    # A term must rank first in at least two examples, which bounds the number of rows collected.
    return {
        row.term: row.share
        for row in sorted(checkpoint_and_release(selected_terms).collect())
    }


def _wilson_bound(positives: Column, n: Column, z: float) -> Column:
    """Return the Wilson score bound for ``positives`` out of ``n``: upper if ``z`` is positive, lower if negative."""
    return (
        positives + z**2 / 2 + z * sqrt(positives * (n - positives) / n + z**2 / 4)
    ) / (n + z**2)


def _fit_classifier(
    examples: DataFrame, votes: list[str], terms: list[str]
) -> tuple[dict[str, float], float]:
    """Fit a logistic regression on soft labels, weighting each example ``toxic`` as toxic, ``1 - toxic`` as clean."""
    weighted = (
        examples.groupBy("signals")
        .agg(array(F.sum(1 - col("toxic")), F.sum("toxic")).alias("weights"))
        .select("signals", posexplode("weights").alias("label", "weight"))
        .where(col("weight") > 0)
        .repartition(examples.sparkSession.sparkContext.defaultParallelism)
        .checkpoint()
    )
    n_clean, n_toxic = (
        weighted.where(col("label") == label).agg(F.sum("weight")).first()[0] or 0.0
        for label in (0, 1)
    )
    if not n_clean or not n_toxic:
        return {}, float(
            np.log(
                (n_toxic + PRIOR_UNFLAGGED_TOXIC)
                / (n_clean + 1 - PRIOR_UNFLAGGED_TOXIC)
            )
        )

    # Scaling each feature by its weight's prior standard deviation lets one L2 penalty express both Gaussian priors.
    prior_stds = np.repeat([VOTE_DEVIATION, TERM_DEVIATION], [len(votes), len(terms)])
    flags = CountVectorizerModel.from_vocabulary(
        votes + terms, "signals", "flags", binary=True
    ).transform(weighted)
    scaled = ElementwiseProduct(
        scalingVec=prior_stds, inputCol="flags", outputCol="features"
    ).transform(flags)
    model = LogisticRegression(
        weightCol="weight", regParam=1 / (n_clean + n_toxic), standardization=False
    ).fit(scaled)
    return (
        dict(zip(votes + terms, (model.coefficients.toArray() * prior_stds).tolist())),
        model.intercept,
    )


def fit_label_model(doc_votes: DataFrame, n_lfs: int) -> LabelModel:
    """Fit the label model on each row's ``votes`` and ``label``. Driver memory is bounded at any cardinality."""

    def sum_expectations(
        model: LabelModel, batches: Iterable[pa.RecordBatch]
    ) -> np.ndarray:
        expected_counts = np.zeros(8 * n_lfs**2)
        for batch in batches:
            votes = arrays.flatten_lists(batch["votes"])[0].reshape(-1, n_lfs)
            expected_counts += model.expectations(
                votes, batch["label"].to_numpy(), batch["count"].to_numpy()
            ).ravel()
        return expected_counts

    def run_partition_e_step(
        model: LabelModel, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = sum_expectations(model, batches)
        yield pa.record_batch(
            {"cell": np.arange(len(expected_counts)), "seen": expected_counts}
        )

    def run_distributed_e_step(model: LabelModel) -> np.ndarray:
        sums = vote_counts.mapInArrow(
            functools.partial(run_partition_e_step, model), "cell bigint, seen double"
        )
        return (
            sums.groupBy("cell")
            .agg(F.sum("seen"))
            .toArrow()
            .sort_by("cell")[1]
            .to_numpy()
        )

    vote_counts = checkpoint_and_release(doc_votes.groupBy("votes", "label").count())
    if vote_counts.count() * n_lfs > MAX_COLLECTED_VOTES:
        return LabelModel(n_lfs, run_distributed_e_step)
    collected = vote_counts.orderBy("votes", "label").toArrow().combine_chunks()
    return LabelModel(
        n_lfs, lambda model: sum_expectations(model, collected.to_batches())
    )


class LabelModel:
    """A tree-augmented naive Bayes model of votes, in which each LF depends on a latent label and its parent LF.

    It is fitted by expectation-maximisation; in each iteration ``e_step`` sums its `expectations` over all texts.
    Every iteration also rebuilds the tree as the maximum spanning tree of the LFs' mutual information given
    the label (Friedman, Geiger and Goldszmidt, 1997). A text's observed label is 0, 1, or -1 for unknown.

    Attributes:
        accuracies: For each LF, the probability that a text it flags is toxic.
        dependence: The conditional mutual information of each pair of LFs, given the label.
        parents: The parent of each LF in the dependency tree; -1 for the root.
    """

    def __init__(self, n_lfs: int, e_step: Callable[[LabelModel], np.ndarray]):
        self.parents = None
        for _ in range(EM_ROUNDS):
            self._maximise(e_step(self).reshape(2, n_lfs, 2, n_lfs, 2))

    def posteriors(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of ``votes``."""
        if self.parents is None:
            return self._belief(votes, labels)
        states = votes.astype(int)
        likelihoods = self._given_parent[
            :,
            np.arange(len(self.parents)),
            states,
            self.parents,
            states[:, self.parents],
        ]
        likelihoods[:, :, 0] = self._alone[:, 0, states[:, 0]]
        log_clean, log_toxic = np.log(self._sizes)[:, None] + np.log(likelihoods).sum(
            axis=2
        )
        return np.where(
            labels < 0, np.exp(-np.logaddexp(0, log_clean - log_toxic)), labels
        )

    def expectations(
        self, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of texts for each label, pair of LFs and combination of their votes."""
        # A few unlabelled texts would reinforce any posterior, so shrink rare combinations towards the prior.
        smoothed = counts * self.posteriors(
            votes, labels
        ) + PRIOR_DOCUMENTS * self._belief(votes, labels)
        n_toxic = counts * smoothed / (counts + PRIOR_DOCUMENTS)
        one_hot = (
            np.stack([~votes, votes], axis=2)
            .reshape(len(votes), 2 * votes.shape[1])
            .astype(float)
        )
        return np.stack(
            [
                one_hot.T @ (one_hot * weights[:, None])
                for weights in (counts - n_toxic, n_toxic)
            ]
        )

    def _maximise(self, seen: np.ndarray) -> None:
        marginals = np.einsum("liaia->lia", seen)
        self._sizes = class_sizes = marginals[:, 0].sum(axis=1) + PRIOR_DOCUMENTS
        n_flagged = marginals[:, :, 1] + PRIOR_DOCUMENTS / seen.shape[1] * np.array(
            [[1 - PRIOR_ACCURACY], [PRIOR_ACCURACY]]
        )
        rates = n_flagged / class_sizes[:, None]
        self._alone, self.accuracies = np.stack([1 - rates, rates], axis=2), n_flagged[
            1
        ] / n_flagged.sum(axis=0)

        # joint[label, i, a, j, b] is the probability, given the label, that LF i votes a and LF j votes b.
        independent = self._alone[:, :, :, None, None] * self._alone[:, None, None]
        joint = (seen + PRIOR_DOCUMENTS * independent) / class_sizes[
            :, None, None, None, None
        ]
        self.dependence = np.einsum(
            "l,liajb->ij",
            class_sizes / class_sizes.sum(),
            joint * np.log(joint / independent),
        )
        self.parents = self._spanning_tree(self.dependence)
        self._given_parent = joint / joint.sum(axis=2, keepdims=True)

    @staticmethod
    def _belief(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        prior = np.where(
            votes.any(axis=1),
            1 - (1 - PRIOR_ACCURACY) ** votes.sum(axis=1),
            PRIOR_UNFLAGGED_TOXIC,
        )
        return np.where(labels < 0, prior, labels)

    @staticmethod
    def _spanning_tree(weights: np.ndarray) -> np.ndarray:
        """Return the parent array of a maximum spanning tree rooted at LF 0, using Prim's algorithm."""
        parents = np.full(len(weights), -1)
        in_tree = np.arange(len(weights)) == 0
        while not in_tree.all():
            cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
            parent, child = np.unravel_index(cut_weights.argmax(), weights.shape)
            parents[child], in_tree[child] = parent, True
        return parents


def _with_signals(
    docs: DataFrame,
    lexicons: Mapping[str, Sequence[str]],
    patterns: Mapping[str, str],
    terms: Sequence[str] = (),
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Add a ``signals`` column with ``@name`` for each LF that flags the ``text``, plus any matching ``terms``."""
    extractor = _SignalExtractor(lexicons, patterns, terms)

    def extract_signals(batch: pa.RecordBatch) -> list:
        signals, offsets = extractor.find(batch["text"])
        return [arrays.to_list_array(pa.array(extractor.names).take(signals), offsets)]

    return add_batch_columns(
        docs,
        {"text": make_valid_utf8("text")},
        "signals array<string>",
        extract_signals,
        dropped,
    )


class _SignalExtractor:
    """Extracts LF votes and individual term matches from a batch of texts, as indices into ``names``."""

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        terms: Sequence[str],
    ):
        self.names = [
            f"@{name}" for name in ("several", "dense", *patterns, *lexicons)
        ] + list(terms)
        self._patterns = list(patterns.values())
        signals_by_term: dict[str, list[int]] = {}
        for signal, signal_terms in enumerate(
            [*lexicons.values(), *([term] for term in terms)], 2 + len(patterns)
        ):
            for term in signal_terms:
                signals_by_term.setdefault(term, []).append(signal)
        mined_terms = {term for name in MINED_TIERS for term in lexicons.get(name, ())}
        self._is_mined = np.array(
            [term in mined_terms for term in signals_by_term] + [False]
        )
        self._stem_lengths = sorted(
            {len(term) for term in signals_by_term if not term.endswith(" ")}
        )
        self._terms = pa.array(list(signals_by_term), pa.string())
        self._signals = pa.array(list(signals_by_term.values()), pa.list_(pa.int64()))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct signal indices of each text as a ragged array (values, offsets)."""
        doc_idx, codes, forms = _extract_terms_and_stems(texts, self._stem_lengths)
        matches, is_mined = [], np.zeros(len(codes), bool)
        for form in forms:
            term_ids = pc.index_in(form, self._terms).fill_null(-1).to_numpy()[codes]
            signals, offsets = arrays.flatten_lists(
                self._signals.take(term_ids[term_ids >= 0])
            )
            matches.append(
                np.repeat(doc_idx[term_ids >= 0], np.diff(offsets)) << 32 | signals
            )
            is_mined |= self._is_mined[term_ids]

        n_mined, n_words = (
            np.bincount(indices, minlength=len(texts))
            for indices in (doc_idx[is_mined], doc_idx)
        )
        votes = [n_mined > 1, DENSE_WORDS * n_mined > n_words]
        votes += [
            pc.match_substring_regex(texts, regex).fill_null(False).to_numpy(False)
            for regex in self._patterns
        ]
        matches += [
            np.flatnonzero(vote) << 32 | signal for signal, vote in enumerate(votes)
        ]
        matches = arrays.distinct(np.concatenate(matches))
        return matches & 0xFFFFFFFF, np.searchsorted(
            matches, np.arange(len(texts) + 1) << 32
        )


def _extract_terms_and_stems(
    texts: pa.Array, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return distinct (text index, word code) pairs, and each code's whole-word term and stems of these lengths."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = split_words(normalised, ALPHANUMERIC)
    pairs = arrays.distinct(
        arrays.offsets_to_row_indices(words.bounds) << 32 | words.codes
    )
    word_terms = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), " ", ""
    )
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        [word_terms, *(pc.utf8_slice_codeunits(word_terms, 0, n) for n in lengths)],
    )
