"""Expectation maximisation for cases that several unreliable voters judge.

Votes are 1 (true), 0 (false) or -1 (abstains).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOTES = (0, 1, -1)


class LabelModel:
    """How often each voter votes what on true and on false cases.

    ``patterns`` holds the distinct vote vectors, ``weight`` how many cases have
    each. Votes, abstentions included, are taken as independent given the truth, so
    a voter that rarely speaks but is then right weighs much when it does. At first
    a case with any vote against counts as false in ``trust`` of the cases, one with
    votes for it alone as true. A vote never counts for the other side.
    """

    def __init__(self, patterns: np.ndarray, weight: np.ndarray, trust: float = 0.9, rounds: int = 200):
        true = np.where((patterns == 0).any(1), 1 - trust, np.where((patterns == 1).any(1), trust, 0.5))
        cast = np.stack([patterns == v for v in VOTES], 2).astype(float)  # case, voter, vote
        self.prior, self.evidence = 0.5, np.zeros((patterns.shape[1], len(VOTES)))
        for _ in range(rounds if len(patterns) else 0):
            rates = []
            for share in (true, 1 - true):
                count = np.einsum("i,ivk->vk", weight * share, cast) + 1
                rates.append(count / count.sum(1, keepdims=True))
            evidence = np.log(rates[0]) - np.log(rates[1])
            evidence[:, 0] = np.minimum(evidence[:, 0], 0)
            evidence[:, 1] = np.maximum(evidence[:, 1], 0)
            self.prior = float(np.clip((weight @ true) / weight.sum(), 0.01, 0.99))
            settled = np.abs(evidence - self.evidence).max() < 1e-6
            self.evidence = evidence
            true = 1 / (1 + np.exp(-self.log_odds(patterns)))
            if settled:
                break

    def log_odds(self, patterns: np.ndarray) -> np.ndarray:
        """Log-odds of being true for vote vectors."""
        votes = sum((patterns == v) @ self.evidence[:, k] for k, v in enumerate(VOTES))
        return np.log(self.prior / (1 - self.prior)) + votes

    def probability(self, votes: list[Column]) -> Column:
        """Posterior probability of being true, given the votes."""
        odds = F.lit(float(np.log(self.prior / (1 - self.prior))))
        for vote, (against, for_, silent) in zip(votes, self.evidence.tolist()):
            odds = odds + F.when(vote == 1, for_).when(vote == 0, against).otherwise(silent)
        return 1 / (1 + F.exp(-odds))


def fit_labels(cases: DataFrame, n_voters: int) -> LabelModel:
    """Fit the voters' reliabilities to the arrays ``votes`` of all cases.

    Only distinct vote vectors reach the driver: three to the number of voters at most.
    """
    rows = cases.groupBy("votes").agg(F.count("*").alias("n")).collect()
    return LabelModel(np.array([r["votes"] for r in rows], np.int64).reshape(-1, n_voters),
                      np.array([r["n"] for r in rows], float))
