"""Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

import math
from collections import Counter, defaultdict


class ReferenceModel:
    def __init__(self, sequences, order, n_symbols):
        self.order, self.n_symbols = order, n_symbols
        counts = {
            order: Counter(
                ngram for sequence in sequences for ngram in self.grams(sequence)
            )
        }
        for length in range(order - 1, 0, -1):
            counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
        self.mass = {}
        self.total = defaultdict(int)
        self.spare = defaultdict(float)
        for ngram_counts in counts.values():
            discounts = self.discounts(Counter(ngram_counts.values()))
            for ngram, count in ngram_counts.items():
                self.mass[ngram] = count - discounts[min(count, 3)]
                self.total[ngram[:-1]] += count
                self.spare[ngram[:-1]] += discounts[min(count, 3)]

    @staticmethod
    def discounts(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            estimated = {
                k: k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            }
            if min(estimated.values()) > 0:
                return estimated
        return {1: 0.5, 2: 1.0, 3: 1.5}

    def grams(self, sequence):
        padded = (*["< start >"] * (self.order - 1), *sequence, "< end >")
        return [
            padded[start : start + self.order] for start in range(len(sequence) + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.n_symbols
        )
        context_total = self.total.get(ngram[:-1])
        return (
            (self.mass.get(ngram, 0) + self.spare[ngram[:-1]] * lower_order_prob)
            / context_total
            if context_total
            else lower_order_prob
        )

    def score(self, sequence):
        return sum(
            math.log10(self.probability(ngram)) for ngram in self.grams(sequence)
        )
