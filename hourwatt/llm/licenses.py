"""Detects licence statements using a word-level generalised suffix automaton built from licence templates.

Each text is streamed through the automaton, which reports the longest template match ending at each word. Long matches
that are consecutive in both the text and a template are chained, so a notice is still detected when it has been
reflowed, commented out or lightly edited. Texts are scanned within their input partition, so there is no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hourwatt.llm.corpus import with_arrow_columns
from hourwatt.llm.license_templates import KEY_PHRASES, LICENSE_TEMPLATES
from hourwatt.llm.suffix_automaton import SuffixAutomaton
from hourwatt.llm.tokens import WORD_PATTERN, Texts, Words, rolling_hashes, run_starts

_RESULT_SCHEMA = (
    "n_words long, phrases array<struct<label: string, start: long>>, "
    "licenses array<struct<label: string, start: long, end: long, template_start: long, template_end: long, "
    "coverage: double>>, score double"
)


class _MatchChain(NamedTuple):
    """One or more consecutive matches, with their word spans in the text and template and the matched word count."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    key_phrases: Sequence[tuple[str, str]] = KEY_PHRASES,
    min_match: int = 4,
    max_gap: int = 8,
    min_coverage: float = 0.88,
) -> DataFrame:
    """Find licence templates and key phrases, each given as (label, text). ASCII case and punctuation are ignored.

    A match must have at least ``min_match`` words or cover a whole template. Matches are chained across gaps of up to
    ``max_gap`` words. Adds the following columns, with zero-based word offsets and exclusive ends:

    - ``n_words``.
    - ``phrases``: every exact occurrence of a key phrase.
    - ``licenses``: the chains that cover at least ``min_coverage`` of their template, with their text and template
      spans. When chains overlap, the one with most matched words is kept; ties break by higher coverage, then label.
    - ``score``: the highest coverage of any template or key phrase by a single chain.

    Null and empty texts have no words, no matches and a score of 0. Each row is scanned independently and in full.
    """
    scanner = _LicenseScanner(templates, key_phrases, min_match, max_gap, min_coverage)
    return with_arrow_columns(docs, scanner.scan, _RESULT_SCHEMA, "text")


def _tokenize(text: pa.Array) -> Words:
    return Texts.of(text, lower=True).words(WORD_PATTERN)


class _LicenseScanner:
    """Matches key phrases and templates with one shared automaton, in which key phrases have the lowest IDs."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        key_phrases: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        patterns = [*key_phrases, *templates]
        words = _tokenize(pa.array([text for _, text in patterns], pa.string()))
        self.labels = [label for label, _ in patterns]
        self.lengths = words.counts().tolist()
        self.shortest = min([min_match, *self.lengths])
        if self.shortest < 1:
            raise ValueError(
                "templates, key phrases and matches have at least one word"
            )
        self.automaton = SuffixAutomaton(
            [words.hashes[a:b].tolist() for a, b in pairwise(words.bounds)]
        )
        self.seeds = rolling_hashes(words.hashes, self.shortest)[
            words.windows(self.shortest)[0]
        ]
        self.n_phrases = len(key_phrases)
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage

    def scan(self, text: pa.Array) -> dict:
        """Compute the result columns for a batch of texts."""
        words = _tokenize(text)
        matches: dict[int, dict[int, list[_MatchChain]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for row, start, end in self._promising_runs(words):
            for template_id, match in self._long_matches(
                words.hashes[start:end], start - int(words.bounds[row])
            ):
                matches[row][template_id].append(match)
        phrases = [[]] * len(text)
        licenses = [[]] * len(text)
        scores = np.zeros(len(text))
        for row, by_template in matches.items():
            phrases[row] = self._phrases(by_template)
            chains = [
                (t, c)
                for t, hits in by_template.items()
                if t >= self.n_phrases
                for c in self._chains(hits)
            ]
            licenses[row] = self._licenses(
                chains, words.bounds[row + 1] - words.bounds[row]
            )
            scores[row] = max(
                [
                    bool(phrases[row]),
                    *(chain.covered / self.lengths[t] for t, chain in chains),
                ]
            )
        return {
            "n_words": words.counts(),
            "phrases": phrases,
            "licenses": licenses,
            "score": scores,
        }

    def _promising_runs(self, words: Words) -> Iterable[tuple[int, int, int]]:
        """Return (row, start, end) for each span whose n-grams of length ``shortest`` all occur in a template.

        No match can lie outside these candidate spans.
        """
        starts, rows = words.windows(self.shortest)
        seed_hits = np.flatnonzero(
            pd.Index(rolling_hashes(words.hashes, self.shortest)[starts]).isin(
                self.seeds
            )
        )
        starts, rows = starts[seed_hits], rows[seed_hits]
        is_run_start = run_starts(rows, starts - np.arange(len(starts)))
        ends = starts[np.roll(is_run_start, -1)] + self.shortest
        return zip(
            rows[is_run_start].tolist(),
            starts[is_run_start].tolist(),
            ends.tolist(),
            strict=True,
        )

    def _long_matches(
        self, tokens: np.ndarray, offset: int
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Yield the maximal matches (not extendable at either end) that meet the minimum length."""
        max_lengths = {}
        for end, statistic in enumerate(
            self.automaton.matching_statistics(tokens.tolist()), offset + 1
        ):
            for (template_id, template_end), length in self.automaton.matches(
                *statistic, self.shortest
            ).items():
                max_lengths[template_id, end - length, template_end - length] = length
        for (template_id, start, template_start), length in max_lengths.items():
            if length >= min(self.min_match, self.lengths[template_id]):
                yield template_id, _MatchChain(
                    start,
                    start + length,
                    template_start,
                    template_start + length,
                    length,
                )

    def _chains(self, matches: list[_MatchChain]) -> Iterator[_MatchChain]:
        """For each match against a single template, yield the highest-coverage chain ending in that match."""
        active_chains: list[_MatchChain] = []
        for match in sorted(matches):
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self.max_gap
            ]
            best = match
            for chain in active_chains:
                gain = min(
                    match.covered,
                    match.end - chain.end,
                    match.template_end - chain.template_end,
                )
                can_extend = (
                    gain > 0
                    and match.template_start - chain.template_end <= self.max_gap
                )
                if can_extend and chain.covered + gain > best.covered:
                    best = chain._replace(
                        end=match.end,
                        template_end=match.template_end,
                        covered=chain.covered + gain,
                    )
            active_chains.append(best)
            yield best

    def _phrases(self, by_template: dict[int, list[_MatchChain]]) -> list[dict]:
        occurrences = (
            (match.start, self.labels[phrase_id])
            for phrase_id in range(self.n_phrases)
            for match in by_template.get(phrase_id, ())
            if match.covered == self.lengths[phrase_id]
        )
        return [
            {"label": label, "start": start} for start, label in sorted(occurrences)
        ]

    def _licenses(
        self, chains: list[tuple[int, _MatchChain]], n_words: int
    ) -> list[dict]:
        findings = [
            {
                "label": self.labels[template],
                "coverage": chain.covered / self.lengths[template],
                **chain._asdict(),
            }
            for template, chain in chains
        ]
        is_covered, licenses = np.zeros(n_words, bool), []
        for finding in sorted(
            findings,
            key=lambda f: (-f["covered"], -f["coverage"], f["label"], f["start"]),
        ):
            span = slice(finding["start"], finding["end"])
            if finding["coverage"] >= self.min_coverage and not is_covered[span].any():
                is_covered[span] = True
                licenses.append(finding)
        return sorted(licenses, key=lambda finding: finding["start"])
