"""Detect licence names and notices in documents, including edited, reflowed or truncated notices.

Texts stream through a single suffix automaton of all templates, so scan cost is roughly independent of their number.
Long exact matches that occur in the same order in the text and a template are chained into a span of that template.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.license_templates import TEMPLATES, Template
from shelfcast.llm.staging import broadcast_helper
from shelfcast.llm.suffix_automaton import SuffixAutomaton
from shelfcast.llm.texts import ALPHANUMERIC, id_and_text, slice_batches, split_words

_SPAN_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "first_template_word": pa.int64(),
        "last_template_word": pa.int64(),
        "coverage": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 5,
    max_gap: int = 20,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Match ``templates`` against every document in a single pass, without a shuffle.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased, and are indexed from 0. Every
    occurrence of a phrase is a span. For a notice, matches of at least ``min_match`` words are chained over gaps of
    up to ``max_gap`` words, and form a span if their coverage reaches ``min_coverage``. When spans of similar notices
    overlap, the highest-scoring one is kept, with ties broken by template order.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``: ``doc_id``, ``n_words``,
    ``spans`` (in text order; ``template`` is an index into ``templates``), their distinct sorted ``labels``, and
    ``score``, the maximum coverage. A null or empty text has no spans and scores 0.
    """
    scanner_bc = broadcast_helper(
        docs.sparkSession, _Scanner(templates, min_match, max_gap, min_coverage)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(scanner_bc.value.scan, slice_batches(batches))

    scanned = id_and_text(docs).mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_SCHEMA)
    )
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct("spans.label")),
            "score": coalesce(array_max("spans.coverage"), lit(0.0)),
        }
    )


class _MatchChain(NamedTuple):
    """Chained matches between a text range and a template range, totalling ``covered`` words. Ends are exclusive."""

    start: int
    end: int
    template: int
    template_start: int
    template_end: int
    covered: int


class _Scanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        self.sizes = np.diff(words.bounds).tolist()
        if not self.sizes or 0 in self.sizes or min_match < 1:
            raise ValueError(
                "A scan needs templates with words, and matches of at least one word"
            )
        self.templates = templates
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.alphabet = words.distinct
        self.automaton = SuffixAutomaton(
            [codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])]
        )
        self.needed = [
            size if template.is_phrase else min(size, min_match)
            for template, size in zip(templates, self.sizes, strict=True)
        ]

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"], ALPHANUMERIC)
        tokens = (
            pc.index_in(words.distinct, value_set=self.alphabet)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        spans = [
            list(map(self._describe, self._spans(doc)))
            for doc in np.split(tokens, words.bounds[1:-1])
        ]
        return pa.record_batch(
            [batch["doc_id"], np.diff(words.bounds), spans], schema=_SCAN_SCHEMA
        )

    def _matches(self, tokens: np.ndarray) -> list[_MatchChain]:
        """Return all maximal exact matches that meet their template's minimum length, in text order."""
        # An out-of-vocabulary word resets the automaton, so only the first in each run of them needs scanning.
        scan_mask = tokens >= 0
        scan_mask[1:] |= tokens[:-1] >= 0
        automaton = self.automaton
        min_length = min(self.needed)
        lengths = {}
        statistics = automaton.matching_statistics(tokens[scan_mask].tolist())
        for end, (state, length) in zip(
            (np.flatnonzero(scan_mask) + 1).tolist(), statistics, strict=True
        ):
            longer_match_ends = ()
            while length >= min_length:
                for template, template_end in automaton.ends[state]:
                    if (
                        length >= self.needed[template]
                        and (template, template_end) not in longer_match_ends
                    ):
                        lengths[end - length, template, template_end - length] = length
                longer_match_ends = set(automaton.ends[state])
                state = automaton.link[state]
                length = automaton.longest[state]
        return sorted(
            _MatchChain(pos, pos + n, tpl, tpl_pos, tpl_pos + n, n)
            for (pos, tpl, tpl_pos), n in lengths.items()
        )

    def _chains(self, matches: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match. All matches must belong to the same template."""
        active_chains: list[_MatchChain] = []
        for match in matches:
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

    def _spans(self, tokens: np.ndarray) -> list[_MatchChain]:
        spans, matches_by_notice = [], defaultdict(list)
        for match in self._matches(tokens):
            (
                spans
                if self.templates[match.template].is_phrase
                else matches_by_notice[match.template]
            ).append(match)

        chains = [
            chain
            for matches in matches_by_notice.values()
            for chain in self._chains(matches)
        ]
        is_covered = np.zeros(len(tokens), bool)
        for chain in sorted(
            chains,
            key=lambda chain: (-chain.covered * self._coverage(chain), chain.template),
        ):
            if (
                self._coverage(chain) >= self.min_coverage
                and is_covered[chain.start : chain.end].mean() < 0.5
            ):
                is_covered[chain.start : chain.end] = True
                spans.append(chain)
        return sorted(spans)

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self.sizes[chain.template]

    def _describe(self, chain: _MatchChain) -> tuple:
        positions = (
            chain.start,
            chain.end - 1,
            chain.template_start,
            chain.template_end - 1,
        )
        return (
            chain.template,
            self.templates[chain.template].label,
            *positions,
            self._coverage(chain),
        )
