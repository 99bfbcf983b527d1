"""An inverted index of BM25 impact scores, with batched search using block-max WAND (Ding and Suel, 2011).

Posting lists are split into blocks aligned on the same small ranges of entries, and each block stores its maximum
impact. The threshold is fixed, so a query's block maxima identify the candidate blocks up front. Cursors are opened
only on those blocks and advance by WAND's pivot rule. The result is identical to exhaustive scoring.

An entry's most frequent terms cannot reach the threshold on their own. Their postings, which make up most of the long
lists, are therefore never scanned, only looked up in the candidate blocks selected by rarer terms.
"""

from collections.abc import Iterator

import numpy as np

from panelcast.llm.batches import (
    expand_ranges,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    slices_by_weight,
    sorted_unique,
)

# Impacts are quantised to integers, so that bounds and scores sum without rounding error.
FULL_SCORE = 1 << 20
CELLS_AT_ONCE = 1 << 19
COMMON_TERM_FRACTION = 0.6  # Maximum total impact of an entry's common terms, as a fraction of the threshold

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: int,
        block_size: int = 4,
    ):
        """Build the index from postings. ``threshold`` must be positive, and term and entry ids are zero-based."""
        order = np.lexsort([entries, terms])
        terms = terms[order]
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.n_terms = int(terms[-1]) + 1
        self.n_entries = int(entries.max()) + 1
        self.threshold = threshold
        self.n_ranges = -(-self.n_entries // block_size)
        self.keys, ranges = (
            terms * self.n_entries + self.entries,
            self.entries // block_size,
        )

        starts = run_starts(terms, ranges)
        self.block_bounds = np.append(starts, len(terms))
        self.block_keys = terms[starts] * self.n_ranges + ranges[starts]
        self.block_maxima = np.maximum.reduceat(self.impacts, starts)

        is_common = self._common_postings(terms)
        common_scores = np.bincount(
            self.entries, self.impacts * is_common, self.n_ranges * block_size
        )
        self.rare_thresholds = threshold - common_scores.reshape(-1, block_size).max(
            axis=1
        )
        rare_maxima = np.maximum.reduceat(self.impacts * ~is_common, starts)
        lead_starts = starts[rare_maxima > 0]
        self.lead_maxima = rare_maxima[rare_maxima > 0].astype(float)
        self.lead_ranges = ranges[lead_starts]
        self.leads_per_term = np.bincount(terms[lead_starts], minlength=self.n_terms)
        self.first_lead = lengths_to_offsets(self.leads_per_term)[:-1]

    def search(self, queries: np.ndarray, terms: np.ndarray) -> Hits:
        """Return every (query, entry, score) at or above the threshold, given each query's terms.

        Duplicate terms within a query are counted once.
        """
        queries, terms = np.divmod(
            sorted_unique(queries * self.n_terms + terms), self.n_terms
        )
        query_offsets = np.append(run_starts(queries), len(queries))
        query_costs = (
            np.diff(lengths_to_offsets(self.leads_per_term[terms])[query_offsets])
            + self.n_ranges
        )
        hits = [(np.zeros(0, np.int64),) * 3]
        for query_batch in slices_by_weight(query_costs, CELLS_AT_ONCE):
            offsets = query_offsets[query_batch.start : query_batch.stop + 1]
            query_indices, ranges = self._live_ranges(
                np.diff(offsets), terms[offsets[0] : offsets[-1]]
            )
            starts = offsets[query_indices]
            sizes = np.diff(offsets)[query_indices]
            for chunk in slices_by_weight(sizes, CELLS_AT_ONCE):
                search_ids = parent_indices(sizes[chunk])
                lookup_keys = (
                    terms[expand_ranges(starts[chunk], sizes[chunk])] * self.n_ranges
                    + ranges[chunk][search_ids]
                )
                blocks = np.searchsorted(self.block_keys, lookup_keys)
                exists = self.block_keys.take(blocks, mode="clip") == lookup_keys
                for matched_ids, entries, scores in self._wand(
                    search_ids[exists], blocks[exists]
                ):
                    hits.append((queries[starts[chunk][matched_ids]], entries, scores))
        return tuple(map(np.concatenate, zip(*hits)))

    def scores(self, queries: np.ndarray, terms: np.ndarray, entry: int) -> np.ndarray:
        """Score each query against a single entry, ignoring the threshold."""
        queries, terms = np.divmod(
            sorted_unique(queries * self.n_terms + terms), self.n_terms
        )
        lookup_keys = terms * self.n_entries + entry
        postings = np.searchsorted(self.keys, lookup_keys).clip(max=len(self.keys) - 1)
        return np.bincount(
            queries, self.impacts[postings] * (self.keys[postings] == lookup_keys)
        )

    def _common_postings(self, terms: np.ndarray) -> np.ndarray:
        order = np.lexsort([-np.bincount(terms)[terms], self.entries])
        prefix_sums = lengths_to_offsets(self.impacts[order])
        starts = run_starts(self.entries[order])
        cumulative_impacts = prefix_sums[1:] - np.repeat(
            prefix_sums[starts], np.diff(starts, append=len(order))
        )
        return (
            cumulative_impacts[np.argsort(order)]
            <= COMMON_TERM_FRACTION * self.threshold
        )

    def _live_ranges(
        self, sizes: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, entry range) pairs whose score upper bound reaches the threshold.

        ``sizes`` holds the number of terms in each query.
        """
        counts = self.leads_per_term[terms]
        lead_indices = expand_ranges(self.first_lead[terms], counts)
        cells = (
            np.repeat(parent_indices(sizes) * self.n_ranges, counts)
            + self.lead_ranges[lead_indices]
        )
        upper_bounds = np.bincount(
            cells, self.lead_maxima[lead_indices], len(sizes) * self.n_ranges
        )
        return np.nonzero(upper_bounds.reshape(len(sizes), -1) >= self.rare_thresholds)

    def _wand(self, search_ids: np.ndarray, blocks: np.ndarray) -> Iterator[Hits]:
        """Run WAND with one cursor per block. Each search is a (query, range) pair, and all advance in lockstep."""
        cursors = self.block_bounds[blocks]
        while len(cursors):
            order = np.argsort(search_ids * self.n_entries + self.entries[cursors])
            search_ids = search_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            starts = run_starts(search_ids)
            current_entries = self.entries[cursors]
            sizes = np.diff(starts, append=len(cursors))

            # The pivot is the first entry at which the cumulative sum of block maxima reaches the threshold.
            cumulative_bounds = lengths_to_offsets(self.block_maxima[blocks])
            pivots = (
                np.searchsorted(
                    cumulative_bounds, cumulative_bounds[starts] + self.threshold
                )
                - 1
            )
            has_pivot = pivots < starts + sizes
            pivot_entries = current_entries[
                np.minimum(pivots, len(current_entries) - 1)
            ]

            target = np.repeat(pivot_entries, sizes)
            active = np.repeat(has_pivot, sizes)
            lagging = np.flatnonzero(active & (current_entries < target))
            cursors[lagging] = np.searchsorted(
                self.keys,
                self.keys[cursors[lagging]] + (target - current_entries)[lagging],
            )
            ends = self.block_bounds[blocks + 1]
            on_pivot = (
                active
                & (cursors < ends)
                & (self.entries.take(cursors, mode="clip") == target)
            )
            scores = np.add.reduceat(
                self.impacts.take(cursors, mode="clip") * on_pivot, starts
            )
            is_hit = scores >= self.threshold
            yield search_ids[starts[is_hit]], pivot_entries[is_hit], scores[is_hit]

            cursors += on_pivot
            active &= cursors < ends
            search_ids = search_ids[active]
            blocks = blocks[active]
            cursors = cursors[active]
